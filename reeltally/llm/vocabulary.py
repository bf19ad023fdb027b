"""Word counts and vocabularies for the language models. Words are identified by their hashes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from reeltally.llm.kernels.words import count_words


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct `word` in the non-null texts with its `count`."""
    partial_counts = docs.select("text").mapInArrow(
        count_words, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_most_frequent_words(
    counts: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_words` words and their counts, in descending order of frequency."""
    top_words = counts.orderBy(desc("count"), "word").limit(max_words).toArrow()
    return top_words["word"].to_numpy(), top_words["count"].to_numpy()
