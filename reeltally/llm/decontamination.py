"""Benchmark decontamination by broadcast hash join on test n-grams. Uses only DataFrame functions.

Texts are normalised and tokenised: A to Z are lower-cased, and every non-alphanumeric ASCII
character is a separator. An n-gram (the `window` column) is `width` consecutive words of a
benchmark item, or all words of a shorter item. Items without words produce no n-grams. Items with
a null id still count as contamination but are omitted from `item_ids`, and duplicate ids are
listed once. Document edge cases are handled as in `corpus`.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from reeltally.llm.corpus import (
    documents,
    lower_ascii,
    apply_text_edits,
    without,
    words,
)
from reeltally.llm.spans import remove_word_spans, merge_spans
from reeltally.operators.joins import union_all
from reeltally.storage.scratch import materialize

# Non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
MAX_SET_BYTES = 128 * 2**20
BYTES_PER_VALUE = 24


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return contamination statistics for each document.

    `n_words` is the word count, `n_hit` is the number of words covered by a benchmark n-gram, and
    `item_ids` holds the ids of the matching items as distinct strings in ascending order.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    return (
        _scan(docs, benchmark, width)
        .withColumn("newly_hit", newly_covered_words)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sum("newly_hit").alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram."""
    return without(
        docs,
        _find_benchmark_matches(docs, benchmark, width).select("doc_id").distinct(),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return all documents with contaminated words and their trailing separators removed."""
    spans = merge_spans(_find_benchmark_matches(docs, benchmark, width))
    return apply_text_edits(
        docs, spans, lambda text: remove_word_spans(text, col("spans"), SEPARATORS)
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    return _scan(docs, benchmark, width).filter(col("item_ids").isNotNull())


def _scan(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Return every verified n-gram match, plus a row at the first word of every document.

    An n-gram set too large for one broadcast is hash-partitioned, and the corpus is scanned once
    per partition.
    """
    ngrams = materialize(_build_benchmark_ngrams(benchmark, width), "test-windows")
    values = concat("window", "item_ids")
    row_bytes = octet_length(array_join(values, "")) + size(values) * BYTES_PER_VALUE
    total_bytes, lengths = ngrams.agg(
        F.sum(row_bytes), collect_set(size("window"))
    ).first()
    n_partitions = math.ceil((total_bytes or 1) / MAX_SET_BYTES)

    starts = sequence(lit(0), greatest(size("words") - min(lengths or [width]), lit(0)))
    doc_ngram = F.slice("words", col("start") + 1, col("length"))
    probes = (
        documents(docs)
        .select("doc_id", _normalized_words())
        .select("*", explode(lit(sorted(lengths or [width]))).alias("length"))
        .select("*", explode(starts).alias("start"))
    )
    join_condition = (xxhash64(doc_ngram) == col("key")) & (doc_ngram == col("window"))
    hashed = ngrams.withColumn("key", xxhash64("window"))
    return union_all(
        probes.join(
            broadcast(hashed.filter(pmod("key", lit(n_partitions)) == partition)),
            join_condition,
            "left",
        )
        .filter((col("start") == 0) | col("key").isNotNull())
        .select(
            "doc_id",
            size("words").alias("n_words"),
            "start",
            (col("start") + array_size("window")).alias("end"),
            "item_ids",
        )
        for partition in range(n_partitions)
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    return (
        benchmark.select(col("item_id").cast("string"), _normalized_words())
        .filter(size("words") > 0)
        .select("*", explode(starts).alias("start"))
        .groupBy(F.slice("words", col("start"), width).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _normalized_words() -> Column:
    return words(lower_ascii("text"), WORD).alias("words")
