"""Utilities for document spans: 0-based, end-exclusive ranges of characters or words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per `doc_id` and `keys`."""
    window = Window.partitionBy("doc_id", *keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(
            "doc_id",
            *keys,
            "start",
            "end",
            (col("start") > prev_max_end).alias("is_apart"),
        )
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy("doc_id", *keys, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id", *keys)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the `start` and `length` of the gaps before, between and after merged spans."""
    return zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(length)),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in merged `spans` from `text`, along with their trailing `separators`."""

    def join_remaining(token_array: Column) -> Column:
        gaps = span_gaps(spans, size(token_array))
        segments = transform(
            gaps, lambda gap: F.slice(token_array, gap["start"] + 1, gap["length"])
        )
        return array_join(flatten(segments), "")

    leading_separators = regexp_extract(text, f"^[{separators}]*", 0)
    tokens = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    # Wrap the tokens in a single-element array so the text is split once instead of once per gap.
    return concat(leading_separators, transform(array(tokens), join_remaining)[0])
