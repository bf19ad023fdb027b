"""Deduplicate repeated passages using a sparse suffix array.

The task follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022),
and the sampling follows Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers"
(2015). Only suffixes at minimizer positions are kept, about one in ten. Identical passages select
the same positions, so no duplicate of at least `min_words` words is missed.

1. Count the seeds (the first words of each suffix). A suffix with a unique seed has no match.
2. Fetch the words around the remaining seeds, bucket the suffixes by seed and sort each bucket.
3. Compare adjacent suffixes and extend their matches in both directions. A longer passage is
   matched in segments, one at each of its minimizers, and the segments are merged.

To limit skew, a hot seed is salted into sqrt(count) buckets. Each bucket resolves all but its first
copy of each passage, and only those first copies are then compared across buckets.

Words are split on ASCII whitespace and compared case-sensitively by hash. Duplicates within a
document are also detected. Edge-case documents are handled as described in `corpus`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    pmod,
    row_number,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reeltally.llm.corpus import (
    WHITE_SPACE,
    documents,
    join_by_id,
    lookup,
    apply_text_edits,
)
from reeltally.llm.kernels import suffixes
from reeltally.llm.spans import remove_word_spans, merge_spans
from reeltally.storage.scratch import materialize

MAX_BUCKET_SUFFIXES = 1000
SEED_LENGTH_RATIO = 0.6
SPAN_SCHEMA = "doc_id long, start int, end int, is_later boolean, window long"


def find_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return overlapping spans that cover every repeated sequence of `min_words` words.

    `start` and `end` are word offsets. `is_later` flags every occurrence except the first, ordered
    by `doc_id` and then by position.
    """
    docs = documents(docs)
    window_spec = suffixes.WindowSpec(
        min_words, max(1, round(SEED_LENGTH_RATIO * min_words))
    )
    list_seeds = partial(suffixes.list_seeds, shape=window_spec)
    seeds = materialize(
        docs.mapInArrow(list_seeds, "seed long, doc_id long, number int"), "seeds"
    )
    repeated_seeds = materialize(
        seeds.groupBy("seed").count().filter(col("count") > 1), "repeated"
    )
    hot_seeds = lookup(
        repeated_seeds.filter(col("count") > MAX_BUCKET_SUFFIXES), "hot-seeds"
    )

    salt = pmod(xxhash64("doc_id", "position"), ceil(sqrt("count")))
    matches = materialize(
        join_by_id(
            docs,
            _build_anchor_bitmaps(seeds.join(repeated_seeds, "seed", "left_semi")),
            "inner",
        )
        .mapInArrow(
            partial(suffixes.list_suffixes, shape=window_spec),
            "seed long, doc_id long, position int, after binary, before binary",
        )
        .join(hot_seeds, "seed", "left")
        .withColumn("bucket", nvl2("count", xxhash64("seed", salt), "seed"))
        .drop("count")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "after")
        .mapInArrow(partial(suffixes.match_neighbors, shape=window_spec), SPAN_SCHEMA),
        "matches",
    )
    by_passage = Window.partitionBy("window")
    cross_bucket_matches = (
        matches.filter(isnotnull("window"))
        .withColumn(
            "is_later", row_number().over(by_passage.orderBy("doc_id", "start")) > 1
        )
        .withColumn("copies", count("*").over(by_passage))
        .filter(col("copies") > 1)
    )
    return (
        matches.filter(isnull("window"))
        .union(cross_bucket_matches.drop("copies"))
        .drop("window")
    )


def deduplicate(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return all documents, removing all but the first occurrence of each repeated passage."""
    duplicate_spans = merge_spans(
        find_repeated_spans(docs, min_words).filter("is_later")
    )
    return apply_text_edits(
        docs,
        duplicate_spans,
        lambda text: remove_word_spans(text, col("spans"), WHITE_SPACE),
    )


def build_repetition_report(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Report repeated and removed word counts, removed spans and deduplicated text per document.

    The columns are `n_repeated_words` (including first occurrences), `n_removed_words`,
    `removed_spans` and `text`.
    """
    spans = materialize(
        merge_spans(find_repeated_spans(docs, min_words), "is_later"), "repeats"
    )
    all_spans = merge_spans(spans.select("doc_id", inline("spans")))
    duplicate_spans = spans.filter("is_later").select(
        "doc_id", col("spans").alias("removed_spans")
    )
    spans_by_doc = all_spans.join(duplicate_spans, "doc_id", "left")
    removed_spans = col("removed_spans")
    deduplicated_text = when(
        removed_spans.isNotNull(),
        remove_word_spans(col("text"), removed_spans, WHITE_SPACE),
    )
    return join_by_id(documents(docs), spans_by_doc, "left").select(
        "doc_id",
        _count_span_words(col("spans")).alias("n_repeated_words"),
        _count_span_words(removed_spans).alias("n_removed_words"),
        coalesce(removed_spans, array()).alias("removed_spans"),
        coalesce(deduplicated_text, "text").alias("text"),
    )


def _build_anchor_bitmaps(anchors: DataFrame) -> DataFrame:
    """Encode each document's anchor indices as a bitmap, which is much smaller than its text."""
    blocks = anchors.groupBy("doc_id", shiftright("number", 6).alias("block"))
    blocks = blocks.agg(expr("bit_or(shiftleft(1L, number % 64))").alias("bits"))
    return blocks.groupBy("doc_id").agg(
        collect_list(struct("block", "bits")).alias("wanted")
    )


def _count_span_words(spans: Column) -> Column:
    total = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return zeroifnull(total).cast("long")
