"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

See Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012) for the grouping, and Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection" (2008) for the filters.

1. Deduplicate documents with identical shingle sets, using the lowest id as the representative.
2. Sort shingles by the number of sets that contain them. Shingles unique to one set sort first and
   cannot match, so store only each set's size and shared shingles, and prune sets with too few.
3. Group sets with the same size and prefix.
4. Find pairs of groups that share a prefix shingle and pass the length and positional filters.
5. Expand these candidates into pairs of members and verify them on their full sets.

A to Z are lower-cased, and words are split on ASCII whitespace. A text with fewer than `width`
words yields one shingle, and a text without words has an empty set and matches nothing. Shingles
are compared by 64-bit hash. Other document edge cases are handled as in `corpus`.
"""

import math
from fractions import Fraction
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reeltally.llm.corpus import documents, limit_arrow_batch_size, join_by_id, lookup
from reeltally.llm.kernels import shingles
from reeltally.operators.components import connected_components
from reeltally.operators.joins import prepare_skew_join
from reeltally.session import get_shuffle_partitions
from reeltally.storage.scratch import materialize

SHINGLES_PER_BUCKET = 500_000
BUCKETS_PER_PARTITION = 4
# A shingle in this many sets of one batch is a hot key: it is pre-counted and salted across buckets.
MIN_HOT_SETS = 4
MAX_HOT_SHINGLES = 1_000_000
# Target number of candidates per posting in the first pass, and its growth factor between passes.
FIRST_RIVALS = 16
RIVAL_GROWTH = 16

_POSTING = ["shingle", "group", "size", "rest"]
_OCCURRENCE_SCHEMA = "doc_id long, sets long, shingle long"


def find_duplicate_clusters(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the lowest id in its component.

    Two documents are connected if their Jaccard similarity is at least `threshold`. Pairs already
    in the same component are skipped, which avoids an all-pairs comparison of large near-duplicate
    clusters. Sets are first compared with a few central sets, then frequent shingles are joined in
    passes with a growing candidate limit. The final pass covers all remaining pairs.
    """
    ratio = _to_fraction(threshold)
    members, sets = _build_shingle_sets(docs, width, ratio)
    postings = _build_group_postings(sets, ratio)
    star_edges = _verified(_generate_star_pairs(sets, postings), sets, ratio)
    assignments = _merge_components(
        _init_components(sets), star_edges.select("one", "other")
    )
    candidate_limit = FIRST_RIVALS
    while not (
        cross_postings := _get_cross_component_postings(assignments, postings)
    ).isEmpty():
        edges = _verified(
            _generate_candidate_pairs(
                assignments, cross_postings, ratio, candidate_limit
            ),
            sets,
            ratio,
        )
        assignments = _merge_components(
            assignments, edges.select("component", "other_component")
        )
        pending = cross_postings.where(col("rivals") > candidate_limit)
        if pending.isEmpty():
            break
        postings = pending.select(*_POSTING).distinct()
        candidate_limit = candidate_limit * RIVAL_GROWTH
    components = assignments.select(col("doc_id").alias("representative"), "component")
    return members.join(components, "representative", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and a `doc_id` to `representative` mapping.

    Each pair has a `low` id, a `high` id and their Jaccard `similarity`.
    """
    ratio = _to_fraction(threshold)
    members, sets = _build_shingle_sets(docs, width, ratio)
    assignments = _init_components(sets)
    pairs = _generate_candidate_pairs(
        assignments,
        _get_cross_component_postings(assignments, _build_group_postings(sets, ratio)),
        ratio,
    )
    similar_pairs = _verified(pairs, sets, ratio).select(
        *_ordered_pair("one", "other"), "similarity"
    )
    return similar_pairs, members.select("doc_id", "representative")


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _meets_threshold(count: Column, total: Column, ratio: Fraction) -> Column:
    return count.cast("long") * ratio.denominator >= total * ratio.numerator


@limit_arrow_batch_size
def _build_shingle_sets(
    docs: DataFrame, width: int, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `representative`, and the sets of representatives that may match.

    Most sets have so many unique shingles that a slice of the hash space is enough to rule out any
    match. Only the remaining sets are shuffled in full.
    """
    docs = documents(docs)
    slices = min(shingles.HASH_SLICES, math.ceil(shingles.HASH_SLICES * (1.1 - ratio)))
    members = _assign_representatives(docs, width, slices)
    is_representative = (col("doc_id") == col("representative")) & (col("size") > 0)
    representatives = members.where(is_representative)
    excluded = members.where(~is_representative)
    docs = join_by_id(docs, excluded.select("doc_id"), "left_anti", reused=True)
    hot = _find_hot_shingles(docs, width)

    shared_in_slices = _find_shared_shingles(
        docs, representatives.select("sliced"), width, slices, hot
    )
    max_shared = col("size") - col("sliced") + zeroifnull("count")
    candidates = representatives.join(
        shared_in_slices.groupBy("doc_id").count(), "doc_id", "left"
    )
    candidates = candidates.where(
        _meets_threshold(max_shared, col("size"), ratio)
    ).select("doc_id", "size")
    candidates = lookup(candidates, "hopeful")

    docs = join_by_id(docs, candidates.select("doc_id"), "left_semi")
    rarest_first = sort_array(collect_list(struct("sets", "shingle")))["shingle"]
    sets = (
        _find_shared_shingles(
            docs, candidates.select("size"), width, shingles.HASH_SLICES, hot
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(rarest_first.alias("shared"))
        .join(candidates, "doc_id")
        .where(_meets_threshold(size("shared"), col("size"), ratio))
        .withColumn("group", xxhash64("size", _prefix_shingles(ratio)))
    )
    return members, materialize(sets, "sets")


def _assign_representatives(docs: DataFrame, width: int, slices: int) -> DataFrame:
    signatures = docs.mapInArrow(
        partial(shingles.compute_set_signatures, width=width, slices=slices),
        "doc_id long, size long, sliced long, digest_a long, digest_b long",
    )
    signatures = materialize(signatures, "digests")
    dedup_keys = ["size", "digest_a", "digest_b"]
    min_ids = (
        signatures.where(col("size") > 0)
        .groupBy(*dedup_keys)
        .agg(F.min("doc_id").alias("first"))
    )
    members = signatures.join(prepare_skew_join(min_ids), dedup_keys, "left").select(
        "doc_id", "size", "sliced", coalesce("first", "doc_id").alias("representative")
    )
    return materialize(members, "members")


def _find_hot_shingles(docs: DataFrame, width: int) -> pd.Series:
    """Return the most frequent shingles with lower-bound counts. Affects only performance."""
    find_frequent = partial(
        shingles.find_locally_frequent_shingles, width=width, min_sets=MIN_HOT_SETS
    )
    totals = (
        docs.mapInArrow(find_frequent, "shingle long, sets long")
        .groupBy("shingle")
        .sum("sets")
    )
    top = totals.orderBy(desc("sum(sets)"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    return pd.Series(top["sum(sets)"].to_numpy(), top["shingle"].to_numpy())


def _find_shared_shingles(
    docs: DataFrame, sizes: DataFrame, width: int, slices: int, hot: pd.Series
) -> DataFrame:
    """Return one row per `doc_id` and shared `shingle`, with the number of `sets` containing it."""
    total_shingles = sizes.groupBy().sum().first()[0] or 0
    min_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    n_buckets = max(min_buckets, math.ceil(total_shingles / SHINGLES_PER_BUCKET))
    assign_buckets = partial(
        shingles.partition_shingles,
        width=width,
        slices=slices,
        buckets=n_buckets,
        hot=hot,
    )
    return (
        docs.mapInArrow(
            assign_buckets, "bucket long, shingles array<long>, owners array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: shingles.find_shared_shingles(rows, hot), _OCCURRENCE_SCHEMA
        )
    )


def _prefix_shingles(ratio: Fraction) -> Column:
    """Return the prefix of a set's shared shingles that any similar set must overlap."""
    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    return F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))


def _build_group_postings(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build an inverted index with one row per `group` and prefix `shingle`.

    `rest` is the length of the set's suffix starting at that shingle.
    """
    groups = sets.groupBy(
        "group",
        "size",
        size("shared").alias("n_shared"),
        _prefix_shingles(ratio).alias("prefix"),
    ).agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
    return (
        materialize(groups, "groups")
        .select("*", posexplode("prefix").alias("position", "shingle"))
        .withColumn("rest", col("n_shared") - col("position"))
        .drop("prefix")
    )


def _generate_star_pairs(sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair members with their group leader, and leaders with each shingle's most central leader."""
    centrality = struct(col("size") - col("n_shared"), -col("members"), "leader")
    centers = postings.groupBy("shingle").agg(
        F.min(centrality)["leader"].alias("center")
    )
    center_pairs = postings.join(prepare_skew_join(centers), "shingle").select(
        "leader", "center"
    )
    leaders = postings.where(col("position") == 0).select("group", "leader")
    leader_pairs = sets.join(leaders, "group").select("doc_id", "leader")
    return (
        center_pairs.union(leader_pairs)
        .toDF("one", "other")
        .where("one != other")
        .distinct()
    )


def _init_components(sets: DataFrame) -> DataFrame:
    return sets.select("doc_id", "group", col("doc_id").alias("component"))


def _merge_components(assignments: DataFrame, component_pairs: DataFrame) -> DataFrame:
    """Merge the given pairs of components and return each set's `group` and updated `component`."""
    edges = materialize(
        component_pairs.select(*_ordered_pair(*component_pairs.columns)).distinct(),
        "links",
    )
    if edges.isEmpty():
        return assignments
    component_mapping = connected_components(edges).toDF("component", "united")
    joined = assignments.join(component_mapping, "component", "left")
    component = coalesce("united", "component").alias("component")
    return lookup(joined.select("doc_id", "group", component), "cells")


def _get_cross_component_postings(
    assignments: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the postings, per `component`, of prefix shingles that occur in multiple components.

    `is_main` flags the component with the most postings for a shingle, and `rivals` counts that
    shingle's postings in all other components.
    """
    components = assignments.select("group", "component").distinct()
    postings = postings.select(*_POSTING).join(components, "group")
    largest_component = F.max(struct("count", "component"))["component"]
    shared_shingles = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            largest_component.alias("main"),
            (F.sum("count") - F.max("count")).alias("rivals"),
        )
        .where(col("rivals") > 0)
    )
    cross_postings = postings.join(prepare_skew_join(shared_shingles), "shingle")
    return materialize(
        cross_postings.withColumn("is_main", expr("component = main")), "contested"
    )


def _generate_candidate_pairs(
    assignments: DataFrame,
    cross_postings: DataFrame,
    ratio: Fraction,
    candidate_limit: int | None = None,
) -> DataFrame:
    """Return cross-component pairs of sets whose groups pass the length and positional filters.

    A shingle's main component is never self-joined. If a shingle's `rivals` count exceeds
    `candidate_limit`, its postings are hashed into buckets and paired only within each bucket.
    """
    n_buckets = ceil(col("rivals") / candidate_limit) if candidate_limit else lit(1)
    bucket = pmod(xxhash64("shingle", "group", "component", n_buckets), n_buckets)
    cross_postings = cross_postings.withColumn("lot", bucket)
    # Similar sets overlap by at least this fraction of the sum of their sizes.
    min_overlap_ratio = ratio / (1 + ratio)
    smaller = cross_postings.where(
        _meets_threshold(col("rest"), 2 * col("size"), min_overlap_ratio)
    ).alias("a")
    joinable_flags = when(col("is_main"), lit([False])).otherwise(lit([False, True]))
    larger = cross_postings.withColumn("is_main", explode(joinable_flags)).alias("b")
    a_size, b_size = col("a.size"), col("b.size")
    group_pairs = (
        smaller.join(larger, ["shingle", "lot", "is_main"])
        .where(col("a.component") != col("b.component"))
        .where(struct("a.size", "a.component") < struct("b.size", "b.component"))
        .where(_meets_threshold(a_size, b_size, ratio))
        .where(
            _meets_threshold(
                least("a.rest", "b.rest"), a_size + b_size, min_overlap_ratio
            )
        )
        .select("a.group", "a.component", "b.group", "b.component")
        .toDF("group", "component", "other_group", "other_component")
        .distinct()
    )
    other_assignments = assignments.select("doc_id", "group", "component")
    other_assignments = other_assignments.toDF(
        "other", "other_group", "other_component"
    )
    return (
        group_pairs.join(assignments, ["group", "component"])
        .join(other_assignments, ["other_group", "other_component"])
        .select(col("doc_id").alias("one"), "other", "component", "other_component")
    )


def _verified(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    def alias_sets(name: str) -> DataFrame:
        return sets.select("doc_id", "size", "shared").toDF(
            name, f"{name}_size", f"{name}_set"
        )

    intersection_size = size(array_intersect("one_set", "other_set"))
    union_size = col("one_size") + col("other_size") - intersection_size
    return (
        pairs.join(alias_sets("other"), "other")
        .join(alias_sets("one"), "one")
        .where(
            _meets_threshold(
                intersection_size,
                col("one_size") + col("other_size"),
                ratio / (1 + ratio),
            )
        )
        .select(*pairs.columns, (intersection_size / union_size).alias("similarity"))
    )


def _ordered_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    ]
