"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, randomly reordered for every epoch. A document's virtual
finish time is its queue's cumulative word count, including that document, divided by the source's
target. The queues are merged by finish time and truncated at the budget, so every contiguous part
of the mix contains the sources in their target proportions. See Demers, Keshav and Shenker,
"Analysis and Simulation of a Fair Queueing Algorithm" (1989).

Only ids and sizes are sorted. A null source is treated as a regular source, and documents with no
words are never sampled. Other edge-case documents are handled as described in `corpus`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from reeltally.llm.corpus import WORD, documents, join_by_id, lookup, deduplicate_by_key
from reeltally.operators.joins import join_null_safe
from reeltally.operators.ranking import add_global_rank
from reeltally.storage.scratch import materialize


def mix_documents(
    docs: DataFrame,
    weights: DataFrame | None = None,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its `epoch` and `offset`.

    Both columns come from `interleave_sources` and overwrite existing columns with those names.
    `weights` defaults to the result of `assign_cyclic_weights`.
    """
    sizes = compute_document_sizes(docs)
    weights = assign_cyclic_weights(sizes) if weights is None else weights
    samples = interleave_sources(
        sizes,
        compute_source_targets(sizes, weights, budget, max_epochs),
        max_epochs,
        seed,
    )
    return join_by_id(
        deduplicate_by_key(docs).drop("epoch", "offset"), samples.drop("size"), "inner"
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of `doc_id`, `source` and `size` in words."""
    size = regexp_count("text", lit(WORD)).cast("long").alias("size")
    return materialize(
        documents(docs, "source").select("doc_id", "source", size), "sizes"
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    ranked = add_global_rank(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int | None = None, max_epochs: int = 3
) -> DataFrame:
    """Return each `source` with its `source_size` and the `target` number of words to sample.

    The `budget`, which defaults to the corpus size, is allocated in proportion to `weight`. Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed among
    the other sources. A source without a positive weight gets a target of 0, and multiple weights
    for the same source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup(
        join_null_safe(source_sizes, weights, ["source"], "left"), "sources"
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    total_budget = F.sum("source_size") if budget is None else lit(budget)

    # The allocation per unit of weight only increases, and converges once no new source is capped.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = total_budget - F.sum(when(is_capped, cap).otherwise(0))
        (candidate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if candidate is None or candidate <= words_per_weight:
            target = least(cap.cast("double"), weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = candidate


def interleave_sources(
    sizes: DataFrame, targets: DataFrame, max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Return one row per document occurrence, with `size`, 1-based `epoch` and 0-based `offset`.

    Offsets are in words. Each queue is truncated at the point closest to its target, so the quota
    left unused by an oversized document does not inflate the other sources. The mix ends before the
    first document that would exceed the sum of the `targets`. Ties in finish time are broken by
    lowest id, so the result is deterministic for a given `seed`.
    """
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    queued = (
        join_null_safe(sizes, targets, ["source"], "inner")
        .filter((col("size") > 0) & (col("target") > 0))
        .select("doc_id", "source", "size", "target")
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
    )
    finish_times = (
        _with_cumulative_size(queued, ["source"], ["epoch", "lot", "doc_id"])
        .filter(col("sent") - col("size") / 2 <= col("target"))
        .select(
            "doc_id", "size", "epoch", (col("sent") / col("target")).alias("finish")
        )
    )
    return (
        _with_cumulative_size(finish_times, [], ["finish", "doc_id", "epoch"])
        .filter(col("sent") <= budget)
        .select("doc_id", "size", "epoch", (col("sent") - col("size")).alias("offset"))
    )


def _with_cumulative_size(
    df: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Add `sent`, the running total of `size` per `keys`, without moving a whole key to one task.

    Rows are range-partitioned and materialized, then each partition's running total is offset by
    the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_keys = [*keys, "range"]
    cumulative_words = F.sum("words").over(Window.partitionBy(*keys).orderBy("range"))
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("size").alias("words"))
        .select(*range_keys, (cumulative_words - col("words")).alias("before"))
    )
    range_window = Window.partitionBy(*range_keys).orderBy(*order)
    local_sums = partitioned.withColumn("own", F.sum("size").over(range_window))
    return join_null_safe(
        local_sums, lookup(offsets, "range-starts"), range_keys, "inner"
    ).select(*df.columns, (col("before") + col("own")).alias("sent"))
