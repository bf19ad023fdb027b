"""Compressed columnar shuffles for tables with many rows and few columns.

Spark's row-based shuffle takes about three times the space of the same ids in columnar form. Here,
each task packs its rows into compressed batches (parcels) by target partition. Partitioning depends
only on row values, so task retries neither lose nor duplicate rows. Tables for which `should_pack`
is false use Spark's standard shuffle.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64

from reeltally.kernels import parcels as kernel
from reeltally.operators.joins import (
    FEW_ROWS,
    MAX_HASHED_KEYS,
    repartition_for_aggregation,
    prepare_hash_join,
)
from reeltally.session import estimate_num_partitions

ROWS_PER_TASK = 1_000_000
# Below this range, Python worker overhead dominates. Above it, batches would be mostly headers.
MIN_ROWS, MAX_ROWS = 500_000, 5_000_000_000
# Number of salt buckets: a join spreads each key's rows over this many partitions.
_LANES = 8


def should_pack(size: int) -> bool:
    """Check whether a columnar shuffle is worthwhile for `size` rows. Affects performance only."""
    return MIN_ROWS < size <= MAX_ROWS


def repartition_by_id(rows: DataFrame, number: Column, num_tasks: int) -> DataFrame:
    """Shuffle each row to partition `number` modulo `num_tasks`. `number` must be non-null."""
    batches = _packed(rows, pmod(number, lit(num_tasks))).repartitionById(
        num_tasks, "task"
    )
    return batches.mapInArrow(kernel.unpack, rows.schema.toNullable())


def map_sorted(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` on about `size` rows, partitioned by `keys` and sorted by `keys`, `order`.

    Keys must not be skewed. One Python worker unpacks and maps; a second would double memory use.
    """
    order = [*keys, *order]
    return _pack_and_shuffle_by_key(rows, keys, size).mapInArrow(
        lambda batches: func(kernel.unpack_sorted(batches, order)), schema
    )


def aggregate_duplicates(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Group about `size` rows by `keys`, returning each other column's maximum and the `count`."""
    value_cols = [name for name in rows.columns if name not in keys]
    if not should_pack(size):
        grouped = repartition_for_aggregation(rows, keys, size).groupBy(*keys)
        return grouped.agg(
            *[F.max(c).alias(c) for c in value_cols], count("*").alias("count")
        )
    rows = rows.select(*keys, *value_cols, lit(1).cast("long").alias("count"))
    aggregates = dict.fromkeys(value_cols, "max") | {"count": "sum"}
    merge = partial(kernel.merge, keys=list(keys), aggregates=aggregates)
    return _pack_and_shuffle_by_key(rows, keys, size).mapInArrow(
        merge, rows.schema.toNullable()
    )


def join_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join `rows` with a much smaller materialized lookup table on an integer `key`.

    Each task streams its rows against one partition of the lookup table, so a hot key needs little
    memory. Output rows come in runs of the same key, so the added columns compress well on disk.
    """
    columns = [*rows.columns, *(name for name in lookup_df.columns if name != key)]
    native_join = rows.join(lookup_df, key).select(*columns)
    num_keys = lookup_df.count()
    if num_keys <= FEW_ROWS:
        return native_join
    if rows.isStreaming or not should_pack(num_rows := rows.count()):
        return rows.join(prepare_hash_join(lookup_df, [key]), key).select(*columns)
    num_tasks = estimate_num_partitions(rows.sparkSession, num_rows, ROWS_PER_TASK)
    num_key_buckets = math.ceil(max(num_tasks / _LANES, num_keys / MAX_HASHED_KEYS))
    base_task = pmod(xxhash64(col(key).cast("long")), lit(num_key_buckets)) * _LANES
    salt = pmod(xxhash64(*rows.columns), lit(_LANES))
    salted_tasks = explode(sequence("task", col("task") + _LANES - 1))
    build_df = _packed(lookup_df.dropna(subset=key), base_task).withColumn(
        "task", salted_tasks
    )
    probe_df = _packed(rows.dropna(subset=key), base_task + salt)
    return (
        build_df.withColumn("streamed", lit(False))
        .unionByName(probe_df.withColumn("streamed", lit(True)))
        .repartitionById(num_key_buckets * _LANES, "task")
        .sortWithinPartitions("streamed")
        .mapInArrow(partial(kernel.join, key=key), native_join.schema.toNullable())
    )


def _pack_and_shuffle_by_key(
    rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    num_tasks = estimate_num_partitions(rows.sparkSession, size, ROWS_PER_TASK)
    return _packed(rows, pmod(F.hash(*keys), lit(num_tasks))).repartitionById(
        num_tasks, "task"
    )


def _packed(rows: DataFrame, task: Column) -> DataFrame:
    return rows.select(task.cast("int").alias("_task"), "*").mapInArrow(
        kernel.pack, kernel.SCHEMA
    )
