"""Top-N selection and global ranking without sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reeltally.storage.scratch import materialize


def get_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their rank in `place`. Each task emits only its own top `n`."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their rank in `place`.

    Spark also applies the limit before the shuffle, so large groups are pruned on the map side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return get_top_n_per_group(df, keys, order, 1).drop("place")


def add_global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based global rank as the bigint column `place`; `order` must have no ties.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. The partitions are materialized so that their counts and rows stay consistent.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        "ranges",
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = coalesce(F.sum("_size").over(preceding_ranges), lit(0))
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("_size"), F.min("_row").alias("_first"))
        .select("_range", (rows_before - col("_first") + 1).alias("_shift"))
    )
    rank = col("_row") + col("_shift")
    return partitioned_df.join(offsets, "_range").select(
        *df.columns, rank.alias("place")
    )
