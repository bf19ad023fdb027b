"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from reeltally.session import estimate_num_partitions, get_shuffle_partitions

# A hash table with this many keys uses about 50 MB per task.
MAX_HASHED_KEYS = 500_000
# Tables up to this row count are below any typical broadcast threshold.
FEW_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key with a potentially skewed table.

    Spark would run the join and the aggregation in one stage, where adaptive query execution (AQE)
    cannot split a hot key. Rebalancing the small aggregate puts the join in a separate stage.
    """
    return aggregated_df.hint("rebalance")


def prepare_unique_key_hash_join(build_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare a materialized table's unique keys for a hash join with a much larger table.

    This avoids sorting the larger side. The keys are counted, then either broadcast or split into
    enough partitions for each to fit in memory.
    """
    num_keys = build_df.count()
    if num_keys <= MAX_HASHED_KEYS:
        return broadcast(build_df.select(*keys))
    num_partitions = estimate_num_partitions(
        build_df.sparkSession, num_keys, MAX_HASHED_KEYS
    )
    return (
        build_df.select(*keys).repartition(num_partitions, *keys).hint("shuffle_hash")
    )


def prepare_hash_join(build_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare a materialized table with few rows per key as the build side of a hash join.

    Neither side is sorted. The probe side is streamed, so a hot key there needs no extra memory.
    If the session's shuffle partitions keep the hash tables small, AQE can also split that key.
    """
    num_rows = build_df.count()
    if num_rows <= FEW_ROWS:
        return build_df
    if num_rows > get_shuffle_partitions(build_df.sparkSession) * MAX_HASHED_KEYS:
        build_df = repartition_for_aggregation(build_df, keys, num_rows)
    return build_df.hint("shuffle_hash")


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Prepare about `size` rows for an aggregation on nearly unique `keys`.

    Map-side partial aggregation would use memory proportional to the input split for little gain.
    Instead, shuffle the rows first, into enough partitions to keep each task's input small.
    """
    if size <= MAX_HASHED_KEYS:
        return df
    return df.repartition(
        estimate_num_partitions(df.sparkSession, size, MAX_HASHED_KEYS), *keys
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like `left.join(right, keys, how)`, except that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(aliases),
        [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
        how,
    )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
