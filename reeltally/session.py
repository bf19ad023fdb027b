"""Spark session setup."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# None of these settings affect results. Jobs with many stages and batches generate the same code
# repeatedly, and the two codegen settings ensure it is compiled only once.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "reeltally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or `spark-submit`.

    `SQL_DEFAULTS` apply only to keys that neither of those sets.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    current_settings = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in current_settings:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, workload_size: float, max_per_partition: int
) -> int:
    """Estimate a workload's partition count, rounded up to a multiple of the available parallelism."""
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return parallelism * max(
        1, math.ceil(workload_size / max_per_partition / parallelism)
    )
