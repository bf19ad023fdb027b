"""Parquet read and write helpers shared by all jobs."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from reeltally.functions.quoting import quote_identifiers
from reeltally.session import session_settings
from reeltally.storage.files import escape_glob

MAX_PUSHED_IDS = 2000
# User IDs rarely repeat within a ratings file, so dictionary encoding would only increase its size.
_RATING_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#user_id": "false",
}


def build_id_filter(column: str, ids: Sequence[int]) -> Column:
    """Build a pushdown filter on up to `MAX_PUSHED_IDS` IDs to skip pages in sorted files."""
    id_literals = ", ".join(f"{value:d}L" for value in ids)
    return (
        expr(f"{quote_identifiers(column)} IN ({id_literals})") if ids else lit(False)
    )


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list files with one task per core; Spark defaults to one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, base_path: str | None = None
) -> DataFrame:
    """Read Parquet with an explicit schema, which also works if there are no rows or no paths."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    with session_settings(spark, get_listing_settings(spark)):
        return reader.parquet(*map(escape_glob, paths)).select(
            *map(quote_identifiers, schema.names)
        )


def get_writer_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that shrink dated ratings tables, which are by far the largest."""
    return _RATING_FILE_OPTIONS if {"user_id", "rating_date"} <= set(df.columns) else {}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write Parquet. Overwrite mode replaces all partitions, regardless of the session default."""
    writer = df.write.mode(mode).options(
        partitionOverwriteMode="static", **get_writer_options(df)
    )
    if mode == "append":
        # Reusing an attempt ID would also commit leftover task output from a killed append.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
    writer.partitionBy(*partition_by).parquet(path)


def write_parquet_unsorted(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write Parquet with concurrent writers to avoid a sort when tasks write few partitions."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
    ):
        write_parquet(df, path, partition_by)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` and read it back."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, df.schema, path)
