"""Read and write Parquet tables bucketed by key, so that joins on that key don't shuffle them.

Spark stores bucketing metadata only in its catalog, so each folder is temporarily registered as an
external table while it is written or its scan is planned.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.functions.quoting import quote_identifiers, quote_string_literal


def write_bucketed_table(
    df: DataFrame,
    uri: str,
    keys: Sequence[str],
    buckets: int,
    sort_by: str | None = None,
) -> None:
    """Overwrite the folder at `uri` with one file per bucket."""
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, list(keys))
    if sort_by:
        writer = writer.sortBy(sort_by)
    with _temp_external_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=uri)


def read_bucketed_table(
    spark: SparkSession, schema: StructType, uri: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed_table` with the same `keys` and `buckets`."""
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quote_identifiers(*keys)}) INTO {buckets} BUCKETS "
            f"LOCATION {quote_string_literal(uri)}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, preserving its files."""
    table_name = f"reeltally_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
