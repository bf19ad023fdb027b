"""Write valid and rejected lines to separate partitions in a single pass over the raw files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from reeltally.storage.files import FileSystemClient, join
from reeltally.storage.parquet import write_parquet_unsorted

LOADED = "loaded"
REJECTED = "rejected"


def outcome_of(is_valid: Column) -> Column:
    """Return the partition column that separates valid lines from rejected ones."""
    return when(is_valid, LOADED).otherwise(REJECTED).alias("outcome")


def outcome_folder(path: str, outcome: str) -> str:
    """Return an outcome's partition directory, which has one subdirectory per input file."""
    return join(path, f"outcome={outcome}")


def make_outcome_folders(spark: SparkSession, path: str) -> None:
    """Create each outcome's partition directory, so readers find it even if it is empty."""
    for outcome in (LOADED, REJECTED):
        FileSystemClient(spark).make_folder(outcome_folder(path, outcome))


def write_outcomes(
    parsed: DataFrame, path: str, loaded_schema: StructType, rejected_schema: StructType
) -> None:
    """Write lines to `path`, using `loaded_schema` if valid and `rejected_schema` otherwise.

    A line is valid if its `reason` is null.
    """
    is_valid = col("reason").isNull()
    columns = [
        when(condition, col(name)).alias(name)
        for condition, schema in (
            (is_valid, loaded_schema),
            (~is_valid, rejected_schema),
        )
        for name in schema.names
        if name != "file_name"
    ]
    rows = parsed.select(outcome_of(is_valid), "file_name", *columns)
    write_parquet_unsorted(rows, path, ["outcome", "file_name"])
    make_outcome_folders(parsed.sparkSession, path)
