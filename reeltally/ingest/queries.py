"""Data quality queries on a raw delivery, stored in a data directory as `rating_lines`."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.ingest import sections
from reeltally.sources.tables import read_table
from reeltally.storage.warehouse import Warehouse


def rating_line_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the `quarantine` table with the invalid lines, for the supplier to fix."""
    rejected = sections.get_rejected_lines(read_table(spark, data_dir, "rating_lines"))
    return Warehouse(spark, out_dir).replace("quarantine", rejected)


def section_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start line and length of each movie section."""
    return sections.section_index(read_table(spark, data_dir, "rating_lines"))


def delivery_line_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's lines by validation outcome, to help accept or reject a delivery."""
    return sections.count_lines_by_outcome(read_table(spark, data_dir, "rating_lines"))
