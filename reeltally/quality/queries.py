"""Queries that run the data quality checks on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.quality import ratings
from reeltally.sources.tables import read_table, read_tables


def shard_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, movies and date ranges per shard and overall, to detect missing shards."""
    return ratings.count_rows_per_shard(read_table(spark, data_dir, "ratings"))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eleven pass/fail checks to validate ratings and titles before downstream builds."""
    return ratings.source_checks(*read_tables(spark, data_dir, "ratings", "titles"))


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings dropped or duplicated by the join to titles, by shard and cause."""
    return ratings.audit_join_loss(*read_tables(spark, data_dir, "ratings", "titles"))
