"""Queries that build the dashboard tables from the source tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.summary import filter_titles_with_year
from reeltally.plans.publish import SUMMARY_STATEMENT, register_views
from reeltally.sources.tables import Sources
from reeltally.storage.warehouse import Warehouse


def titles_known_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows eligible for the dashboard: those with an id and a known year."""
    return filter_titles_with_year(Sources.in_folder(spark, data_dir).titles())


def title_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard summary with a single Spark SQL statement over the shard views."""
    sources = Sources.in_folder(spark, data_dir)
    register_views(sources.ratings(), sources.titles())
    return spark.sql(SUMMARY_STATEMENT)
