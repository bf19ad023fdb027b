"""Maintenance job entry points, each run from its initial load on the tables in a data directory.

Output tables are written to `out_dir`, or to a scratch directory if none is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reeltally.maintenance import summaries
from reeltally.operators.summary import format_summary, summarize_ratings, title_totals
from reeltally.sources.tables import read_table, read_tables, resolve_table_path
from reeltally.storage.warehouse import Warehouse


def clean_title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title summary from deduplicated ratings and catalog rows."""
    return summaries.build_clean_summary(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def summary_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard rows affected by duplicate or invalid input, before and after cleaning."""
    tables = read_tables(spark, data_dir, "ratings", "titles")
    return summaries.diff_summaries(
        summarize_ratings(*tables), summaries.build_clean_summary(*tables)
    )


def refresh_title_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store totals for the historical ratings, then add the feed in monthly increments."""
    history, titles, feed = read_tables(
        spark, data_dir, "ratings", "titles", "rating_feed"
    )
    totals = summaries.totals_table(
        spark, Warehouse(spark, out_dir).path(summaries.TITLE_TOTALS)
    )
    totals.replace(title_totals(history, titles))
    summaries.add_monthly_deliveries(totals, feed, titles)
    return format_summary(totals.read())


def summary_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the pending catalog changes will affect the dashboard."""
    tables = read_tables(spark, data_dir, "ratings", "titles", "title_changes")
    return summaries.build_change_report(*tables)
