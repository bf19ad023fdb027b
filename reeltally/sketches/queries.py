"""Entry points that run the approximate queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sketches import distributions, raters
from reeltally.sources.tables import read_table, read_tables
from reeltally.storage.warehouse import Warehouse


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per title."""
    return raters.estimate_title_reach(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def approx_active_raters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each day's raters and estimate daily, weekly and monthly active raters."""
    sketches = raters.build_daily_sketches(read_table(spark, data_dir, "ratings"))
    return raters.estimate_active_raters(
        Warehouse(spark, out_dir).replace("daily_raters", sketches)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of raters shared by each pair of release decades."""
    return raters.estimate_audience_overlap(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of votes per user, votes per movie and mean rating per movie."""
    return distributions.estimate_vote_quantiles(read_table(spark, data_dir, "ratings"))


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter movies in each shard."""
    return distributions.find_heavy_hitter_movies(
        read_table(spark, data_dir, "ratings")
    )
