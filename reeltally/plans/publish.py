"""Standalone jobs that publish a table directly from Parquet shards."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.summary import summarize_ratings
from reeltally.retries import retry_once
from reeltally.sources.shards import find_matching_paths, read_catalog, read_shards
from reeltally.storage.warehouse import Warehouse

RATINGS_VIEW = "rating_shards"
TITLES_VIEW = "title_catalog"

RATINGS_PATTERN = "ratings*.parquet"
TITLES_PATTERN = "*titles.parquet"
PUBLISHED_SUMMARY_TABLE = "published_summary"

# The summary in Spark SQL, as a starting point for custom queries over the two views.
SUMMARY_STATEMENT = f"""
WITH movie_votes AS (
    SELECT movie_id, count(rating) AS votes, sum(CAST(rating AS DECIMAL(19))) AS stars
    FROM {RATINGS_VIEW} GROUP BY movie_id),
title_votes AS (
    SELECT title, CAST(year_of_release AS INT) AS year_of_release, sum(votes) AS votes_number,
           CAST(sum(stars) AS DECIMAL(24)) AS stars
    FROM movie_votes JOIN {TITLES_VIEW} USING (movie_id)
    WHERE year_of_release BETWEEN -2147483648 AND 2147483647
    GROUP BY 1, 2)
SELECT title, year_of_release, year_of_release - year_of_release % 10 AS decade,
       CAST(round(try_divide(stars, CAST(votes_number AS DECIMAL(13))), 2) AS DOUBLE) AS avg_rating,
       votes_number
FROM title_votes"""


class ShardFolder(NamedTuple):
    """A folder of Parquet datasets, with glob patterns for its ratings and its catalog."""

    path: str
    ratings_pattern: str = RATINGS_PATTERN
    titles_pattern: str = TITLES_PATTERN


def register_views(ratings: DataFrame, titles: DataFrame) -> None:
    """Register the inputs as the temporary views `rating_shards` and `title_catalog`."""
    ratings.createOrReplaceTempView(RATINGS_VIEW)
    titles.createOrReplaceTempView(TITLES_VIEW)


def register_shard_views(spark: SparkSession, folder: ShardFolder) -> None:
    """Read a folder's shards and catalog and register them with `register_views`."""
    ratings = read_shards(
        spark, find_matching_paths(spark, folder.path, folder.ratings_pattern)
    )
    titles = read_catalog(
        spark, find_matching_paths(spark, folder.path, folder.titles_pattern)
    )
    register_views(ratings, titles)


def run_statement(
    spark: SparkSession, folder: ShardFolder, statement: str
) -> DataFrame:
    """Run a Spark SQL statement against the views created by `register_shard_views`."""
    register_shard_views(spark, folder)
    return spark.sql(statement)


def publish_summary(
    folder: ShardFolder, warehouse: Warehouse, table: str = PUBLISHED_SUMMARY_TABLE
) -> DataFrame:
    """Summarize a folder's shards into a new table, without materializing the joined rows.

    A published table is never overwritten: if it exists, `FileExistsError` is raised. Any other
    failure is retried once. The views created by `register_shard_views` remain registered.
    """
    spark = warehouse.spark
    register_shard_views(spark, folder)
    summary = summarize_ratings(spark.table(RATINGS_VIEW), spark.table(TITLES_VIEW))
    return retry_once(table, lambda: warehouse.create(table, summary))
