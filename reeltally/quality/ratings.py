"""Data quality checks for loaded ratings: completeness, validity, and join loss and fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, when

from reeltally.functions.dates import day_of, known_year
from reeltally.functions.numbers import coalesce_zero
from reeltally.operators.summary import sum_columns
from reeltally.operators.votes import USER_MOVIE_KEY, is_valid_rating
from reeltally.quality.catalog import listings_per_movie


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated `rows` counts of the groups that match `condition`."""
    return coalesce_zero(F.sum(when(condition, col("rows"))))


def count_rows_per_shard(ratings: DataFrame) -> DataFrame:
    """Return row counts, movies and date ranges per non-null shard, plus a null-shard total row."""
    per_movie = ratings.groupBy("shard", "movie_id").agg(
        count("*").alias("rows"),
        count("rating").alias("rated"),
        F.min("rating_date").alias("earliest"),
        F.max("rating_date").alias("latest"),
    )
    aggregates = [
        coalesce_zero(F.sum("rows")).alias("row_count"),
        coalesce_zero(F.sum("rated")).alias("rated_rows"),
        count_distinct("movie_id").alias("movies"),
        F.min("movie_id").alias("min_movie_id"),
        F.max("movie_id").alias("max_movie_id"),
        F.min(day_of("earliest")).alias("first_day"),
        F.max(day_of("latest")).alias("last_day"),
    ]
    per_shard = (
        per_movie.filter(col("shard").isNotNull()).groupBy("shard").agg(*aggregates)
    )
    return per_shard.unionByName(per_movie.agg(*aggregates), allowMissingColumns=True)


def audit_join_loss(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Count the dropped (by cause), matched and output rows of the join to titles, per shard."""
    has_movie_id = col("movie_id").isNotNull()
    match_count = col("joining_rows")
    return (
        ratings.groupBy("shard", "movie_id")
        .agg(count("*").alias("rows"))
        .join(listings_per_movie(titles), "movie_id", "left")
        .groupBy("shard")
        .agg(
            F.sum("rows").alias("input_rows"),
            _count_rows_where(~has_movie_id).alias("null_key_rows"),
            _count_rows_where(has_movie_id & match_count.isNull()).alias(
                "unlisted_rows"
            ),
            _count_rows_where(match_count == 0).alias("no_year_rows"),
            _count_rows_where(match_count > 0).alias("matched_rows"),
            coalesce_zero(F.sum(col("rows") * match_count)).alias("output_rows"),
        )
    )


def source_checks(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Return one row per null, range, uniqueness and referential integrity check.

    Each table is scanned once.
    """
    return _unpivot_check_results(_count_rating_failures(ratings, titles)).unionByName(
        _unpivot_check_results(_count_title_failures(titles))
    )


def _count_rating_failures(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    has_movie_id = isnotnull("movie_id")
    has_user_id = isnotnull("user_id")
    failure_conditions = {
        "user_null": ~has_user_id,
        "rating_null": col("rating").isNull(),
        "date_null": col("rating_date").isNull(),
        "rating_range": ~is_valid_rating(),
    }
    check_names = [*failure_conditions, "pair_repeated"]
    return (
        ratings.groupBy(*USER_MOVIE_KEY)
        .agg(
            count("*").alias("rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .withColumn("pair_repeated", when(has_movie_id & has_user_id, col("rows") - 1))
        .groupBy("movie_id")
        .agg(*sum_columns(["rows", *check_names]))
        .join(listings_per_movie(titles), "movie_id", "left")
        .agg(
            _count_rows_where(~has_movie_id).alias("movie_null"),
            _count_rows_where(has_movie_id & col("title_rows").isNull()).alias(
                "movie_unlisted"
            ),
            *sum_columns(["rows", *check_names]),
        )
    )


def _count_title_failures(titles: DataFrame) -> DataFrame:
    has_movie_id = col("movie_id").isNotNull()
    return (
        titles.groupBy("movie_id")
        .agg(
            count("*").alias("rows"),
            count_if(known_year().isNull()).alias("year_unknown"),
            count_if(col("title").isNull()).alias("title_null"),
        )
        .agg(
            _count_rows_where(~has_movie_id).alias("title_id_null"),
            (_count_rows_where(has_movie_id) - count("movie_id")).alias(
                "title_id_repeated"
            ),
            *sum_columns(["rows", "year_unknown", "title_null"]),
        )
    )


def _unpivot_check_results(failure_counts: DataFrame) -> DataFrame:
    """Unpivot a single row of total `rows` and per-check failure counts into one row per check."""
    return failure_counts.unpivot("rows", None, "check_name", "failures").select(
        "check_name",
        coalesce_zero("rows").alias("checked_rows"),
        coalesce_zero("failures").alias("failing_rows"),
        (coalesce_zero("failures") == 0).alias("passed"),
    )
