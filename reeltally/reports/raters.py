"""Reports with one row per rater."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from reeltally.functions.dates import day_of
from reeltally.operators.joins import repartition_for_aggregation, prepare_hash_join
from reeltally.operators.skew import apply_per_key, hot_keys
from reeltally.operators.summary import get_movie_decades, sum_columns
from reeltally.operators.votes import (
    USER_MOVIE_KEY,
    materialize_latest_votes,
    filter_valid_votes,
)
from reeltally.storage.scratch import materialize


def build_user_profiles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each rater's vote count, mean rating, active period, longest streak and favorite decade."""
    votes = filter_valid_votes(ratings)
    votes_with_decade = votes.join(get_movie_decades(titles), "movie_id", "left")
    return apply_per_key(
        votes_with_decade, "user_id", _aggregate_profiles, hot_keys(votes, "user_id")
    )


def _aggregate_profiles(votes: DataFrame) -> DataFrame:
    return (
        _compute_user_preferences(votes)
        .join(_compute_active_periods(votes), "user_id")
        .select(
            "user_id",
            "votes",
            "movies",
            (col("stars") / col("votes")).alias("mean_rating"),
            "first_day",
            "last_day",
            "active_days",
            "longest_streak",
            "favorite_decade",
        )
    )


def _compute_user_preferences(votes: DataFrame) -> DataFrame:
    decade_sort_key = when(col("decade").isNotNull(), struct(-col("votes"), "decade"))
    return (
        votes.groupBy(*USER_MOVIE_KEY, "decade")
        .agg(count("*").alias("votes"), F.sum("rating").alias("stars"))
        .groupBy("user_id", "decade")
        .agg(count("*").alias("movies"), *sum_columns(["votes", "stars"]))
        .groupBy("user_id")
        .agg(
            min_by("decade", decade_sort_key).alias("favorite_decade"),
            *sum_columns(["votes", "stars", "movies"]),
        )
    )


def _compute_active_periods(votes: DataFrame) -> DataFrame:
    # Gaps and islands: the date minus its row number is constant across a user's consecutive days.
    day_number = row_number().over(Window.partitionBy("user_id").orderBy("day"))
    return (
        votes.select("user_id", day_of().alias("day"))
        .distinct()
        .withColumn("streak", unix_date("day") - day_number)
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
        .groupBy("user_id")
        .agg(
            F.min("start").alias("first_day"),
            F.max("end").alias("last_day"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def compute_rater_deviation(ratings: DataFrame, min_votes: int = 10) -> DataFrame:
    """Compute each active rater's mean absolute deviation from other raters of the same movies.

    The leave-one-out mean subtracts the rater's vote from the movie's totals, avoiding a self-join.
    """
    votes = materialize_latest_votes(ratings)
    movie_totals = materialize(
        votes.groupBy("movie_id")
        .agg(count("*").alias("votes"), F.sum("rating").alias("stars"))
        .filter(col("votes") > 1),
        "movie-totals",
    )
    leave_one_out_mean = (col("stars") - col("rating")) / (col("votes") - 1)
    deviations = votes.join(
        prepare_hash_join(movie_totals, ["movie_id"]), "movie_id"
    ).select(
        "user_id", "rating", F.abs(col("rating") - leave_one_out_mean).alias("gap")
    )
    return (
        repartition_for_aggregation(deviations, ["user_id"], votes.count())
        .groupBy("user_id")
        .agg(
            count("*").alias("compared_votes"),
            avg("gap").alias("mean_gap"),
            (F.min("rating") == F.max("rating")).alias("single_value"),
        )
        .filter(col("compared_votes") >= min_votes)
    )
