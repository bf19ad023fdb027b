"""Reports on voting activity over time.

Every report first aggregates the votes by day or month, so window partition sizes are bounded by
the date range rather than by a movie's vote count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    map_from_entries,
    months_between,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from reeltally.functions.dates import day_of, month_of
from reeltally.functions.numbers import coalesce_zero
from reeltally.operators.ranking import get_top_n_per_group
from reeltally.operators.votes import filter_valid_votes
from reeltally.storage.scratch import materialize


def _vote_count_and_sum_aggs() -> list[Column]:
    return [count("*").alias("votes"), F.sum("rating").alias("stars")]


def _aggregate_by_movie_day(ratings: DataFrame) -> DataFrame:
    votes = filter_valid_votes(ratings)
    return votes.groupBy("movie_id", day_of().alias("rating_day")).agg(
        *_vote_count_and_sum_aggs()
    )


def _aggregate_by_movie_month(ratings: DataFrame) -> DataFrame:
    votes = filter_valid_votes(ratings)
    return votes.groupBy("movie_id", month_of().alias("rating_month")).agg(
        *_vote_count_and_sum_aggs()
    )


def _movie_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-movie range window from `start` to `end` days relative to the current row."""
    return Window.partitionBy("movie_id").orderBy("day_no").rangeBetween(start, end)


def _explode_months(start: str, end: Column | str) -> Column:
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))


def _count_users_by_cohort_month(ratings: DataFrame) -> DataFrame:
    """Count `users` by cohort month (the month of their first vote) and activity month."""
    return (
        filter_valid_votes(ratings)
        .select("user_id", month_of().alias("rating_month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("rating_month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", "rating_month")
        .agg(count("*").alias("users"))
    )


def compute_monthly_activity(ratings: DataFrame) -> DataFrame:
    """Compute monthly votes, active and new raters, rated movies and mean rating, filling gaps."""
    is_new = col("cohort_month") == col("rating_month")
    rater_stats = (
        _count_users_by_cohort_month(ratings)
        .groupBy("rating_month")
        .agg(
            F.sum("users").alias("raters"),
            F.sum(when(is_new, col("users"))).alias("new_raters"),
        )
    )
    movie_stats = (
        _aggregate_by_movie_month(ratings)
        .groupBy("rating_month")
        .agg(
            count("*").alias("movies"),
            F.sum("votes").alias("votes"),
            (F.sum("stars") / F.sum("votes")).alias("mean_rating"),
        )
    )
    # Fill gaps: each active month also generates rows for the empty months that follow it.
    next_active = lead("active_month").over(Window.orderBy("active_month"))
    is_active = col("rating_month") == col("active_month")
    count_columns = ["votes", "raters", "new_raters", "movies"]
    previous_votes = lag("votes").over(Window.orderBy("rating_month"))
    return (
        movie_stats.join(rater_stats, "rating_month")
        .withColumnRenamed("rating_month", "active_month")
        .withColumn("last_month", coalesce(add_months(next_active, -1), "active_month"))
        .withColumn("rating_month", _explode_months("active_month", "last_month"))
        .select(
            "rating_month",
            *[
                coalesce_zero(when(is_active, col(name))).alias(name)
                for name in count_columns
            ],
            when(is_active, col("mean_rating")).alias("mean_rating"),
        )
        .withColumn("votes_change", col("votes") - previous_votes)
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of new raters who vote in each later month."""
    last_month = F.max("last_active").over(Window.partitionBy())
    cohorts = (
        _count_users_by_cohort_month(ratings)
        .groupBy("cohort_month")
        .agg(
            map_from_entries(collect_list(struct("rating_month", "users"))).alias(
                "by_month"
            ),
            F.max("rating_month").alias("last_active"),
        )
        .withColumn("last_month", last_month)
    )
    return (
        cohorts.withColumn("month", _explode_months("cohort_month", "last_month"))
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
            try_element_at("by_month", "cohort_month").alias("cohort_users"),
            coalesce_zero(try_element_at("by_month", "month")).alias("active_users"),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def build_monthly_chart(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` most-voted movies, with their rank in the previous month.

    The previous rank may be far outside the top N. To avoid ranking entire months, it is computed
    by counting the movies that ranked at least as high as each of the few charted movies.
    """
    # A larger sort key ranks higher; the bitwise complement reverses the order of the ids.
    sort_key = struct("votes", "stars", bitwise_not("movie_id").alias("reversed_id"))
    totals = materialize(_aggregate_by_movie_month(ratings), "movie-months").withColumn(
        "standing", sort_key
    )
    rank_order = [desc("votes"), desc("stars"), asc("movie_id")]
    chart = materialize(
        get_top_n_per_group(totals, ["rating_month"], rank_order, top_n), "chart"
    )
    previous_month = totals.select(
        add_months("rating_month", 1).alias("rating_month"),
        "movie_id",
        col("standing").alias("earlier_standing"),
    )
    join_keys = ["rating_month", "movie_id"]
    # Both broadcasts hold at most `top_n` rows per calendar month.
    charted_movies = previous_month.join(broadcast(chart.select(*join_keys)), join_keys)
    previous_ranks = (
        previous_month.select("rating_month", col("earlier_standing").alias("rival"))
        .join(broadcast(charted_movies), "rating_month")
        .filter(col("rival") >= col("earlier_standing"))
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return chart.join(previous_ranks, join_keys, "left").select(
        "rating_month",
        "place",
        "movie_id",
        "votes",
        (col("stars") / col("votes")).alias("mean_rating"),
        "previous_place",
    )


def compute_rating_trend(ratings: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each movie's cumulative and rolling vote count and mean rating per day with votes."""
    daily_totals = _aggregate_by_movie_day(ratings).withColumn(
        "day_no", unix_date("rating_day")
    )
    cumulative_window = _movie_day_window(Window.unboundedPreceding, 0)
    expired_window = _movie_day_window(Window.unboundedPreceding, -window_days)
    total_votes, total_stars = (
        F.sum(name).over(cumulative_window) for name in ("votes", "stars")
    )
    recent_votes = total_votes - coalesce_zero(F.sum("votes").over(expired_window))
    recent_stars = total_stars - coalesce_zero(F.sum("stars").over(expired_window))
    return daily_totals.select(
        "movie_id",
        "rating_day",
        "votes",
        total_votes.alias("total_votes"),
        (total_stars / total_votes).alias("total_mean"),
        recent_votes.alias("recent_votes"),
        (recent_stars / recent_votes).alias("recent_mean"),
    )


def detect_rating_bursts(
    ratings: DataFrame, min_votes: int = 10, factor: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Find days on which a movie got at least `factor` times its trailing average daily votes.

    Comparing `day_mean` with `other_mean` shows in which direction a campaign pushed the rating.
    """
    daily_totals = _aggregate_by_movie_day(ratings).withColumn(
        "day_no", unix_date("rating_day")
    )
    full_window = _movie_day_window(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    votes, stars = col("votes"), col("stars")
    other_mean = try_divide(
        F.sum(stars).over(full_window) - stars, F.sum(votes).over(full_window) - votes
    )
    return daily_totals.select(
        "movie_id",
        "rating_day",
        "votes",
        coalesce_zero(F.sum(votes).over(_movie_day_window(-lookback_days, -1))).alias(
            "prior_votes"
        ),
        (stars / votes).alias("day_mean"),
        other_mean.alias("other_mean"),
    ).filter(
        (votes >= min_votes) & (lookback_days * votes >= factor * col("prior_votes"))
    )
