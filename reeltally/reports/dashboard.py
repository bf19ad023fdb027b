"""Dashboard reports: top-N lists, rankings and rollups of the title summary."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    try_divide,
    when,
)

from reeltally.functions.dates import day_of, decade_of, month_of
from reeltally.functions.numbers import coalesce_zero, integer_divide, quantize_score
from reeltally.operators import summary
from reeltally.operators.joins import prepare_skew_join
from reeltally.operators.ranking import add_global_rank, get_top_n, get_top_n_per_group
from reeltally.operators.summary import (
    TITLE_KEY,
    average_rating,
    sum_columns,
    vote_total_aggs,
)
from reeltally.operators.votes import VALID_RATINGS, is_valid_rating
from reeltally.storage.scratch import materialize


def _ranking_order(*measures: Column) -> list[Column]:
    """Sort by measures descending, breaking ties by title and year for deterministic results."""
    return [
        *(m.desc() for m in measures),
        asc_nulls_last("title"),
        asc("year_of_release"),
    ]


def _drop_null_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(col("rating").isNotNull())


def get_top_rated(title_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the titles with the highest average rating, excluding titles with no votes."""
    rated_titles = title_summary.filter(col("votes_number") > 0)
    return get_top_n(
        rated_titles, _ranking_order(col("avg_rating"), col("votes_number")), limit
    )


def get_most_voted(title_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the titles with the most votes."""
    rated_titles = title_summary.filter(col("votes_number") > 0)
    return get_top_n(
        rated_titles, _ranking_order(col("votes_number"), col("avg_rating")), limit
    )


def get_top_per_decade(
    title_summary: DataFrame, limit: int = 10, min_votes: int = 25
) -> DataFrame:
    """Return each release decade's top-rated titles with at least `min_votes` votes."""
    eligible_titles = title_summary.filter(col("votes_number") >= min_votes)
    sort_order = _ranking_order(col("avg_rating"), col("votes_number"))
    return get_top_n_per_group(eligible_titles, ["decade"], sort_order, limit).select(
        "decade", "place", *TITLE_KEY, "avg_rating", "votes_number"
    )


def rank_by_weighted_rating(
    ratings: DataFrame, titles: DataFrame, prior_votes: int = 25
) -> DataFrame:
    """Rank all titles by Bayesian average, using `prior_votes` votes at the global mean as the prior.

    This keeps a title with only a few five-star votes from ranking first.
    """
    totals = materialize(
        summary.title_totals(_drop_null_ratings(ratings), titles), "title-totals"
    )
    global_mean = totals.select(
        try_divide(F.sum("rating_total").cast("double"), F.sum("votes_number"))
    ).first()[0]
    prior_total = prior_votes * (global_mean or 0.0)
    score = (col("rating_total").cast("double") + prior_total) / (
        col("votes_number") + prior_votes
    )
    scored_titles = totals.select(*TITLE_KEY, "votes_number", score.alias("score"))
    return add_global_rank(
        scored_titles, _ranking_order(quantize_score("score"), col("votes_number"))
    )


def compute_rating_distribution(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each title's rating histogram, exact median and population standard deviation.

    Both statistics are derived from the five bin counts, which avoids sorting the ratings.
    """
    bins = {star: f"stars_{star}" for star in VALID_RATINGS}
    bin_columns = list(bins.values())
    per_movie = (
        ratings.filter(is_valid_rating())
        .groupBy("movie_id")
        .agg(
            *[
                count_if(col("rating") == star).alias(name)
                for star, name in bins.items()
            ]
        )
    )
    histograms = (
        summary.join_titles_to_totals(per_movie, titles, bin_columns)
        .groupBy(*TITLE_KEY)
        .agg(*sum_columns(bin_columns))
        .withColumn("votes_number", sum(map(col, bin_columns)))
    )
    votes = col("votes_number")

    def get_rating_at(position: Column) -> Column:
        below_position = [
            sum(map(col, bin_columns[:end])) < position
            for end in range(1, len(bin_columns))
        ]
        return VALID_RATINGS[0] + sum(flag.cast("int") for flag in below_position)

    median = (
        get_rating_at(integer_divide(votes + 1, 2))
        + get_rating_at(integer_divide(votes, 2) + 1)
    ) / 2
    mean = sum(star * col(name) for star, name in bins.items()) / votes
    variance = (
        sum(col(name) * (star - mean) ** 2 for star, name in bins.items()) / votes
    )
    return histograms.select(
        *TITLE_KEY,
        "votes_number",
        *bin_columns,
        median.alias("median_rating"),
        sqrt(variance).alias("rating_stddev"),
    )


def summarize_series(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Summarize each series: two or more rated titles with the same prefix before the first colon."""
    series_name = trim(substring_index("title", ":", 1))
    return (
        summary.aggregate_movie_title_totals(
            _drop_null_ratings(ratings), titles.filter(series_name != "")
        )
        .groupBy(series_name.alias("series_name"))
        .agg(
            count_distinct("title").alias("instalments"),
            F.min("year_of_release").alias("first_year"),
            F.max("year_of_release").alias("last_year"),
            *sum_columns(),
        )
        .filter(col("instalments") >= 2)
        .select("*", average_rating())
        .drop("rating_total")
    )


def compare_remakes(title_summary: DataFrame) -> DataFrame:
    """Pair each rated remake with the previous rated release of the same title."""
    release_window = Window.partitionBy("title").orderBy("year_of_release")
    measures = ["year_of_release", "avg_rating", "votes_number"]
    lag_columns = [
        lag(name).over(release_window).alias(f"earlier_{name}") for name in measures
    ]
    return (
        title_summary.filter(col("title").isNotNull() & (col("votes_number") > 0))
        .select("title", *measures, *lag_columns)
        .filter(col("earlier_year_of_release").isNotNull())
    )


def compute_decade_rollup(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Roll up movie, rater and vote counts and average rating by release year, decade and overall.

    Only the exact rater counts need row-level data; the rest comes from per-movie totals.
    """
    rollup_keys = ["decade", "year_of_release"]
    vote_totals = (
        summary.aggregate_movie_title_totals(ratings, titles)
        .withColumn("decade", decade_of())
        .rollup(*rollup_keys)
        .agg(count_distinct("movie_id").alias("movies"), *sum_columns())
    )
    # A rollup of empty input returns no rows, but the dashboard always shows a grand total.
    grand_total_placeholder = ratings.sparkSession.range(0, 1, 1, 1).select(
        col("id").alias("raters")
    )
    grain = (
        when(col("decade").isNull(), "all")
        .when(col("year_of_release").isNull(), "decade")
        .otherwise("year")
    )
    count_columns = ["movies", "raters", "votes_number"]
    return (
        vote_totals.unionByName(
            _count_raters_per_level(ratings, titles), allowMissingColumns=True
        )
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(*rollup_keys)
        .agg(
            *[coalesce_zero(F.sum(name)).alias(name) for name in count_columns],
            *sum_columns(["rating_total"]),
        )
        .select(grain.alias("grain"), *rollup_keys, *count_columns, average_rating())
    )


def _count_raters_per_level(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Count distinct `raters` per release year, per decade and overall.

    A rollup would shuffle every rating once per level. Instead, each user's set of years, bounded
    by the number of release years, is shuffled once and then counted toward all levels.
    """
    movie_years = (
        summary.filter_titles_with_year(titles)
        .select("movie_id", "year_of_release")
        .distinct()
    )
    null_int = lit(None).cast("int")

    def build_level_key(decade: Column, year: Column) -> Column:
        return struct(decade.alias("decade"), year.alias("year_of_release"))

    level_keys = concat(
        transform("years", lambda year: build_level_key(decade_of(year), year)),
        transform(
            array_distinct(transform("years", lambda year: decade_of(year))),
            lambda decade: build_level_key(decade, null_int),
        ),
        array(build_level_key(null_int, null_int)),
    )
    return (
        ratings.filter(col("user_id").isNotNull())
        .join(movie_years, "movie_id")
        .groupBy("user_id")
        .agg(collect_set("year_of_release").alias("years"))
        .select(inline(level_keys))
        .groupBy("decade", "year_of_release")
        .agg(count("*").alias("raters"))
    )


def aggregate_by_movie_age(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute vote count and average rating by the movie's age in years when it was rated."""
    per_movie_year = (
        _drop_null_ratings(ratings)
        .filter(col("rating_date").isNotNull())
        .groupBy("movie_id", F.year(day_of()).cast("bigint").alias("rating_year"))
        .agg(*vote_total_aggs())
    )
    return (
        summary.join_titles_to_totals(per_movie_year, titles)
        .groupBy((col("rating_year") - col("year_of_release")).alias("age_years"))
        .agg(count_distinct("movie_id").alias("movies"), *sum_columns())
        .select("age_years", "movies", "votes_number", average_rating())
    )


def build_title_drilldown(
    ratings: DataFrame, titles: DataFrame, phrase: str
) -> DataFrame:
    """Compute monthly vote count and average rating for movies with a title containing `phrase`.

    Matching is case-insensitive for ASCII letters only, so it is locale-independent.
    """

    def lowercase_ascii(text: Column) -> Column:
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)

    matching_movies = (
        titles.filter(
            lowercase_ascii(col("title")).contains(lowercase_ascii(lit(phrase)))
        )
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )
    return (
        ratings.filter(col("rating_date").isNotNull())
        .join(prepare_skew_join(matching_movies), "movie_id")
        .groupBy("movie_id", month_of().alias("rating_month"), "title")
        .agg(*vote_total_aggs())
        .select("movie_id", "rating_month", "title", "votes_number", average_rating())
    )
