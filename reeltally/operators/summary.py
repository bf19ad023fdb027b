"""Aggregation of ratings and the catalog into the dashboard's summary per title and year.

The summary is keyed by title and year, not by movie: ids that share both are merged, and a movie
listed twice in the catalog is counted twice. `reeltally.quality` measures both effects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reeltally.functions.dates import decade_of, has_known_year
from reeltally.functions.numbers import exact_sum, rounded_mean
from reeltally.operators.joins import prepare_skew_join
from reeltally.operators.parcels import join_lookup

TITLE_KEY = ["title", "year_of_release"]
TOTAL_COLUMNS = ["votes_number", "rating_total"]


def filter_titles_with_year(titles: DataFrame) -> DataFrame:
    """Return catalog rows with a non-null `movie_id` and a known year, casting the year to int."""
    return titles.filter(col("movie_id").isNotNull() & has_known_year()).select(
        "movie_id", col("year_of_release").cast("int"), "title"
    )


def get_movie_decades(titles: DataFrame) -> DataFrame:
    """Return the `decade` of each movie's earliest known year, rebalanced for a join to ratings."""
    min_years = (
        filter_titles_with_year(titles)
        .groupBy("movie_id")
        .agg(F.min("year_of_release").alias("year"))
    )
    return prepare_skew_join(
        min_years.select("movie_id", decade_of("year").alias("decade"))
    )


def enrich_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Join each rating to the title and year of every matching catalog row with a known year.

    The catalog grows with the data, so there is no broadcast hint: Spark broadcasts a small one.
    A larger one is partitioned for the join, so no task has to hold all ratings of a hot movie.
    """
    return join_lookup(ratings, filter_titles_with_year(titles), "movie_id")


def vote_total_aggs() -> list[Column]:
    """Return aggregate expressions for the count and exact sum of non-null ratings."""
    return [
        count("rating").alias("votes_number"),
        exact_sum("rating").alias("rating_total"),
    ]


def sum_columns(columns: Sequence[str] = tuple(TOTAL_COLUMNS)) -> list[Column]:
    """Return aggregate expressions that sum partial totals, preserving their column names."""
    return [F.sum(name).alias(name) for name in columns]


def average_rating() -> Column:
    """Compute the dashboard's `avg_rating` from the `vote_total_aggs` columns."""
    return rounded_mean("rating_total", "votes_number").alias("avg_rating")


def join_titles_to_totals(
    movie_totals: DataFrame,
    titles: DataFrame,
    measures: Sequence[str] = tuple(TOTAL_COLUMNS),
) -> DataFrame:
    """Join title and year to per-movie totals, equivalent to joining before aggregation.

    Duplicate catalog rows are collapsed into a count that multiplies the additive `measures`, so
    neither a hot movie nor a heavily duplicated catalog row causes join fan-out.
    """
    duplicate_count = count("*").alias("copies")
    title_counts = (
        filter_titles_with_year(titles)
        .groupBy("movie_id", *TITLE_KEY)
        .agg(duplicate_count)
    )
    return (
        movie_totals.join(title_counts, "movie_id")
        .withColumns({name: col(name) * col("copies") for name in measures})
        .drop("copies")
    )


def aggregate_movie_title_totals(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute `vote_total_aggs` per movie, title and year, aggregating ratings before the join."""
    return join_titles_to_totals(
        ratings.groupBy("movie_id").agg(*vote_total_aggs()), titles
    )


def title_totals(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute `vote_total_aggs` per title and year: the summary's unrounded, mergeable form."""
    return (
        aggregate_movie_title_totals(ratings, titles)
        .groupBy(*TITLE_KEY)
        .agg(*sum_columns())
    )


def format_summary(totals: DataFrame) -> DataFrame:
    """Convert totals per title and year to the dashboard schema."""
    return totals.select(
        *TITLE_KEY, decade_of().alias("decade"), average_rating(), "votes_number"
    )


def summarize_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the decade, average rating and vote count per title and year."""
    return format_summary(title_totals(ratings, titles))


def summarize_enriched(enriched_ratings: DataFrame) -> DataFrame:
    """Build the title summary from ratings already enriched with title and year."""
    return format_summary(enriched_ratings.groupBy(*TITLE_KEY).agg(*vote_total_aggs()))
