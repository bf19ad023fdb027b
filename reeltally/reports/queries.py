"""Entry points that run the reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.summary import summarize_ratings
from reeltally.reports import activity, dashboard, raters
from reeltally.sources.tables import read_table, read_tables


def title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decade, average rating and vote count per title and year without persisting anything."""
    return summarize_ratings(*read_tables(spark, data_dir, "ratings", "titles"))


def top_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by average rating."""
    return dashboard.get_top_rated(title_summary(spark, data_dir))


def most_voted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by vote count."""
    return dashboard.get_most_voted(title_summary(spark, data_dir))


def top_titles_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release decade's ten top-rated titles with at least 25 votes."""
    return dashboard.get_top_per_decade(title_summary(spark, data_dir))


def weighted_title_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by Bayesian average, which shrinks low-vote titles toward the global mean."""
    return dashboard.rank_by_weighted_rating(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def title_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's rating histogram, median and standard deviation to show polarization."""
    return dashboard.compute_rating_distribution(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalments into one summary row per series."""
    return dashboard.summarize_series(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def remake_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each remake's average rating and vote count with those of the previous release."""
    return dashboard.compare_remakes(title_summary(spark, data_dir))


def decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up movie, rater and vote counts and average rating by release year, decade and overall."""
    return dashboard.compute_decade_rollup(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote count and average rating by the movie's age when it was rated."""
    return dashboard.aggregate_by_movie_age(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def title_drilldown(
    spark: SparkSession, data_dir: str, phrase: str = "harbor"
) -> DataFrame:
    """Aggregate ratings by month for movies with a title containing `phrase`."""
    return dashboard.build_title_drilldown(
        *read_tables(spark, data_dir, "ratings", "titles"), phrase
    )


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote, rater, new rater and movie counts and mean rating for each month."""
    return activity.compute_monthly_activity(read_table(spark, data_dir, "ratings"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new raters."""
    return activity.compute_cohort_retention(read_table(spark, data_dir, "ratings"))


def monthly_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten movies by vote count, with their previous month's rank."""
    return activity.build_monthly_chart(read_table(spark, data_dir, "ratings"))


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and rolling 30-day vote counts and means per movie and day with votes."""
    return activity.compute_rating_trend(read_table(spark, data_dir, "ratings"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a movie's vote count spikes tenfold, which suggests coordinated voting."""
    return activity.detect_rating_bursts(read_table(spark, data_dir, "ratings"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each rater's vote count, mean rating, activity and favorite decade."""
    return raters.build_user_profiles(
        *read_tables(spark, data_dir, "ratings", "titles")
    )


def rater_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active rater's deviation from others to find outlier and constant-rating accounts."""
    return raters.compute_rater_deviation(read_table(spark, data_dir, "ratings"))
