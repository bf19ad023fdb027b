"""Title summary maintenance: cleaning, incremental updates and catalog change previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from reeltally.functions.dates import month_of
from reeltally.maintenance.catalog import one_entry_per_movie, with_changes
from reeltally.operators import summary
from reeltally.operators.events import rated_events
from reeltally.operators.joins import join_null_safe
from reeltally.operators.summary import TITLE_KEY
from reeltally.operators.votes import get_latest_votes
from reeltally.storage.keyed_table import KeyedTable

TITLE_TOTALS = "title_totals"

_TOTALS_SCHEMA = (
    "title string, year_of_release int, votes_number bigint, rating_total decimal(38)"
)


def build_clean_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Summarize the latest vote per user and movie, using one dated catalog row per movie."""
    unique_titles = one_entry_per_movie(summary.filter_titles_with_year(titles))
    return summary.summarize_ratings(get_latest_votes(ratings), unique_titles)


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of exact counts and sums, which accumulates votes without rounding error."""
    return KeyedTable(spark, path, _TOTALS_SCHEMA, TITLE_KEY)


def add_delivery(
    totals: KeyedTable, events: DataFrame, titles: DataFrame, batch_id: str
) -> None:
    """Add a batch of feed events to the totals, unless `batch_id` has already been applied."""
    if not totals.has_label(batch_id):
        totals.accumulate(summary.title_totals(rated_events(events), titles), batch_id)


def add_monthly_deliveries(
    totals: KeyedTable, feed: DataFrame, titles: DataFrame
) -> None:
    """Add the feed in one batch per `received_at` month. An event's duplicates share that month."""
    month = month_of("received_at")
    # Collects only one row per calendar month.
    for (month_start,) in sorted(feed.select(month).distinct().collect()):
        add_delivery(
            totals,
            feed.filter(month == month_start),
            titles,
            f"feed-{month_start:%Y-%m}",
        )


def build_change_report(
    ratings: DataFrame, titles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Report summary rows that `changes` would add, drop or alter, aggregating ratings once."""
    movie_totals = ratings.groupBy("movie_id").agg(*summary.vote_total_aggs())

    def build_summary(catalog: DataFrame) -> DataFrame:
        joined = summary.join_titles_to_totals(movie_totals, catalog)
        return summary.format_summary(
            joined.groupBy(*TITLE_KEY).agg(*summary.sum_columns())
        )

    return diff_summaries(
        build_summary(titles), build_summary(with_changes(titles, changes))
    )


def diff_summaries(old_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    """Return the rows that were `added`, `dropped` or `changed` between two title summaries."""
    old, new = (
        df.withColumnsRenamed(
            {"votes_number": f"{side}_votes", "avg_rating": f"{side}_avg"}
        )
        for side, df in (("old", old_summary), ("new", new_summary.drop("decade")))
    )
    change_kind = (
        when(isnull("old_votes"), "added")
        .when(isnull("new_votes"), "dropped")
        .when(col("old_votes") != col("new_votes"), "changed")
        .when(col("old_avg") != col("new_avg"), "changed")
    )
    return (
        join_null_safe(old, new, TITLE_KEY, "full")
        .withColumn("change_kind", change_kind)
        .filter(col("change_kind").isNotNull())
        .select(
            *TITLE_KEY, "change_kind", "old_votes", "new_votes", "old_avg", "new_avg"
        )
    )
