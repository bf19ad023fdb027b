"""Filtering and deduplication of the rating feed, for both batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reeltally.operators.votes import (
    has_user_movie_and_date,
    is_valid_rating,
    filter_valid_votes,
)

# For each user and movie, the event that sorts last by these columns takes precedence.
EVENT_ORDER = ["rating_date", "event_id"]

ALLOWED_LATENESS = timedelta(hours=24)


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether an event was received more than `allowed_lateness` after its event time."""
    return col("received_at") > col("rating_date") + allowed_lateness


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, with no watermark since duplicates can arrive arbitrarily late."""
    return feed.dropDuplicates(["event_id"])


def rated_events(feed: DataFrame) -> DataFrame:
    """Return deduplicated events with a non-null rating, valid or not."""
    return deduplicate_events(feed.filter(col("rating").isNotNull()))


def get_valid_vote_events(feed: DataFrame) -> DataFrame:
    """Return deduplicated events that are valid votes."""
    return deduplicate_events(filter_valid_votes(feed))


def revisions(feed: DataFrame) -> DataFrame:
    """Return events that upsert a user's rating of a movie, or delete it if `rating` is null."""
    return feed.filter(
        has_user_movie_and_date() & (is_valid_rating() | col("rating").isNull())
    )
