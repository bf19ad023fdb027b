"""Sessionization of each user's votes by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lag, when

from reeltally.functions.dates import time_bucket

SESSION_GAP = timedelta(minutes=30)


def sessionize(votes: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user and session; inactivity longer than `gap` ends a session.

    Votes in the same time bucket of width `gap` always share a session. The window processes one
    row per user and bucket, so its size is bounded by the time range even for the most active user.
    """
    bucketed = votes.withColumn(
        "slot", time_bucket("rating_date", gap // timedelta(microseconds=1))
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = col("first") <= lag("last").over(user_window) + gap
    session_starts = (
        bucketed.groupBy("user_id", "slot")
        .agg(F.min("rating_date").alias("first"), F.max("rating_date").alias("last"))
        .withColumn("opening", when(continues_session, None).otherwise(col("first")))
        .select(
            "user_id", "slot", F.max("opening").over(user_window).alias("session_start")
        )
    )
    return (
        bucketed.join(session_starts, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("rating_date").alias("session_end"),
            count("*").alias("votes"),
            count_distinct("movie_id").alias("movies"),
            avg("rating").alias("mean_rating"),
        )
    )
