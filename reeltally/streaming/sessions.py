"""Streaming sessionization of each user's votes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from reeltally import schemas
from reeltally.functions.dates import timestamp_ntz_literal
from reeltally.operators.events import get_valid_vote_events
from reeltally.operators.sessions import SESSION_GAP, sessionize
from reeltally.storage.keyed_table import DELETED_COLUMN, KeyedTable
from reeltally.storage.parquet import MAX_PUSHED_IDS, build_id_filter
from reeltally.storage.scratch import materialize
from reeltally.streaming.base import StreamJob


class RatingSessions(StreamJob):
    """Maintains each user's rating sessions, including open ones.

    Spark's session windows require a watermark and drop late events, but here a vote that is weeks
    late must still extend or merge sessions. All votes are therefore stored, and each batch
    recomputes its users' sessions, starting from the earliest one its votes can affect.
    """

    SCHEMA = """user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
        votes bigint, movies bigint, mean_rating double"""
    KEY = ["user_id", "session_start"]

    def __init__(self, spark: SparkSession, out_dir: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, out_dir)
        self.gap = gap
        self.votes = KeyedTable(
            spark, self._path("session_votes"), schemas.SHARD, sorted_by="user_id"
        )
        self.sessions = KeyedTable(
            spark,
            self._path("sessions"),
            self.SCHEMA,
            self.KEY,
            bucketed=True,
            sorted_by="user_id",
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        votes = get_valid_vote_events(stream).select(*schemas.RATING_COLUMNS)
        return {"sessions": self._into(self.sessions, votes, self._rebuild)}

    def _rebuild(self, new_votes: DataFrame, label: str) -> None:
        if self.votes.last_label() != label:
            self.votes.upsert(new_votes, label)
        earliest_votes = new_votes.groupBy("user_id").agg(
            F.min("rating_date").alias("since")
        )
        session_cutoffs = earliest_votes.withColumn("since", col("since") - self.gap)
        affected_sessions = (
            self.sessions.read()
            .filter(_build_pushdown_filter(session_cutoffs, "session_end"))
            .join(earliest_votes, "user_id")
            .filter(col("session_end") + self.gap >= col("since"))
            .select(*self.KEY)
        )
        affected_sessions = materialize(affected_sessions, "reopened")
        vote_cutoffs = materialize(
            earliest_votes.unionByName(
                affected_sessions.withColumnRenamed("session_start", "since")
            )
            .groupBy("user_id")
            .agg(F.min("since").alias("since")),
            "horizons",
        )
        votes = self.votes.read().filter(
            _build_pushdown_filter(vote_cutoffs, "rating_date")
        )
        votes = votes.join(vote_cutoffs, "user_id").filter(
            col("rating_date") >= col("since")
        )
        session_updates = sessionize(votes, self.gap).join(
            affected_sessions, self.KEY, "full"
        )
        self.sessions.upsert(
            session_updates.withColumn(DELETED_COLUMN, isnull("votes")), label
        )


def _build_pushdown_filter(cutoffs: DataFrame, time_column: str) -> Column:
    """Build a pushdown predicate that matches at least all rows at or after each user's `since`.

    Users with the earliest cutoffs are selected by ID, so that a few late votes don't widen the
    scanned time range for all users.
    """
    earliest_cutoffs = cutoffs.orderBy("since").take(MAX_PUSHED_IDS + 1)
    id_filter = build_id_filter(
        "user_id", [row.user_id for row in earliest_cutoffs[:MAX_PUSHED_IDS]]
    )
    if len(earliest_cutoffs) <= MAX_PUSHED_IDS:
        return id_filter
    return id_filter | (
        col(time_column) >= timestamp_ntz_literal(earliest_cutoffs[-1].since)
    )
