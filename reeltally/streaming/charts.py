"""Streaming jobs that aggregate votes per movie over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, lit, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.functions.dates import day_of
from reeltally.operators.events import ALLOWED_LATENESS, is_late, get_valid_vote_events
from reeltally.operators.ranking import get_first_per_group, get_top_n_per_group
from reeltally.storage.keyed_table import DELETED_COLUMN, KeyedTable
from reeltally.storage.lock import exclusive_run
from reeltally.storage.scratch import materialize
from reeltally.streaming.base import StreamJob, parse_batch_number


class DailyVotes(StreamJob):
    """Aggregates vote count and mean rating per movie and day, saving late votes for a backfill.

    Lateness is based on each event's own event and arrival times rather than a watermark, so it
    doesn't depend on batch boundaries. Backfilled votes are stored in separate rows of the daily
    table, so streaming upserts never overwrite them.
    """

    SCHEMA = (
        "rating_day date, movie_id bigint, is_late boolean, votes bigint, stars bigint"
    )
    KEY = ["movie_id", "rating_day", "is_late"]
    LATE_SCHEMA = StructType(list(schemas.RATING_FEED)).add("batch", "long")

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        grace_period: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, out_dir)
        self.grace = grace_period
        self.daily = KeyedTable(
            spark, self._path("daily_votes"), self.SCHEMA, self.KEY, True
        )
        self.late = KeyedTable(spark, self._path("late_votes"), self.LATE_SCHEMA)

    def result(self) -> DataFrame:
        """Return daily aggregates for on-time votes only."""
        mean_rating = (col("stars") / col("votes")).alias("mean_rating")
        on_time = self.daily.read().filter(~col("is_late"))
        return on_time.select("rating_day", "movie_id", "votes", mean_rating)

    def with_backfills(self) -> DataFrame:
        """Return daily aggregates including backfilled votes, with their count in `late_votes`."""
        grouped = self.daily.read().groupBy("rating_day", "movie_id")
        return grouped.agg(
            F.sum("votes").alias("votes"),
            F.sum(col("votes") * col("is_late").cast("int")).alias("late_votes"),
            (F.sum("stars") / F.sum("votes")).alias("mean_rating"),
        )

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> None:
        with exclusive_run(self.spark, self.out_dir):
            super().run(stream, trigger_interval)

    def backfill(self) -> None:
        """Add late votes received since the last backfill to the daily table. Call between runs.

        The update is labelled with the last batch it covers, which makes the backfill idempotent.
        """
        with exclusive_run(self.spark, self.out_dir):
            latest_batch = last_backfilled = parse_batch_number(self.late.last_label())
            while last_backfilled >= 0 and not self.daily.has_label(
                f"backfill-{last_backfilled}"
            ):
                last_backfilled -= 1
            if last_backfilled < latest_batch:
                votes = self.late.read().filter(col("batch") > last_backfilled)
                self.daily.accumulate(
                    self._per_day(votes, late=True), f"backfill-{latest_batch}"
                )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        daily_totals = self._per_day(
            get_valid_vote_events(stream.filter(~is_late(self.grace))), late=False
        )
        late_votes = get_valid_vote_events(stream.filter(is_late(self.grace)))
        return {
            "daily_votes": self._into(self.daily, daily_totals, self.daily.upsert),
            "late_votes": self._into(self.late, late_votes, self._set_aside),
        }

    def _set_aside(self, votes: DataFrame, label: str) -> None:
        self.late.upsert(
            votes.withColumn("batch", lit(parse_batch_number(label))), label
        )

    @staticmethod
    def _per_day(votes: DataFrame, late: bool) -> DataFrame:
        return (
            votes.groupBy(day_of().alias("rating_day"), "movie_id")
            .agg(count("*").alias("votes"), F.sum("rating").alias("stars"))
            .withColumn("is_late", lit(late))
        )


class TrendingMovies(StreamJob):
    """Maintains the top `size` movies by vote count per sliding window of `days` calendar days."""

    SCHEMA = "window_start date, place int, movie_id bigint, votes bigint, mean_rating double"

    def __init__(
        self, spark: SparkSession, out_dir: str, days: int = 7, size: int = 10
    ):
        super().__init__(spark, out_dir)
        self.days = days
        self.size = size
        self.chart = KeyedTable(
            spark, self._path("trending"), self.SCHEMA, ["window_start"]
        )

    def result(self) -> DataFrame:
        return self.chart.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = (
            get_valid_vote_events(stream)
            .groupBy(window("rating_date", f"{self.days} days", "1 day"), "movie_id")
            .agg(count("*").alias("votes"), avg("rating").alias("mean_rating"))
            .withColumn("window_start", day_of("window.start"))
            .drop("window")
        )
        return {"trending": self._into(self.chart, counts, self._rechart)}

    def _leaders(self, counts: DataFrame) -> DataFrame:
        order_by = [desc("votes"), asc("movie_id")]
        return get_top_n_per_group(counts, ["window_start"], order_by, self.size)

    def _rechart(self, changed_counts: DataFrame, label: str) -> None:
        """Update the top N movies of each changed window.

        Counts only increase, so the only candidates are the previous top N and the changed rows.
        """
        top_changed = materialize(self._leaders(changed_counts), "risers")
        candidates = (
            self.chart.lookup(top_changed).drop(DELETED_COLUMN).unionByName(top_changed)
        )
        latest_counts = get_first_per_group(
            candidates, ["window_start", "movie_id"], [desc("votes")]
        )
        self.chart.upsert(self._leaders(latest_counts), label)
