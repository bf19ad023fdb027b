"""Streaming jobs that incrementally update the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reeltally.maintenance.summaries import totals_table
from reeltally.operators.events import rated_events
from reeltally.operators.summary import enrich_ratings, format_summary, title_totals
from reeltally.storage.keyed_table import KeyedTable
from reeltally.streaming.base import StreamJob


class EnrichedRatings(StreamJob):
    """Appends each rated event exactly once, enriched with its movie's title and release year."""

    SCHEMA = """event_id bigint, movie_id bigint, user_id bigint, rating bigint,
        rating_date timestamp_ntz, year_of_release int, title string"""

    def __init__(self, spark: SparkSession, out_dir: str, titles: DataFrame):
        super().__init__(spark, out_dir)
        self.titles = titles
        self.enriched = KeyedTable(spark, self._path("enriched_ratings"), self.SCHEMA)

    def result(self) -> DataFrame:
        return self.enriched.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "enriched_ratings": self._into(
                self.enriched, rated_events(stream), self._append
            )
        }

    def _append(self, events: DataFrame, label: str) -> None:
        self.enriched.upsert(enrich_ratings(events, self.titles), label)


class TitleSummary(StreamJob):
    """Aggregates rated events by title and release year, counting each event exactly once."""

    def __init__(self, spark: SparkSession, out_dir: str, titles: DataFrame):
        super().__init__(spark, out_dir)
        self.titles = titles
        self.totals = totals_table(spark, self._path("title_totals"))

    def result(self) -> DataFrame:
        return format_summary(self.totals.read())

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        votes = rated_events(stream.select("event_id", "movie_id", "rating"))
        return {"title_totals": self._into(self.totals, votes, self._add)}

    def _add(self, votes: DataFrame, label: str) -> None:
        self.totals.accumulate(title_totals(votes, self.titles), label)
