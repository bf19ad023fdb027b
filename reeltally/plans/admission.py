"""Incremental, idempotent loading of complete deliveries."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from reeltally import schemas
from reeltally.functions.numbers import coalesce_zero
from reeltally.ingest.delivery import (
    TITLE_FILES,
    IncompleteDeliveryError,
    is_catalog_file,
)
from reeltally.ingest.outcomes import LOADED, REJECTED, outcome_folder, write_outcomes
from reeltally.ingest.sections import load_rating_files
from reeltally.ingest.titles import read_titles
from reeltally.operators.summary import (
    TITLE_KEY,
    join_titles_to_totals,
    format_summary,
    sum_columns,
    vote_total_aggs,
)
from reeltally.sources.text import list_files
from reeltally.storage.files import FileSystemClient, join
from reeltally.storage.keyed_table import KeyedTable
from reeltally.storage.lock import exclusive_run
from reeltally.storage.parquet import read_parquet
from reeltally.storage.scratch import create_scratch_folder, scratch_scope
from reeltally.storage.warehouse import Warehouse

ADMITTED_SUMMARY_TABLE = "admitted_summary"

_TOTALS_SCHEMA = "movie_id bigint, votes_number bigint, rating_total decimal(38)"


class TableCounts(NamedTuple):
    """Row counts of the stored tables and the total votes in the summary."""

    rating_rows: int
    title_rows: int
    summary_rows: int
    votes: int


class IncrementalLoader:
    """Maintains the `ratings`, `titles`, rejected lines and summary across deliveries.

    A delivery may contain late-arriving titles for earlier ratings, so the summary is rebuilt on
    every load. The rebuild uses stored per-movie totals to avoid rescanning earlier ratings.
    """

    def __init__(self, warehouse: Warehouse):
        def make_table(name: str, schema, *keys: str) -> KeyedTable:
            return KeyedTable(
                warehouse.spark, warehouse.path(f"admitted/{name}"), schema, keys
            )

        self.warehouse = warehouse
        self.ratings = make_table("ratings", schemas.SHARD)
        self.titles = make_table("titles", schemas.TITLES)
        self.rejected_ratings = make_table(
            "rejected_ratings", schemas.REJECTED_RATING_LINES
        )
        self.rejected_titles = make_table(
            "rejected_titles", schemas.REJECTED_TITLE_LINES
        )
        self._movie_totals = make_table("movie_totals", _TOTALS_SCHEMA, "movie_id")
        self._deliveries = make_table("deliveries", "name string")

    def load(self, ratings: DataFrame, titles: DataFrame) -> None:
        """Run a full refresh from parsed tables, clearing rejected lines and delivery history."""
        with exclusive_run(self.warehouse.spark, self.warehouse.root):
            self.ratings.replace(ratings)
            self.titles.replace(titles)
            self._movie_totals.replace(_aggregate_by_movie(self.ratings.read()))
            for table in (
                self.rejected_ratings,
                self.rejected_titles,
                self._deliveries,
            ):
                if table.exists():
                    table.replace(table.read().limit(0))
            self._store_summary()

    def admit(
        self,
        raw_dir: str,
        expected_files: Sequence[str],
        title_files: str = TITLE_FILES,
        name: str | None = None,
    ) -> bool:
        """Load `expected_files` from `raw_dir` and return whether the delivery was new.

        If any files are missing, `IncompleteDeliveryError` lists them all and nothing is written.
        A delivery is identified by `name`, which defaults to its file names and sizes. Every table
        commits that name with its new rows, so rerunning an interrupted delivery completes it.
        """
        spark = self.warehouse.spark
        available_files = list_files(spark, raw_dir)
        if missing := sorted(set(expected_files) - set(available_files)):
            raise IncompleteDeliveryError(raw_dir, missing)
        files = {file: available_files[file] for file in sorted(expected_files)}
        name = name or json.dumps(
            {file: FileSystemClient(spark).size(path) for file, path in files.items()}
        )
        with exclusive_run(spark, self.warehouse.root), scratch_scope(spark):
            if self._deliveries.has_label(name):
                return False
            staged_rows = self._parse(files, title_files)
            for table, df in staged_rows.items():
                if not table.has_label(name):
                    table.upsert(df, name)
            if not self._movie_totals.has_label(name):
                self._movie_totals.accumulate(
                    _aggregate_by_movie(staged_rows[self.ratings]), name
                )
            self._store_summary()
            self._deliveries.upsert(
                spark.range(1).select(lit(name).alias("name")), name
            )
        return True

    def summary(self) -> DataFrame:
        """Return the dashboard summary of all loaded rows."""
        return self.warehouse.read(ADMITTED_SUMMARY_TABLE)

    def holdings(self) -> TableCounts:
        """Return the current row and vote counts of the stored tables."""
        summary_rows, votes = (
            self.summary()
            .select(count("*"), coalesce_zero(F.sum("votes_number")))
            .first()
        )
        return TableCounts(
            self.ratings.read().count(), self.titles.read().count(), summary_rows, votes
        )

    def _parse(
        self, files: Mapping[str, str], title_files: str
    ) -> dict[KeyedTable, DataFrame]:
        """Parse the text files once and return the staged rows for each target table."""
        spark = self.warehouse.spark
        ratings_dir, titles_dir = (
            join(create_scratch_folder(spark, "delivery"), "lines") for _ in range(2)
        )
        catalog_files = {
            file: path
            for file, path in files.items()
            if is_catalog_file(file, title_files)
        }
        rating_files = {
            file: path for file, path in files.items() if file not in catalog_files
        }
        load_rating_files(spark, rating_files, ratings_dir)
        parsed_titles = read_titles(spark, catalog_files)
        write_outcomes(
            parsed_titles,
            titles_dir,
            schemas.LOADED_TITLES,
            schemas.REJECTED_TITLE_LINES,
        )
        staging_dirs = {
            self.ratings: outcome_folder(ratings_dir, LOADED),
            self.titles: outcome_folder(titles_dir, LOADED),
            self.rejected_ratings: outcome_folder(ratings_dir, REJECTED),
            self.rejected_titles: outcome_folder(titles_dir, REJECTED),
        }
        return {
            table: read_parquet(spark, table.schema, path)
            for table, path in staging_dirs.items()
        }

    def _store_summary(self) -> None:
        totals_with_titles = join_titles_to_totals(
            self._movie_totals.read(), self.titles.read()
        )
        summary = format_summary(
            totals_with_titles.groupBy(*TITLE_KEY).agg(*sum_columns())
        )
        self.warehouse.replace(ADMITTED_SUMMARY_TABLE, summary)


def _aggregate_by_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(*vote_total_aggs())
