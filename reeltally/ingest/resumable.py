"""Checkpointed ingestion of rating files in batches, so an interrupted load can resume."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, isnull, when
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.functions.dates import day_of
from reeltally.functions.numbers import bigint_sum, coalesce_zero
from reeltally.ingest.delivery import TITLE_FILES, find_files
from reeltally.ingest.outcomes import LOADED, REJECTED, outcome_folder
from reeltally.ingest.sections import load_rating_files
from reeltally.retries import retry_once
from reeltally.storage.commits import CommitLog
from reeltally.storage.files import escape_glob
from reeltally.storage.lock import exclusive_run
from reeltally.storage.parquet import read_parquet

FILES_PER_STEP = 256


class ResumableIngestJob:
    """Load rating files into typed Parquet, tracking completed files in a commit log.

    Each step writes a batch of files to its own directory and then commits their names. An
    interrupted step has no commit, so its files are reloaded and its partial output overwritten.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, title_files: str = TITLE_FILES
    ):
        self.spark = spark
        self.title_files = title_files
        self._log = CommitLog(spark, out_dir)

    def run(
        self,
        raw_dir: str,
        files_per_step: int = FILES_PER_STEP,
        stop_after: int | None = None,
    ) -> list[str]:
        """Load the pending rating files in name order and return their names.

        `stop_after` limits the run to that many files and leaves the rest for the next run. A
        concurrent run on the same output raises `RunInProgressError`.
        """
        with exclusive_run(self.spark, self._log.root):
            pending = list(self.unfinished(raw_dir).items())[:stop_after]
            for start in range(0, len(pending), files_per_step):
                self.load(dict(pending[start : start + files_per_step]))
        return [name for name, _ in pending]

    def unfinished(self, raw_dir: str) -> dict[str, str]:
        """Return the rating files in `raw_dir` that have not been committed yet."""
        committed = {
            name
            for step in self._log.numbers()
            for name in self._log.note(step)["files"]
        }
        files = find_files(self.spark, raw_dir, self.title_files).ratings
        return {name: path for name, path in files.items() if name not in committed}

    def load(self, files: Mapping[str, str]) -> None:
        """Load and commit `files` as one step, retrying the load once on failure.

        Replaying the last step, as a restarted stream does, is a no-op.
        """
        if set(self._log.last_note().get("files", [])) == set(files):
            return
        step = self._log.next_number()
        step_dir = self._log.folder(step)
        retry_once(
            f"load step {step}", lambda: load_rating_files(self.spark, files, step_dir)
        )
        self._log.seal(step, files=list(files))

    def ratings(self) -> DataFrame:
        """Return the valid ratings from all committed files."""
        return self._read(LOADED, schemas.LOADED_RATINGS)

    def rejected(self) -> DataFrame:
        """Return the rejected lines from all committed files."""
        return self._read(REJECTED, schemas.REJECTED_RATING_LINES)

    def report(self) -> DataFrame:
        """Summarize the stored output for each committed file."""
        commit_paths = [
            escape_glob(self._log.note_path(step)) for step in self._log.numbers()
        ]
        commits = self.spark.read.json(commit_paths, "files array<string>")
        loaded_stats = (
            self.ratings()
            .groupBy("file_name")
            .agg(
                count("*").alias("loaded_rows"),
                count_distinct("movie_id").alias("movies"),
                bigint_sum("rating").alias("rating_sum"),
                F.min(day_of()).alias("first_day"),
                F.max(day_of()).alias("last_day"),
            )
        )
        rejected_counts = (
            self.rejected().groupBy("file_name").agg(count("*").alias("bad_lines"))
        )
        # A sum that overflows bigint is reported as null rather than failing the whole report.
        rating_sum = when(isnull("loaded_rows"), 0).otherwise(col("rating_sum"))
        return (
            commits.select(explode("files").alias("file_name"))
            .join(loaded_stats, "file_name", "left")
            .join(rejected_counts, "file_name", "left")
            .select(
                "file_name",
                *[
                    coalesce_zero(name).alias(name)
                    for name in ("loaded_rows", "bad_lines", "movies")
                ],
                rating_sum.alias("rating_sum"),
                "first_day",
                "last_day",
            )
        )

    def _read(self, outcome: str, schema: StructType) -> DataFrame:
        paths = [
            outcome_folder(self._log.folder(step), outcome)
            for step in self._log.numbers()
        ]
        return read_parquet(self.spark, schema, *paths, base_path=self._log.root)
