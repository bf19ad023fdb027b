"""Shared streaming logic: reading the feed, starting queries, and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltally import schemas
from reeltally.session import session_settings
from reeltally.storage.files import join, escape_glob
from reeltally.storage.keyed_table import KeyedTable
from reeltally.storage.parquet import read_parquet, write_parquet
from reeltally.storage.scratch import create_scratch_folder, scratch_scope

# Arbitrarily late events are accepted, so state never expires and must be kept off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A file moved into the source folder keeps its old modification time but must still be read.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_BATCH_LABEL_PREFIX = "batch-"


def parse_batch_number(label: str | None) -> int:
    """Return the batch number in a label, or -1 if there is no label yet."""
    return int(label.removeprefix(_BATCH_LABEL_PREFIX)) if label else -1


def read_feed(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rating events from the Parquet files that land in `feed_dir`."""
    reader = spark.readStream.schema(schemas.RATING_FEED).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(feed_dir))


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under `out_dir`.

    A new job with the same `out_dir` resumes from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, with no checkpoint location or trigger set."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's streaming queries.

        Micro-batches run every `trigger_interval`, such as "1 minute". Without an interval, the
        queries process all available data and then stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, STATE_STORE_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self._path("checkpoints", name)
                )
                for name, writer in self._writers(stream).items()
            ]

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop all and raise its error."""
        queries = self.start(stream, trigger_interval)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def _path(self, *parts: str) -> str:
        return join(self.out_dir, *parts)

    def _into(
        self,
        table: KeyedTable,
        stream: DataFrame,
        apply_batch: Callable[[DataFrame, str], None],
    ) -> DataStreamWriter:
        """Build a writer that calls `apply_batch(df, label)` for each batch not yet in `table`.

        `apply_batch` must finish by committing to `table` with that label. The batch is
        materialized first so that its stateful operators run exactly once, even on a replay. This
        also lets `apply_batch` use adaptive query execution (size-based broadcasts and skew
        handling), which is disabled in stateful queries.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"{_BATCH_LABEL_PREFIX}{batch_id}"
            with scratch_scope(self.spark):
                path = join(create_scratch_folder(self.spark, "batch"), "rows")
                write_parquet(batch_df, path)
                if not table.has_label(label):
                    apply_batch(read_parquet(self.spark, batch_df.schema, path), label)

        return stream.writeStream.outputMode("update").foreachBatch(process_batch)
