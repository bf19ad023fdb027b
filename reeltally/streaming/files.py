"""Streaming ingestion of sectioned rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reeltally.ingest.delivery import TITLE_FILES, is_catalog_file
from reeltally.ingest.resumable import FILES_PER_STEP, ResumableIngestJob
from reeltally.sources.text import extract_entry_name, get_entry_file_name
from reeltally.storage.files import join, escape_glob
from reeltally.streaming.base import UNLIMITED_FILE_AGE_OPTIONS, StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FileIngest(StreamJob):
    """Appends the valid lines of each new rating file to a table and quarantines malformed ones.

    Files must appear atomically, for example via a rename. The stream carries only file names; the
    contents are read by the batch reader, which splits large files and tracks the split order.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        raw_dir: str,
        title_files: str = TITLE_FILES,
    ):
        super().__init__(spark, out_dir)
        self.raw_dir = raw_dir
        self.ingest = ResumableIngestJob(spark, self._path("ratings"), title_files)

    def arrivals(self, files_per_batch: int = FILES_PER_STEP) -> DataFrame:
        """Return the job's input stream: one row per new `entry`, deduplicated across its parts."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=files_per_batch,
                **UNLIMITED_FILE_AGE_OPTIONS
            )
            .load(escape_glob(self.raw_dir))
            .select(extract_entry_name(self.spark, self.raw_dir).alias("entry"))
            .distinct()
        )

    def result(self) -> DataFrame:
        return self.ingest.ratings()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"files": stream.writeStream.foreachBatch(self._load)}

    def _load(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Safe to collect: the batch has at most `files_per_batch` rows.
        paths_by_name = {
            get_entry_file_name(entry): join(self.raw_dir, entry)
            for (entry,) in batch_df.collect()
        }
        rating_files = [
            name
            for name in sorted(paths_by_name)
            if not is_catalog_file(name, self.ingest.title_files)
        ]
        if rating_files:
            self.ingest.load({name: paths_by_name[name] for name in rating_files})
