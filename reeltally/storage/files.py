"""Lightweight metadata operations on the session's configured Hadoop file system."""

import re
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Non-data files left by writers and file browsers: job markers, staging folders and checksums.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_[0-9]+|\.spark-staging-.*"
    r"|\..*\.crc|\.DS_Store|.*\._COPYING_"
)


class FileEntry(NamedTuple):
    """A file or folder entry. `modified` is a Unix timestamp in seconds."""

    name: str
    path: str
    modified: float


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


class FileSystemClient:
    """A Hadoop FileSystem wrapper for listings, copies and small marker files.

    Table data never passes through Python here.
    """

    def __init__(self, spark: SparkSession):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._parquet_reader = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def children(self, folder: str, with_hidden: bool = False) -> list[FileEntry]:
        """List a folder's entries by name, excluding markers. Return [] if it doesn't exist."""
        fs, hadoop_path = self._locate(folder)
        return (
            _to_file_entries(fs.listStatus(hadoop_path), with_hidden)
            if fs.exists(hadoop_path)
            else []
        )

    def few_leaves(
        self, roots: list[str], max_entries: int
    ) -> list[tuple[str, str]] | None:
        """Recursively list the visible files at or under `roots` as `(root, path)` pairs.

        Return None if the traversal exceeds `max_entries` files and folders.
        """
        queue = [(root, root) for root in roots]
        leaf_files = []
        for root, path in queue:
            if len(queue) > max_entries:
                return None
            fs, hadoop_path = self._locate(path)
            if not fs.exists(hadoop_path):
                raise FileNotFoundError(path)
            if self.is_file(path):
                leaf_files.append((root, path))
            elif len(statuses := fs.listStatus(hadoop_path)) > max_entries:
                return None
            else:
                queue += [(root, entry.path) for entry in _to_file_entries(statuses)]
        return leaf_files

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def matching(self, folder: str, pattern: str) -> list[FileEntry]:
        """List a folder's visible entries that match a glob pattern, sorted by name."""
        fs, hadoop_path = self._locate(join(escape_glob(str(folder)), pattern))
        return _to_file_entries(fs.globStatus(hadoop_path) or [])

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def input_size(self, df: DataFrame, max_files: int) -> int | None:
        """Return the input size of `df` in bytes, or None if it reads over `max_files` files."""
        uris = df._jdf.inputFiles()
        return (
            sum(self.size(unquote(uri)) for uri in uris)
            if len(uris) <= max_files
            else None
        )

    def parquet_types(self, path: str) -> dict[str, str]:
        """Read column types from the footer of a Parquet file."""
        footer = self._parquet_reader.readFooter(
            self._configuration, self._hadoop_path(path)
        )
        return {
            field.getName(): str(
                field.getLogicalTypeAnnotation()
                or (field.getPrimitiveTypeName() if field.isPrimitive() else "GROUP")
            )
            for field in footer.getFileMetaData().getSchema().getFields()
        }

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        """Write a small file. Raise `FileExistsError` if it exists and `overwrite` is false."""
        fs, hadoop_path = self._locate(path)
        try:
            stream = fs.create(hadoop_path, overwrite)
        except Py4JJavaError as error:
            if not overwrite and fs.exists(hadoop_path):
                raise FileExistsError(path) from error
            raise
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
        self.write_text(temp_path, text)
        self.rename(temp_path, path)

    def copy(self, source: str, target: str) -> None:
        """Copy a file to `target`, which must not exist and may be on another file system."""
        copy_args = (*self._locate(source), *self._locate(target))
        delete_source = overwrite = False
        if not self._file_util.copy(
            *copy_args, delete_source, overwrite, self._configuration
        ):
            raise OSError(f"could not copy {source} to {target}")

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._hadoop_path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only for paths the caller created during this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def make_transient(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder


def _to_file_entries(statuses, with_hidden: bool = False) -> list[FileEntry]:
    entries = []
    for status in statuses:
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if not _MARKER_FILE_PATTERN.fullmatch(name) and (
            with_hidden or not is_hidden(name)
        ):
            entries.append(FileEntry(name, path, status.getModificationTime() / 1000))
    return sorted(entries)
