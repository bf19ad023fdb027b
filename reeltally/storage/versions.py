"""Staged table overwrites that leave the previous version intact on failure.

The new version is written to a staging folder and renamed to the table path only when complete.
The previous version is archived under `_versions/NAME/superseded`, from where it can be restored.
Retention of archived versions is left to the storage owner.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from reeltally.storage.files import FileSystemClient, join


@contextmanager
def staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` if the block exits without an error."""
    fs = FileSystemClient(spark)
    promote_pending_version(spark, path)
    staging_dir = fs.make_transient(_get_versions_path(path), "draft")
    try:
        yield join(staging_dir, "rows")
        fs.rename(join(staging_dir, "rows"), _get_versions_path(path, "next"))
    finally:
        fs.remove_own(staging_dir)
    promote_pending_version(spark, path)


def promote_pending_version(spark: SparkSession, path: str) -> None:
    """If a complete version is pending, archive the current one and move the new one to `path`."""
    fs = FileSystemClient(spark)
    if fs.exists(_get_versions_path(path, "next")):
        if fs.exists(path):
            version_numbers = [
                int(entry.name)
                for entry in fs.children(_get_versions_path(path, "superseded"))
            ]
            fs.rename(
                path,
                _get_versions_path(
                    path, "superseded", f"{max(version_numbers, default=0) + 1:06}"
                ),
            )
        fs.rename(_get_versions_path(path, "next"), path)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or the pending version's path if promotion was interrupted between renames."""
    fs = FileSystemClient(spark)
    pending_path = _get_versions_path(path, "next")
    return pending_path if not fs.exists(path) and fs.exists(pending_path) else path


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of a table's previous versions, oldest first."""
    return [
        entry.path
        for entry in FileSystemClient(spark).children(
            _get_versions_path(path, "superseded")
        )
    ]


def _get_versions_path(path: str, *segments: str) -> str:
    parent, separator, table_name = str(path).rstrip("/").rpartition("/")
    return join(f"{parent}{separator}_versions", table_name, *segments)
