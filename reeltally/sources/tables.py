"""Resolve and read input tables by name.

Each table is stored in the data directory as `NAME.parquet`, unless the `sources.json` manifest
maps its name to another location, which may be relative to the directory.
"""

import json
from collections.abc import Mapping
from fnmatch import fnmatchcase
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from reeltally import schemas
from reeltally.sources.shards import read_catalog, read_shards
from reeltally.storage.files import FileSystemClient, join
from reeltally.storage.parquet import read_parquet
from reeltally.storage.versions import get_current_version_path

_SUFFIX = ".parquet"
_SOURCES_MANIFEST = "sources.json"


def register_sources(spark: SparkSession, data_dir: str, **locations: str) -> None:
    """Add or update table locations in the sources manifest, preserving other entries."""
    manifest_json = json.dumps(
        _read_sources_manifest(spark, data_dir) | locations, indent=2
    )
    FileSystemClient(spark).write_text(
        join(data_dir, _SOURCES_MANIFEST), manifest_json, overwrite=True
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the current path of the table `name` for a data directory."""
    location = _read_sources_manifest(spark, data_dir).get(name, name + _SUFFIX)
    return get_current_version_path(spark, _resolve_location(data_dir, location))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `schemas.TABLES` from a data directory."""
    return read_parquet(
        spark, schemas.TABLES[name], resolve_table_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


class Sources:
    """Maps source names to Parquet locations so that jobs don't hardcode paths.

    The catalog is read from the `titles` source. Ratings are read from the `ratings` source, any
    number of shards named `ratings_1`, `ratings_2` and so on, or both.
    """

    SHARD_NAMES = ("ratings", "ratings_[0-9]*")

    def __init__(self, spark: SparkSession, locations: Mapping[str, str]):
        self.spark = spark
        self.locations = dict(locations)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Discover all tables in a data directory and its sources manifest."""
        entries = FileSystemClient(spark).matching(data_dir, "*" + _SUFFIX)
        discovered = {entry.name.removesuffix(_SUFFIX): entry.path for entry in entries}
        registered = _read_sources_manifest(spark, data_dir).items()
        return cls(
            spark,
            discovered
            | {name: _resolve_location(data_dir, path) for name, path in registered},
        )

    def ratings(self) -> DataFrame:
        """Return the union of all rating shards, without deduplicating."""
        shard_paths = [
            location
            for name, location in sorted(self.locations.items())
            if any(fnmatchcase(name, pattern) for pattern in self.SHARD_NAMES)
        ]
        if not shard_paths:
            raise LookupError(
                f"no rating shard among the sources {sorted(self.locations)}"
            )
        return read_shards(self.spark, shard_paths)

    def titles(self) -> DataFrame:
        """Read the title catalog."""
        if "titles" not in self.locations:
            raise LookupError(f"no titles among the sources {sorted(self.locations)}")
        return read_catalog(self.spark, [self.locations["titles"]])


def _read_sources_manifest(spark: SparkSession, data_dir: str) -> dict[str, str]:
    fs = FileSystemClient(spark)
    path = join(data_dir, _SOURCES_MANIFEST)
    return json.loads(fs.read_text(path)) if fs.exists(path) else {}


def _resolve_location(data_dir: str, location: str) -> str:
    is_absolute = location.startswith("/") or urlparse(location).scheme
    return location if is_absolute else join(data_dir, location)
