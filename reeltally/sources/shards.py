"""Readers for Parquet ratings shards, including legacy shards written by a pandas loader.

Legacy shards use nanosecond timestamps and may name the timestamp column `date`. Columns are
matched by name, and every file's footer is validated before any data is read, since Spark would
silently fill a missing column with nulls.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, pmod, regexp_extract
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.functions.dates import from_micros
from reeltally.functions.numbers import integer_divide
from reeltally.kernels.files import read_footer_types
from reeltally.operators.joins import union_all
from reeltally.session import session_settings
from reeltally.sources.text import extract_file_name
from reeltally.storage.files import FileSystemClient, escape_glob
from reeltally.storage.parquet import get_listing_settings, read_parquet

SHARD_PATTERN = "ratings_*.parquet"
# Up to this many footers are read on the driver, which is faster than launching tasks for them.
FEW_FILES = 32

# Parquet type names allowed in a shard.
_BIGINT = ("INT64", "INTEGER(64,true)")
_NANOSECONDS = "TIMESTAMP(NANOS,false)"
_TIMESTAMP = (_NANOSECONDS, "TIMESTAMP(MICROS,false)", "TIMESTAMP(MILLIS,false)")

_ID_COLUMNS = ["movie_id", "user_id", "rating"]
_LEGACY_DATE_COLUMN = "date"
_NUMBER = r"((?:(?<=_)-)?[0-9]+)(\.parquet)?$"


class ShardSchemaError(ValueError):
    """Raised when a shard doesn't match the ratings schema."""


class _DateColumn(NamedTuple):
    name: str
    in_nanoseconds: bool


def find_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the dataset paths in `folder` whose names match `pattern`, or raise if there are none."""
    paths = [entry.path for entry in FileSystemClient(spark).matching(folder, pattern)]
    if not paths:
        raise FileNotFoundError(f"nothing in {folder} matches {pattern}")
    return paths


def read_shards(
    spark: SparkSession, paths: Iterable[str], shard: Column | None = None
) -> DataFrame:
    """Read shards into one DataFrame, keeping duplicates. Shards with the same layout share a scan.

    `shard` is an optional expression that derives the `shard` column from a file's `_metadata`.
    """
    layout_by_path = {}
    paths_by_layout = defaultdict(list)
    for path, types in _read_shard_schemas(spark, list(paths)):
        layout = _validate_shard_schema(path, types)
        if layout_by_path.setdefault(path, layout) != layout:
            raise ShardSchemaError(
                f"shard {path} mixes files that hold time in different ways"
            )
    for path, layout in layout_by_path.items():
        paths_by_layout[layout].append(path)
    if not paths_by_layout:
        return read_parquet(spark, schemas.SHARD if shard is None else schemas.RATINGS)
    extra = [] if shard is None else [shard.alias("shard")]
    return union_all(
        _scan(spark, layout, shard_paths, extra)
        for layout, shard_paths in paths_by_layout.items()
    )


def read_catalog(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read catalog datasets into one DataFrame, casting loader-inferred types to the titles schema."""
    columns = [col(field.name).cast(field.dataType) for field in schemas.TITLES]
    return union_all(
        spark.read.parquet(escape_glob(path)).select(*columns) for path in paths
    )


def read_mixed_shards(
    spark: SparkSession, folder: str, pattern: str = SHARD_PATTERN
) -> DataFrame:
    """Read a folder's legacy and current shards into one DataFrame, parsing `shard` from each name."""
    entries = FileSystemClient(spark).matching(folder, pattern)
    for entry in entries:
        if not re.search(_NUMBER, entry.name):
            raise ShardSchemaError(f"shard {entry.name} has no number in its name")
    shard_number = regexp_extract(extract_file_name(spark, folder), _NUMBER, 1).cast(
        "int"
    )
    return read_shards(spark, [entry.path for entry in entries], shard_number)


def _read_shard_schemas(
    spark: SparkSession, paths: list[str]
) -> list[tuple[str, dict[str, str]]]:
    """Return (shard path, column types) pairs, one per file or per distinct schema in a shard."""
    fs = FileSystemClient(spark)
    shard_paths = list(map(fs.qualified, paths))
    if (leaf_files := fs.few_leaves(shard_paths, FEW_FILES)) is not None:
        return [(shard, fs.parquet_types(path)) for shard, path in leaf_files]
    listing = _load(spark.read.format("binaryFile"), spark, shard_paths).select("path")
    read_footers = partial(read_footer_types, shards=set(shard_paths))
    footers = listing.mapInArrow(read_footers, "shard string, types string")
    # Collects one row per shard, unless its files have different schemas.
    return [
        (shard, json.loads(types))
        for shard, types in sorted(footers.distinct().collect())
    ]


def _validate_shard_schema(shard: str, types: dict[str, str]) -> _DateColumn:
    """Return a file's timestamp layout, or raise `ShardSchemaError` on a ratings schema mismatch."""
    uses_legacy_name = "rating_date" not in types and _LEGACY_DATE_COLUMN in types
    date_column = _LEGACY_DATE_COLUMN if uses_legacy_name else "rating_date"
    for column, allowed_types in {
        **dict.fromkeys(_ID_COLUMNS, _BIGINT),
        date_column: _TIMESTAMP,
    }.items():
        if column not in types:
            raise ShardSchemaError(f"shard {shard} lacks the column {column}")
        if types[column] not in allowed_types:
            raise ShardSchemaError(f"shard {shard} holds {column} as {types[column]}")
    return _DateColumn(date_column, types[date_column] == _NANOSECONDS)


def _scan(
    spark: SparkSession,
    date: _DateColumn,
    paths: Sequence[str],
    extra: Sequence[Column],
) -> DataFrame:
    stored_type = "timestamp_ntz"
    rating_date = col(date.name)
    if date.in_nanoseconds:
        # Spark has no nanosecond timestamp type, but it can read the column as a long.
        floored_nanos = rating_date - pmod(rating_date, lit(1000))
        stored_type = "long"
        rating_date = from_micros(integer_divide(floored_nanos, 1000))
    schema = StructType([schemas.SHARD[name] for name in _ID_COLUMNS]).add(
        date.name, stored_type
    )
    df = _load(spark.read.format("parquet").schema(schema), spark, paths)
    return df.select(*_ID_COLUMNS, rating_date.alias("rating_date"), *extra)


def _load(
    reader: DataFrameReader, spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    with session_settings(spark, get_listing_settings(spark)):
        return reader.load(list(map(escape_glob, paths)), recursiveFileLookup=True)
