"""Read and write folders of raw text files.

A logical file is either a plain file or, if it was written in parallel, a folder of part files
ordered by name. Large files are split across tasks, unless they use a non-splittable compression
codec such as gzip. Names that start with `_` or `.` are included, except for standard marker files
such as `_SUCCESS`.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    decode,
    last,
    lit,
    lpad,
    max_by,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reeltally.functions.numbers import coalesce_zero, integer_divide
from reeltally.kernels import ARROW_SETTINGS
from reeltally.kernels.files import to_uri
from reeltally.kernels.lines import number_and_forward_fill
from reeltally.operators.joins import union_all
from reeltally.session import session_settings
from reeltally.storage.files import FileSystemClient, is_hidden, join, escape_glob
from reeltally.storage.scratch import materialize_lookup, create_scratch_folder

LINES_PER_PART_FILE = 2_000_000

_NAME_PREFIX = "file_name="
_COPY_PREFIX = "v"
_SPLIT_LINES_SCHEMA = (
    "file_name string, part string, offset bigint, position bigint, line_text string"
)
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the logical file names in a folder to their paths, sorted by name."""
    fs = FileSystemClient(spark)
    if not fs.exists(folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    entries = fs.children(folder, with_hidden=True)
    return dict(
        sorted((get_entry_file_name(entry.name), entry.path) for entry in entries)
    )


def get_entry_file_name(entry_name: str) -> str:
    """Return the logical file name for a folder entry."""
    return (
        unquote(entry_name[len(_NAME_PREFIX) :])
        if entry_name.startswith(_NAME_PREFIX)
        else entry_name
    )


def extract_entry_name(
    spark: SparkSession, folder: str, path_col: str = "_metadata.file_path"
) -> Column:
    """Extract the first path component under `folder` from `path_col`."""
    root = FileSystemClient(spark).qualified(folder).rstrip("/")
    return _url_decode(
        substring_index(substring_index(path_col, "/", root.count("/") + 2), "/", -1)
    )


def extract_file_name(
    spark: SparkSession, folder: str, path_col: str = "_metadata.file_path"
) -> Column:
    """Extract the logical file name from `path_col`, as `list_files` reports it for `folder`."""
    entry_name = extract_entry_name(spark, folder, path_col)
    partition_value = _url_decode(substr(entry_name, lit(len(_NAME_PREFIX) + 1)))
    return when(entry_name.startswith(_NAME_PREFIX), partition_value).otherwise(
        entry_name
    )


def read_lines(
    spark: SparkSession, files: Mapping[str, str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read lines from the given `list_files` entries, using LF as the only line separator.

    Within a `file_name`, the columns `part`, `offset` and `position` define the line order.
    """
    if not files:
        return spark.createDataFrame([], _SPLIT_LINES_SCHEMA).limit(0)
    hidden_paths = [
        path for path in files.values() if is_hidden(path.rpartition("/")[2])
    ]
    hidden_paths = list(filter(FileSystemClient(spark).is_file, hidden_paths))
    visible_paths = [path for path in files.values() if path not in hidden_paths]
    scans = [_scan(spark, visible_paths)] if visible_paths else []
    scans += [_scan_hidden(spark, hidden_paths)] if hidden_paths else []
    text = col("value")
    if encoding != "UTF-8":
        text = decode(text.cast("binary"), encoding)
    file_name = extract_file_name(spark, _get_parent_folder(files), "part").alias(
        "file_name"
    )
    return union_all(scans).select(
        file_name, "part", "offset", "position", text.alias("line_text")
    )


@contextmanager
def read_numbered_lines(
    spark: SparkSession, files: Mapping[str, str], header: Column | None = None
) -> Iterator[DataFrame]:
    """Read lines with `line_no` and `section`. Materialize the result inside the `with` block.

    `header` is an expression over `line_text` that is non-null only for header lines. Its value is
    forward-filled within each file to produce `section`. `piece` identifies the input split that a
    line was read from, and increases through the file.

    The lines are never shuffled. A first scan collects each split's line count and last header.
    These give the starting line number and section of every split, so the second scan can process
    the splits independently.
    """
    # Spark sizes splits by the number of cores, which could change between the two scans.
    min_partitions = (
        spark.conf.get(_SPLIT_COUNT_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with session_settings(
        spark, {_SPLIT_COUNT_SETTING: str(min_partitions), **ARROW_SETTINGS}
    ):
        section = lit(None).cast("boolean") if header is None else header
        lines_df = read_lines(spark, files).withColumn("section", section)
        split_starts_df = _compute_split_starts(
            lines_df, extract_file_name(spark, _get_parent_folder(files), "part")
        )
        projected_df = lines_df.select(_split_id(), "section", "line_text")
        yield (
            projected_df.mapInArrow(
                number_and_forward_fill,
                StructType(list(projected_df.schema)).add("position", "long"),
            )
            .join(materialize_lookup(split_starts_df, "splits"), "split")
            .select(
                "file_name",
                (col("lines_above") + col("position")).alias("line_no"),
                "line_text",
                coalesce("section", "section_above").alias("section"),
                col("lines_above").alias("piece"),
            )
        )


def write_part_files(
    lines_df: DataFrame, folder: str, file_cols: Sequence[str] = ("file_name",)
) -> None:
    """Overwrite `folder` with text part files. Each `piece` must be in a single partition."""
    partition_cols = [*file_cols, "piece"]
    (
        lines_df.withColumn("piece", lpad(col("piece").cast("string"), 19, "0"))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        .partitionBy(*partition_cols)
        .text(folder, lineSep="\n")
    )


def write_lines(
    lines_df: DataFrame, folder: str, lines_per_piece: int = LINES_PER_PART_FILE
) -> None:
    """Overwrite `folder` with one logical file per `file_name`.

    Each file contains its `line_text` bytes in `line_no` order. Large files are written in
    parallel, as numbered parts in a folder.
    """
    parts_df = lines_df.withColumn(
        "piece", integer_divide(col("line_no"), lines_per_piece)
    )
    write_part_files(parts_df.repartition("file_name", "piece"), folder)


def _url_decode(text: Column) -> Column:
    escaped = replace(text, lit("+"), lit("%2B"))
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines_df = spark.read.text(
        list(map(escape_glob, paths)), lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.select(
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("position"),
        "value",
    )


def _scan_hidden(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan hidden files from a single folder, which Spark's reader would silently skip.

    The files are copied to the shared folder under visible names. `part` keeps the original paths.
    """
    fs = FileSystemClient(spark)
    staging_dir = create_scratch_folder(spark, "visible-copies")
    for path in paths:
        fs.copy(path, join(staging_dir, _COPY_PREFIX + path.rpartition("/")[2]))
    parent_uri = to_uri(fs.qualified(paths[0]).rpartition("/")[0] + "/")
    original_name = substr(substring_index("part", "/", -1), lit(len(_COPY_PREFIX) + 1))
    return _scan(spark, [staging_dir]).withColumn(
        "part", concat(lit(parent_uri), original_name)
    )


def _get_parent_folder(files: Mapping[str, str]) -> str:
    return next(iter(files.values()), "").rpartition("/")[0] + "/"


def _split_id() -> Column:
    return xxhash64("part", "offset").alias("split")


def _compute_split_starts(lines_df: DataFrame, file_name: Column) -> DataFrame:
    """Return one row per split with its file name, preceding line count and starting section."""
    header_position = when(col("section").isNotNull(), col("position"))
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("part", "offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        # Grouping by section first keeps this a hash aggregation even if the section is a string.
        lines_df.groupBy("part", "offset", "section")
        .agg(count("*").alias("lines"), F.max("position").alias("position"))
        .groupBy("part", "offset")
        .agg(
            F.sum("lines").alias("lines"),
            max_by("section", header_position).alias("section"),
        )
        .withColumn("file_name", file_name)
        .select(
            _split_id(),
            "file_name",
            coalesce_zero(F.sum("lines").over(preceding_window)).alias("lines_above"),
            last("section", ignorenulls=True)
            .over(preceding_window)
            .alias("section_above"),
        )
    )
