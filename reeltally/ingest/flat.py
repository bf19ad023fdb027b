"""Export and strict loading of flat, headerless rating CSV: `movie_id,user_id,rating,date`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
)

from reeltally import schemas
from reeltally.functions.parsing import is_record, record_values, section_key, unpadded
from reeltally.ingest.delivery import TITLE_FILES, find_files
from reeltally.ingest.outcomes import (
    LOADED,
    make_outcome_folders,
    outcome_folder,
    outcome_of,
)
from reeltally.sources.text import (
    list_files,
    read_numbered_lines,
    read_lines,
    write_part_files,
)
from reeltally.storage.parquet import write_parquet_unsorted
from reeltally.storage.scratch import materialize
from reeltally.storage.versions import staged_overwrite
from reeltally.storage.warehouse import Warehouse

FLAT_CSV = "flat_csv"
FLAT_RATINGS = "flat_ratings"
REFUSED_FILES = "refused_files"


def flatten_sections(
    raw_dir: str, warehouse: Warehouse, titles_pattern: str = TITLE_FILES
) -> str:
    """Write each sectioned rating file as CSV under `flat_csv`, and return the CSV directory.

    Each line is prefixed with its section key. Nothing is validated or quoted, which is why the
    lines are written as text. Lines before a file's first header are rejected unchanged.
    """
    spark = warehouse.spark
    path = warehouse.path(FLAT_CSV)
    text = col("line_text")
    csv_line = concat("section", lit(","), unpadded(text))
    files = find_files(spark, raw_dir, titles_pattern).ratings
    with staged_overwrite(spark, path) as staging_dir, read_numbered_lines(
        spark, files, section_key(text)
    ) as lines:
        body_lines = lines.filter(section_key(text).isNull()).withColumns(
            {
                "outcome": outcome_of(isnotnull("section")),
                "line_text": coalesce(csv_line, text),
            }
        )
        write_part_files(body_lines, staging_dir, ["outcome", "file_name"])
        make_outcome_folders(spark, staging_dir)
    return outcome_folder(path, LOADED)


def read_flattened_lines(warehouse: Warehouse, outcome: str = LOADED) -> DataFrame:
    """Read the output of `flatten_sections`, with per-file line numbers."""
    spark = warehouse.spark
    files = list_files(spark, outcome_folder(warehouse.path(FLAT_CSV), outcome))
    with read_numbered_lines(spark, files) as lines:
        numbered_lines = lines.select(*schemas.TEXT_LINES.names).toDF(
            "file_name", "row_no", "csv_line"
        )
        return materialize(numbered_lines, "csv-lines")


def load_csv_strict(csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load CSV files with no invalid lines into `flat_ratings`, and return their rows.

    `refused_files` lists each rejected file with its first invalid line. Files are scanned once to
    validate them and again to load them, so no rows from a rejected file are ever loaded.
    """
    spark, text = warehouse.spark, col("line_text")
    lines = read_lines(spark, list_files(spark, csv_dir)).filter(text != "")
    rejected_files = warehouse.replace(
        REFUSED_FILES,
        lines.filter(~is_record(text, integers=3))
        .groupBy("file_name")
        .agg(
            min_by(text, struct("part", "offset", "position")).alias("first_bad_line"),
            count("*").alias("bad_lines"),
        ),
    )
    valid_ratings = (
        lines.join(rejected_files, "file_name", "left_anti")
        .select("file_name", *record_values(text, 3, wanted=lit(True)))
        .toDF(*schemas.LOADED_RATINGS.names)
    )
    path = warehouse.path(FLAT_RATINGS)
    with staged_overwrite(spark, path) as staging_dir:
        write_parquet_unsorted(valid_ratings, staging_dir, ["file_name"])
    return warehouse.register(FLAT_RATINGS, path, schemas.LOADED_RATINGS, ["file_name"])
