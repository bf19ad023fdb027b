"""Ingest a full delivery: one directory of sectioned rating files and catalog files."""

from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.ingest.outcomes import LOADED, REJECTED, outcome_folder, write_outcomes
from reeltally.ingest.sections import load_rating_files
from reeltally.ingest.titles import read_titles
from reeltally.retries import retry_once
from reeltally.sources.tables import register_sources
from reeltally.sources.text import list_files
from reeltally.storage.day_table import DAY, DayTable
from reeltally.storage.versions import staged_overwrite
from reeltally.storage.warehouse import Warehouse

RATINGS_BY_DAY = "ratings_by_day"
RATINGS_PER_FILE = "ratings_per_file"
TITLES_PER_FILE = "titles_per_file"

# Case-insensitive glob pattern for catalog files. All other files are treated as rating files.
TITLE_FILES = "*titles*"


class IncompleteDeliveryError(FileNotFoundError):
    """Raised when a delivery is missing files; `missing` lists their names or glob patterns."""

    def __init__(self, raw_dir: str, missing: list[str]):
        super().__init__(f"the delivery in {raw_dir} lacks {', '.join(missing)}")
        self.missing = missing


class Delivery(NamedTuple):
    """The stored ratings and titles of a loaded delivery."""

    ratings: DataFrame
    titles: DataFrame


class DeliveryFiles(NamedTuple):
    """The paths of a delivery's rating and catalog files, keyed by file name."""

    ratings: dict[str, str]
    titles: dict[str, str]


def is_catalog_file(name: str, titles_pattern: str = TITLE_FILES) -> bool:
    """Return whether a file name matches the catalog file pattern, ignoring case."""
    return fnmatchcase(name.lower(), titles_pattern.lower())


def find_files(
    spark: SparkSession, raw_dir: str, titles_pattern: str = TITLE_FILES
) -> DeliveryFiles:
    """Classify a directory's files by name. An empty pattern treats them all as rating files."""
    files = DeliveryFiles({}, {})
    for name, path in list_files(spark, raw_dir).items():
        file_group = (
            files.titles if is_catalog_file(name, titles_pattern) else files.ratings
        )
        file_group[name] = path
    return files


def ingest_delivery(
    raw_dir: str, warehouse: Warehouse, titles_pattern: str = TITLE_FILES
) -> Delivery:
    """Load a delivery, overwriting any previous load in the warehouse.

    Besides the tables written by `load_titles` and `load_ratings`, this builds `ratings_by_day`,
    partitioned by day and clustered by movie. Text is converted directly to Parquet, with no
    intermediate CSV. The warehouse can then be read as a data directory with the tables `ratings`
    and `titles`.

    A delivery without a catalog file would empty the dashboard, so `IncompleteDeliveryError` is
    raised before anything is overwritten. Each of the three steps is retried once, and leaves its
    existing table intact if it fails.
    """
    load_args = (raw_dir, warehouse, titles_pattern)
    if not find_files(warehouse.spark, raw_dir, titles_pattern).titles:
        raise IncompleteDeliveryError(raw_dir, [titles_pattern])
    titles = retry_once("loading the catalog", lambda: load_titles(*load_args))
    ratings = retry_once("loading the ratings", lambda: load_ratings(*load_args))
    day_table = DayTable(
        warehouse.spark, warehouse.path(RATINGS_BY_DAY), schemas.LOADED_RATINGS
    )
    retry_once("laying the ratings out by day", lambda: day_table.replace(ratings))
    warehouse.register(RATINGS_BY_DAY, day_table.path, day_table.schema, [DAY])
    titles_dir = outcome_folder(TITLES_PER_FILE, LOADED)
    register_sources(
        warehouse.spark, warehouse.root, ratings=RATINGS_BY_DAY, titles=titles_dir
    )
    return Delivery(day_table.read().drop(DAY), titles)


def load_ratings(
    raw_dir: str, warehouse: Warehouse, titles_pattern: str = TITLE_FILES
) -> DataFrame:
    """Load rating files into `typed_ratings`, and their invalid lines into `rejected_ratings`."""
    spark = warehouse.spark
    path = warehouse.path(RATINGS_PER_FILE)
    with staged_overwrite(spark, path) as staging_dir:
        load_rating_files(
            spark, find_files(spark, raw_dir, titles_pattern).ratings, staging_dir
        )
    _register_outcome_table(
        warehouse, "rejected_ratings", path, REJECTED, schemas.REJECTED_RATING_LINES
    )
    return _register_outcome_table(
        warehouse, "typed_ratings", path, LOADED, schemas.LOADED_RATINGS
    )


def load_titles(
    raw_dir: str, warehouse: Warehouse, titles_pattern: str = TITLE_FILES
) -> DataFrame:
    """Load catalog files into `typed_titles`, and their invalid lines into `rejected_titles`."""
    spark = warehouse.spark
    path = warehouse.path(TITLES_PER_FILE)
    parsed = read_titles(spark, find_files(spark, raw_dir, titles_pattern).titles)
    with staged_overwrite(spark, path) as staging_dir:
        write_outcomes(
            parsed, staging_dir, schemas.LOADED_TITLES, schemas.REJECTED_TITLE_LINES
        )
    _register_outcome_table(
        warehouse, "rejected_titles", path, REJECTED, schemas.REJECTED_TITLE_LINES
    )
    _register_outcome_table(
        warehouse, "typed_titles", path, LOADED, schemas.LOADED_TITLES
    )
    return warehouse.measured("typed_titles").drop("file_name")


def _register_outcome_table(
    warehouse: Warehouse, table_name: str, path: str, outcome: str, schema: StructType
) -> DataFrame:
    return warehouse.register(
        table_name, outcome_folder(path, outcome), schema, ["file_name"]
    )
