"""A folder of named Parquet tables and the catalog database that exposes them to SQL."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.functions.quoting import quote_identifiers, quote_string_literal
from reeltally.session import session_settings
from reeltally.storage.files import FileSystemClient, join, escape_glob
from reeltally.storage.parquet import write_parquet
from reeltally.storage.scratch import create_scratch_folder
from reeltally.storage.versions import get_current_version_path, staged_overwrite


class Warehouse:
    """Stores a job's tables as Parquet and registers them in the catalog.

    `root` defaults to a scratch folder that lasts for the lifetime of the application. `database`
    defaults to a name derived from the root path, so table names never collide across warehouses.
    All tables are external: dropping one from the catalog does not delete its files.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = FileSystemClient(spark).qualified(
            root or create_scratch_folder(spark, "warehouse")
        )
        self.database = (
            database or "reeltally_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        )

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return join(self.root, name)

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return quote_identifiers(self.database, name, separator=".")

    def has(self, name: str) -> bool:
        """Return whether the table exists in storage."""
        return FileSystemClient(self.spark).exists(
            get_current_version_path(self.spark, self.path(name))
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and return its stored rows. A failed write has no effect."""
        with staged_overwrite(self.spark, self.path(name)) as staging_path:
            write_parquet(df, staging_path, partition_by)
        return self.register(name, self.path(name), df.schema, partition_by)

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table and return its stored rows. Raise FileExistsError if it already exists."""
        if self.has(name) or self.spark.catalog.tableExists(self.sql_name(name)):
            raise FileExistsError(f"table {name} exists already in {self.root}")
        return self.replace(name, df)

    def read(self, name: str) -> DataFrame:
        """Read a table written by this or an earlier application."""
        if not self.has(name):
            raise FileNotFoundError(f"table {name} has not been built in {self.root}")
        return self.spark.read.parquet(
            escape_glob(get_current_version_path(self.spark, self.path(name)))
        )

    def register(
        self,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace an external table over Parquet files, without copying them."""
        spark = self.spark
        fs = FileSystemClient(self.spark)
        table = self.sql_name(name)
        partition_columns = quote_identifiers(*partition_by)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifiers(self.database)} "
            f"LOCATION {quote_string_literal(self.root)}"
        )
        self._unregister(table)
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + f"LOCATION {quote_string_literal(fs.qualified(location))}"
        )
        if partition_columns:
            with session_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
                spark.catalog.recoverPartitions(table)
        return spark.table(table).select(*schema.names)

    def refresh(self, name: str) -> None:
        """Invalidate the cached file listing of a table that was modified in place."""
        if self.spark.catalog.tableExists(self.sql_name(name)):
            self.spark.catalog.refreshTable(self.sql_name(name))

    def measured(self, name: str) -> DataFrame:
        """Compute a table's size statistics and return its rows.

        Without statistics, Spark assumes that a partitioned table is very large.
        """
        self.spark.sql(f"ANALYZE TABLE {self.sql_name(name)} COMPUTE STATISTICS NOSCAN")
        return self.spark.table(self.sql_name(name))

    def _unregister(self, table: str) -> None:
        if not self.spark.catalog.tableExists(table):
            return
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{table} is not an external table; dropping it would lose data"
            )
        self.spark.sql(f"DROP TABLE {table}")
