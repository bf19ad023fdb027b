"""Atomic upserts and deletes on plain Parquet, for clusters without a table format."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from reeltally.operators.joins import (
    FEW_ROWS,
    MAX_HASHED_KEYS,
    join_null_safe,
    prepare_skew_join,
)
from reeltally.operators.ranking import get_first_per_group
from reeltally.session import get_shuffle_partitions
from reeltally.storage.buckets import read_bucketed_table, write_bucketed_table
from reeltally.storage.commits import CommitLog
from reeltally.storage.files import FileSystemClient
from reeltally.storage.parquet import (
    MAX_PUSHED_IDS,
    build_id_filter,
    read_parquet,
    write_parquet,
)
from reeltally.storage.scratch import materialize

DELETED_COLUMN = "deleted"

# Number of same-generation layers that are compacted into one layer of the next generation.
_LAYERS_PER_COMPACTION = 16
# In an append-only table, layers that reach this size are excluded from compaction.
_FULL_LAYER_BYTES = 32 * 2**20
# The base layer is rewritten only once the delta layers reach this fraction of its size.
_REWRITE_THRESHOLD_RATIO = 0.25


class KeyedTable:
    """A single-writer, merge-on-read table whose updates write only the changed keys.

    The table consists of a base layer and delta layers. Each key's rows come from the latest layer
    containing that key. Layers are committed atomically, so an interrupted update leaves the
    previous version readable. Deleted keys are retained as tombstones, which lets `merge` detect
    stale, late-arriving changes. A table without keys is append-only.

    In a `bucketed` table, reads and merges shuffle only the changes, never the base layer. This
    suits large tables with non-null keys and few rows per key. Other tables allow null keys and any
    number of rows per key. Setting `sorted_by` to an ID column lets `rows_of` skip most Parquet
    pages. In a `grouped` table, which has many rows per key, rows are streamed through a join with
    the distinct lookup or change keys, which avoids sorting each key's rows.

    An update can include a `label`, which is committed atomically with it. After a restart, a job
    can use the label to check whether a delivery or batch has already been applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        bucketed: bool = False,
        sorted_by: str | None = None,
        grouped: bool = False,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.bucketed = bucketed
        self.sorted_by = sorted_by
        self.grouped = grouped
        self._layer_schema = StructType(list(self.schema)).add(
            DELETED_COLUMN, "boolean"
        )
        self._log = CommitLog(spark, path)
        self._own_layers: set[int] = set()

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return bool(self._log.numbers())

    def last_label(self) -> str | None:
        """Return the label of the latest commit."""
        return self._log.last_note().get("label")

    def has_label(self, label: str) -> bool:
        """Return whether `label` has been committed since the table was last replaced."""
        return self._log.labelled(label) >= self._log.last_note().get("since", 1)

    def read(self) -> DataFrame:
        """Read the current snapshot, excluding tombstones."""
        return (
            self._resolve(self._layers())
            .filter(~col(DELETED_COLUMN))
            .select(*self.schema.names)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the materialized `keys_df`, including tombstones."""
        return self._resolve(self._layers(), keys_df.select(*self.keys))

    def rows_of(self, ids_df: DataFrame) -> DataFrame:
        """Like `lookup`, but match a materialized DataFrame of distinct `sorted_by` values."""
        snapshot_df = self._resolve(self._layers())
        ids = [
            value for (value,) in ids_df.select(self.sorted_by).take(MAX_PUSHED_IDS + 1)
        ]
        if len(ids) <= MAX_PUSHED_IDS:
            return snapshot_df.filter(build_id_filter(self.sorted_by, ids))
        return snapshot_df.join(ids_df, self.sorted_by, "left_semi").select(
            *snapshot_df.columns
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(df, [], label, replaced=True)

    def upsert(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Replace the rows of each key in `changes_df`, or delete the key if `deleted` is true."""
        self._commit(changes_df, self._layers(), label)
        while layers_to_compact := self._due_for_merge():
            self._fold(layers_to_compact)

    def accumulate(
        self,
        increments_df: DataFrame,
        label: str | None = None,
        delete_condition: Column | None = None,
    ) -> None:
        """Add `increments_df`, which has one row per key, to the stored totals.

        Keys whose updated totals satisfy `delete_condition` are deleted.
        """
        if self.exists():
            increments_df = materialize(self._conformed(increments_df), "increments")
            sum_exprs = [
                F.sum(name).alias(name)
                for name in self.schema.names
                if name not in self.keys
            ]
            combined_df = self.lookup(increments_df).unionByName(increments_df)
            increments_df = combined_df.groupBy(*self.keys).agg(*sum_exprs)
        if delete_condition is not None:
            increments_df = increments_df.withColumn(DELETED_COLUMN, delete_condition)
        self.upsert(increments_df, label)

    def newer(self, changes_df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
        """Return the latest change per key by `version_cols`, if newer than any stored version."""
        latest_df = get_first_per_group(
            changes_df, self.keys, [desc(name) for name in version_cols]
        )
        if not self.exists():
            return latest_df
        latest_df = materialize(latest_df, "changes")
        versions_df = (
            self.lookup(latest_df).select(*self.keys, *version_cols).distinct()
        )
        stored_df = versions_df.select(
            *self.keys, struct(*version_cols).alias("_stored")
        )
        return (
            self._join(latest_df, stored_df, "left")
            .filter(col("_stored").isNull() | (struct(*version_cols) > col("_stored")))
            .drop("_stored")
        )

    def merge(
        self,
        changes_df: DataFrame,
        version_cols: Sequence[str],
        label: str | None = None,
    ) -> None:
        """Upsert the `newer` changes. Idempotent and independent of arrival order and batching."""
        self.upsert(self.newer(changes_df, version_cols), label)

    def _layers(self) -> list[int]:
        return self._log.last_note().get("layers", [])

    def _conformed(self, df: DataFrame) -> DataFrame:
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*columns, is_deleted.alias(DELETED_COLUMN))

    def _join(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        # Spark cannot use bucketing for a null-safe join.
        if self.bucketed:
            return left_df.join(right_df, self.keys, how)
        return join_null_safe(left_df, right_df, self.keys, how)

    def _commit(
        self,
        df: DataFrame,
        retained_layers: list[int],
        label: str | None,
        replaced: bool = False,
        generation: int = 0,
    ) -> None:
        commit_id = self._log.next_number()
        buckets = 0
        df = self._conformed(df)
        folder = self._log.folder(commit_id)
        if self.bucketed and not retained_layers:
            buckets = get_shuffle_partitions(self.spark)
            write_bucketed_table(df, folder, self.keys, buckets, self.sorted_by)
        else:
            sort_cols = [self.sorted_by] if self.sorted_by else []
            df = df.hint("rebalance", *sort_cols) if generation else df
            write_parquet(
                df.sortWithinPartitions(sort_cols) if sort_cols else df, folder
            )
        self._log.seal(
            commit_id,
            layers=[*retained_layers, commit_id],
            label=label,
            since=commit_id if replaced else self._log.last_note().get("since", 1),
            buckets=buckets,
            generation=generation,
            bytes=FileSystemClient(self.spark).size(folder),
        )
        self._own_layers.add(commit_id)

    def _resolve(
        self, layers: list[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge `layers` into each key's current rows, optionally filtered to `keys_df`."""
        buckets = self._log.note(layers[0])["buckets"] if layers else 0
        if buckets:
            folder = self._log.folder(layers[0])
            base_df = read_bucketed_table(
                self.spark, self._layer_schema, folder, self.keys, buckets
            )
        else:
            base_df = self._scan(layers[:1]).drop("commit")
        if keys_df is not None:
            keys_df = self._as_filter(keys_df)
            base_df = self._join(
                base_df, _hint_hash_join_if_small(keys_df, buckets), "left_semi"
            )
        if len(layers) < 2:
            return base_df

        changes_df = self._scan(layers[1:])
        if self.keys:
            changed_keys_df = _hint_hash_join_if_small(
                self._as_filter(changes_df.select(*self.keys)), buckets
            )
            base_df = self._join(base_df, changed_keys_df, "left_anti")
        if keys_df is not None:
            changes_df = self._join(changes_df, keys_df, "left_semi")
        if self.keys and len(layers) > 2:
            latest_commits_df = prepare_skew_join(
                changes_df.groupBy(*self.keys).agg(F.max("commit").alias("_newest"))
            )
            changes_df = self._join(changes_df, latest_commits_df, "inner").filter(
                "commit = _newest"
            )
        return base_df.unionByName(changes_df.select(*base_df.columns))

    def _as_filter(self, keys: DataFrame) -> DataFrame:
        if not self.grouped:
            return keys
        distinct_df = prepare_skew_join(keys.distinct())
        num_partitions = get_shuffle_partitions(self.spark)
        return (
            distinct_df
            if keys.count() <= FEW_ROWS
            else _hint_hash_join_if_small(distinct_df, num_partitions)
        )

    def _scan(self, layers: list[int]) -> DataFrame:
        schema = StructType(list(self._layer_schema)).add("commit", "long")
        folders = map(self._log.folder, layers)
        return read_parquet(self.spark, schema, *folders, base_path=self._log.root)

    def _due_for_merge(self) -> list[int]:
        """Return the latest same-generation layers if there are enough to compact, else [].

        Return all layers if the base layer is also due for a rewrite.
        """
        layers = self._layers()
        get_metadata = self._log.note

        def is_compaction_candidate(commit_id: int) -> bool:
            is_rewritable = (
                self.keys or get_metadata(commit_id)["bytes"] < _FULL_LAYER_BYTES
            )
            return (
                is_rewritable
                and get_metadata(commit_id)["generation"]
                == get_metadata(layers[-1])["generation"]
            )

        candidates = list(takewhile(is_compaction_candidate, reversed(layers[1:])))
        if len(candidates) < _LAYERS_PER_COMPACTION:
            return []
        if self.keys:
            base_size, *delta_sizes = (
                get_metadata(commit_id)["bytes"] for commit_id in layers
            )
            if sum(delta_sizes) >= _REWRITE_THRESHOLD_RATIO * base_size:
                return layers
        return candidates[::-1]

    def _fold(self, layers_to_compact: list[int]) -> None:
        """Compact the latest layers to keep reads cheap. Each row is rewritten once per generation.

        The input layers are retained until the next compaction for in-flight readers. Layers
        written by earlier runs are never deleted.
        """
        layers = self._layers()
        for commit_id in self._own_layers.difference(layers):
            FileSystemClient(self.spark).remove_own(self._log.folder(commit_id))
        self._own_layers.intersection_update(layers)
        generation = self._log.last_note()["generation"] + 1
        retained_layers = layers[: -len(layers_to_compact)]
        self._commit(
            self._resolve(layers_to_compact),
            retained_layers,
            self.last_label(),
            generation=generation,
        )


def _hint_hash_join_if_small(keys: DataFrame, buckets: int) -> DataFrame:
    """Hint a shuffle hash join if the materialized keys fit in memory per bucket or partition."""
    fits_in_memory = buckets and keys.count() <= buckets * MAX_HASHED_KEYS
    return keys.hint("shuffle_hash") if fits_in_memory else keys
