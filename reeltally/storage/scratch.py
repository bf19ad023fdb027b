"""Scratch storage in the cluster's shared folder, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reeltally.storage.files import FileSystemClient, join
from reeltally.storage.parquet import write_and_reload

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder, to be deleted on application exit."""
    folder = FileSystemClient(spark).make_transient(get_shared_folder(spark), prefix)
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders created in the block. Required for long-running streams."""
    created_folders: list[str] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        fs = FileSystemClient(spark)
        for folder in created_folders:
            fs.remove_own(folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once, write it to scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics for choosing downstream join strategies.
    """
    return write_and_reload(
        df, join(create_scratch_folder(df.sparkSession, prefix), "rows")
    )


def materialize_lookup(
    df: DataFrame, prefix: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size on disk is at most `max_bytes`."""
    spark = df.sparkSession
    path = join(create_scratch_folder(spark, prefix), "rows")
    lookup_df = write_and_reload(df, path)
    return (
        lookup_df.hint("broadcast")
        if FileSystemClient(spark).size(path) <= max_bytes
        else lookup_df
    )


def iterate(
    step_fn: Callable[[DataFrame], DataFrame], state_df: DataFrame, num_iterations: int
) -> DataFrame:
    """Apply `step_fn` repeatedly, materializing each state.

    Losing an executor requires recomputing at most one iteration.
    """
    state_df = materialize(state_df, "iteration")
    for _ in range(num_iterations):
        state_df = materialize(step_fn(state_df), "iteration")
    return state_df
