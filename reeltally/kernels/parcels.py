"""Executor-side kernels for `operators.parcels`. A parcel is a small Parquet blob in one row."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from reeltally.kernels.arrays import run_starts

Batches = Iterator[pa.RecordBatch]
SCHEMA = "task int, parcel binary"
SLAB_BYTES = 32 * 2**20
ROWS_PER_BATCH = 20_000


def pack_table(rows: pa.Table, task_ids: np.ndarray) -> pa.Table:
    """Serialize `rows` into one parcel per target task, preserving row order within each."""
    parcels = {}
    order = np.argsort(task_ids, kind="stable")
    if len(order):
        for indices in np.split(order, run_starts(task_ids[order])[1:]):
            parcels[int(task_ids[indices[0]])] = _to_parquet_bytes(rows.take(indices))
    columns = pa.array(list(parcels), pa.int32()), pa.array(
        list(parcels.values()), pa.binary()
    )
    return pa.table(list(columns), names=["task", "parcel"])


def pack(batches: Batches) -> Batches:
    """Serialize rows into parcels, using the first column as the target task ID."""
    for chunk in _coalesce_batches(batches):
        yield from pack_table(
            chunk.remove_column(0), chunk.column(0).to_numpy()
        ).to_batches()


def unpack(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Deserialize parcels into record batches."""
    for batch in batches:
        for parcel in batch["parcel"]:
            rows = pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(
                use_threads=False
            )
            yield from rows.to_batches(ROWS_PER_BATCH)


def unpack_sorted(batches: Batches, order: Sequence[str]) -> Batches:
    """Deserialize a task's parcels and sort the rows by the `order` columns."""
    for rows in _coalesce_batches(unpack(batches), math.inf):
        yield from _iter_sorted_batches(rows, order)


def merge(
    batches: Batches, keys: Sequence[str], aggregates: Mapping[str, str]
) -> Batches:
    """Aggregate a task's parcels by `keys` with "sum" or "max" per column, sorted by key.

    Aggregation is incremental, so duplicate keys do not accumulate in memory.
    """
    merged = []
    for chunk in _coalesce_batches(unpack(batches)):
        groups = pa.concat_tables([*merged, chunk]).group_by(keys, use_threads=False)
        aggregated = groups.aggregate(list(aggregates.items()))
        columns = [
            n if n in keys else f"{n}_{aggregates[n]}" for n in chunk.column_names
        ]
        merged = [pa.table(aggregated.select(columns).columns, schema=chunk.schema)]
    for rows in merged:
        yield from _iter_sorted_batches(rows, keys)


def merge_packed(
    batches: Batches, keys: Sequence[str], aggregates: Mapping[str, str]
) -> Batches:
    """Partially aggregate with `merge` and repack the result as parcels for the same task."""
    if first_batch := next(batches, None):
        task_id = first_batch["task"][0].as_py()
        for rows in merge(chain([first_batch], batches), keys, aggregates):
            yield from pack_table(
                pa.table(rows), np.full(len(rows), task_id)
            ).to_batches()


def join(batches: Batches, key: str) -> Batches:
    """Inner-join parcels on an integer `key`. The build side (not `streamed`) must come first."""
    build_batches = []

    def iter_streamed_batches() -> Batches:
        for batch in batches:
            stream_start = batch["streamed"].false_count
            build_batches.extend(unpack([batch[:stream_start]]))
            yield from unpack([batch[stream_start:]])

    build_table = None
    for chunk in _coalesce_batches(iter_streamed_batches()):
        if build_batches:
            build_table = (
                pa.Table.from_batches(build_batches).sort_by(key).combine_chunks()
            )
            build_batches.clear()
        if build_table is not None:
            yield from _join_sorted_table(chunk.sort_by(key), build_table, key)


def _join_sorted_table(probe: pa.Table, table: pa.Table, key: str) -> Batches:
    """Join `probe` to a sorted `table`, bounding batch size even with many duplicate keys."""
    build_keys = table[key].to_numpy()
    probe_keys = probe[key].to_numpy()
    payload = table.drop_columns(key)
    lower, upper = (
        np.searchsorted(build_keys, probe_keys, side) for side in ("left", "right")
    )
    ends = np.cumsum(upper - lower)
    for start in range(0, ends[-1], ROWS_PER_BATCH):
        output_idx = np.arange(start, min(start + ROWS_PER_BATCH, ends[-1]))
        probe_idx = np.searchsorted(ends, output_idx, "right")
        columns = (
            probe.take(probe_idx).columns
            + payload.take(upper[probe_idx] - ends[probe_idx] + output_idx).columns
        )
        yield from pa.table(
            columns, names=probe.column_names + payload.column_names
        ).to_batches()


def _iter_sorted_batches(rows: pa.Table, order: Sequence[str]) -> Batches:
    indices = pc.sort_indices(rows, [(name, "ascending") for name in order])
    for start in range(0, len(indices), ROWS_PER_BATCH):
        yield from rows.take(indices[start : start + ROWS_PER_BATCH]).to_batches()


def _coalesce_batches(
    batches: Batches, max_bytes: float | None = None
) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in chain(batches, [None]):
        if batch:
            pending.append(batch)
            pending_bytes += batch.nbytes
        if pending and (batch is None or pending_bytes >= (max_bytes or SLAB_BYTES)):
            chunk = pa.Table.from_batches(pending).combine_chunks()
            pending = []
            pending_bytes = 0
            yield chunk


def _to_parquet_bytes(rows: pa.Table) -> bytes:
    type_checks = (pa.types.is_integer, pa.types.is_floating)
    numeric_columns = [
        field.name
        for field in rows.schema
        if any(check(field.type) for check in type_checks)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in rows.column_names if name not in numeric_columns
        ],
        use_byte_stream_split=numeric_columns,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
