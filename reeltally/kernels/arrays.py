"""Array helpers for runs, index ranges and conversion between Arrow lists and matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_SLAB = 250_000


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal `keys`."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    indices = np.repeat(starts - lengths_to_offsets(lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str | None = None
) -> Iterator[pa.Table]:
    """Combine batches into tables of about `ROWS_PER_SLAB` rows, never splitting a run of `key`."""
    pending, num_rows = [], 0
    for batch in batches:
        num_rows += batch.num_rows
        if num_rows >= ROWS_PER_SLAB:
            split_index = (
                run_starts(batch[key].to_numpy())[-1] if key else batch.num_rows
            )
            if split_index:
                yield pa.Table.from_batches([*pending, batch[:split_index]])
                pending, batch, num_rows = (
                    [],
                    batch[split_index:],
                    batch.num_rows - split_index,
                )
        pending.append(batch)
    if num_rows:
        yield pa.Table.from_batches(pending)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. The inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `ids`, returning the distinct values and each ID's index into them."""
    encoded = pc.dictionary_encode(pa.array(ids))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
