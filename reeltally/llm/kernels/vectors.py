"""Split long integer vectors into chunk rows so that they can be summed in parallel."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reeltally.kernels.arrays import to_list_array, to_matrix

CHUNK = 1024
SCHEMA = "chunk long, values array<long>"


def to_chunks(vector: np.ndarray) -> pa.RecordBatch:
    """Split a vector into indexed rows of `CHUNK` values, zero-padding the last row."""
    rows = np.pad(vector.astype(np.int64), (0, -len(vector) % CHUNK)).reshape(-1, CHUNK)
    return pa.record_batch(
        {"chunk": np.arange(len(rows)), "values": to_list_array(rows)}
    )


def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum rows element-wise by chunk index in a single streaming pass."""
    totals = {}
    for batch in batches:
        for chunk, values in zip(
            batch["chunk"].to_pylist(), to_matrix(batch["values"], CHUNK)
        ):
            totals[chunk] = totals.get(chunk, 0) + values
    if totals:
        sums = to_list_array(np.stack(list(totals.values())))
        yield pa.record_batch({"chunk": list(totals), "values": sums})
