"""Distributed summation of fixed-length vectors, one per task, in a pass over the corpus."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from reeltally.kernels.arrays import to_matrix
from reeltally.llm.kernels import vectors


def sum_over_tasks(
    docs: DataFrame, compute_vector: Callable, length: int
) -> np.ndarray:
    """Sum the integer vectors returned by `compute_vector(batches)`, treating None as zeros.

    The vectors are summed in chunks on the executors, and only the total is collected.
    """

    def generate_chunks(batches):
        vector = compute_vector(batches)
        if vector is not None:
            yield vectors.to_chunks(vector)

    chunks = docs.mapInArrow(generate_chunks, vectors.SCHEMA).repartition("chunk")
    totals = (
        chunks.mapInArrow(vectors.sum_chunks, vectors.SCHEMA).toArrow().sort_by("chunk")
    )
    if not totals.num_rows:
        return np.zeros(length, dtype=np.int64)
    return to_matrix(totals["values"], vectors.CHUNK).ravel()[:length]
