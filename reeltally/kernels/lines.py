"""Forward-fill section headers within a file split."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reeltally.kernels.arrays import run_starts


def number_and_forward_fill(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a row number as `position` and forward-fill `section` within each `split`.

    The rows of a split must be contiguous and in order, as they are directly after a scan.
    """
    current_split = None
    for batch in batches:
        splits = batch["split"].to_numpy()
        for start, end in pairwise([*run_starts(splits).tolist(), len(splits)]):
            columns = dict(zip(batch.column_names, batch[start:end].columns))
            sections = columns["section"]
            if splits[start] != current_split:
                current_split = splits[start]
                offset = 0
                last_section = pa.nulls(1, sections.type)
            row_numbers = np.arange(1, len(sections) + 1)
            fill_indices = np.maximum.accumulate(
                np.where(sections.is_valid(), row_numbers, 0)
            )
            filled = pa.concat_arrays([last_section, sections]).take(fill_indices)
            yield pa.record_batch(
                columns | {"section": filled, "position": offset + row_numbers}
            )
            offset = offset + len(sections)
            last_section = filled[-1:]
