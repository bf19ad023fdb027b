"""Vectorized tokenization of texts into 64-bit word hashes, directly on Arrow buffers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.kernels.arrays import lengths_to_offsets, ranges, run_starts

SLAB_BYTES = 2**20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


class Words(NamedTuple):
    """Concatenated word `hashes` for a batch of texts, and the word `counts` per text."""

    hashes: np.ndarray
    counts: np.ndarray


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `size * SLAB_BYTES` bytes of `text`."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 8)
        for start, end in iter_run_bounds(offsets // (size * SLAB_BYTES)):
            yield batch[start:end]


def iter_run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the half-open (start, end) bounds of each run of equal keys."""
    return pairwise([*run_starts(keys).tolist(), len(keys)])


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Tokenize non-null texts on ASCII whitespace, lowercasing A-Z by default."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    prefixed = pc.binary_join_element_wise(
        empty, pc.ascii_lower(texts) if lower else texts, space
    )
    text_ends = np.cumsum(pc.binary_length(prefixed).to_numpy(), dtype=np.int64)
    data = np.full(text_ends[-1] + 8, ord(" "), dtype=np.uint8)
    data[:-8] = np.frombuffer(prefixed.buffers()[2], np.uint8, text_ends[-1])

    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return Words(_hash_bytes(data, starts, ends - starts), counts)


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, keyed by word hash, for each batch slice."""
    for batch in split_text_batches(batches, size=4):
        hashes, counts = np.unique(
            split_words(batch["text"]).hashes, return_counts=True
        )
        yield pa.record_batch({"word": hashes.view(np.int64), "count": counts})


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` values by recursively combining the hashes of its halves."""
    if width == 1:
        return hashes
    half_hashes = ngram_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    return mix64(half_hashes[:-shift] * _ODD + half_hashes[shift:])


def padded(
    values: np.ndarray, counts: np.ndarray, pad_width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `values` with `pad_width` padding around each text, and the new start offsets."""
    starts = lengths_to_offsets(counts + pad_width) + pad_width
    result = np.full(
        len(values) + pad_width * (len(counts) + 1), fill_value, dtype=values.dtype
    )
    result[ranges(starts, counts)] = values
    return result, starts


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the integer sum of each consecutive segment of `values`. Segments may be empty."""
    prefix_sums = np.zeros(
        len(values) + 1, dtype=np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    starts = lengths_to_offsets(counts)
    return prefix_sums[starts + counts] - prefix_sums[starts]


def to_ragged(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Convert consecutive segments of `values` to an Arrow list array."""
    offsets = np.append(lengths_to_offsets(counts), len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(u64_view[starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * _ODD
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    blocks = (
        u64_view[starts[word_idx] + offsets]
        & _FIRST_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    hashes[long_words] += sums(
        mix64(mix64(blocks) + offsets.view(np.uint64)), n_extra_blocks
    )
    return mix64(hashes)
