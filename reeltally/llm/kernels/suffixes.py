"""Extract suffixes at minimizer positions and find duplicate spans among the sorted suffixes.

A window is `length` consecutive words. Its anchor (minimizer) is the position of the n-gram of
`seed_length` words with the lowest hash. Ties go to the leftmost, so identical windows have their
anchors at the same offset. An anchor covers the windows that start `near` to `far` words before it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.kernels.arrays import (
    lengths_to_offsets,
    ranges,
    run_starts,
    rebatch_by_key,
)
from reeltally.llm.kernels.words import (
    Words,
    ngram_hashes,
    mix64,
    split_words,
    split_text_batches,
)

Batches = Iterator[pa.RecordBatch]
ABSENT, UNIQUE, FIRST, LATER = range(4)


class WindowSpec(NamedTuple):
    """Window length and seed length, in words."""

    length: int
    seed_length: int

    @property
    def slack(self) -> int:
        """Number of words in a window outside its seed."""
        return self.length - self.seed_length


class Anchors(NamedTuple):
    """Anchor arrays. `place` is the word offset in the batch, `position` the offset in `text`."""

    text: np.ndarray
    place: np.ndarray
    position: np.ndarray
    seed: np.ndarray
    near: np.ndarray
    far: np.ndarray


class _SeedContext(NamedTuple):
    """Right and left context words of each seed, with the word count for each side."""

    after: np.ndarray
    ahead: np.ndarray
    before: np.ndarray
    behind: np.ndarray


def find_anchors(words: Words, shape: WindowSpec) -> Anchors:
    """Find the anchors of all windows in a batch of texts."""
    seeds = ngram_hashes(words.hashes, shape.seed_length)
    rolling_min = (seeds << np.uint64(32)) | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered <= shape.slack:
        step = min(covered, shape.slack + 1 - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    text_starts = lengths_to_offsets(words.counts)
    window_starts = ranges(text_starts, np.maximum(words.counts - shape.length + 1, 0))
    minimizers = rolling_min[window_starts].astype(np.uint32)
    run_offsets = run_starts(minimizers)
    offsets = minimizers[run_offsets].astype(np.int64)
    text_idx = np.searchsorted(text_starts, offsets, side="right") - 1
    far = offsets - window_starts[run_offsets]
    near = far - np.diff(run_offsets, append=len(window_starts)) + 1
    return Anchors(
        text_idx,
        offsets,
        offsets - text_starts[text_idx],
        seeds[offsets].view(np.int64),
        near,
        far,
    )


def list_seeds(batches: Batches, shape: WindowSpec) -> Batches:
    """Yield each anchor's `seed` hash and its index (`number`) within its text."""
    for batch in split_text_batches(batches):
        anchors = find_anchors(split_words(batch["text"], lower=False), shape)
        anchor_counts = np.bincount(anchors.text)
        yield pa.record_batch(
            {
                "seed": anchors.seed,
                "doc_id": batch["doc_id"].to_numpy()[anchors.text],
                "number": ranges(np.zeros_like(anchor_counts), anchor_counts).astype(
                    np.int32
                ),
            }
        )


def list_suffixes(batches: Batches, shape: WindowSpec) -> Batches:
    """Yield the `wanted` anchors of each text, with the words `after` and `before` their seeds.

    Words are encoded as 4-byte hashes and ordered by distance from the seed.
    """
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], lower=False)
        anchors = _select_anchors(find_anchors(words, shape), batch["wanted"])
        hashes32 = words.hashes.astype(np.uint32)
        n_after = shape.slack - anchors.near
        yield pa.record_batch(
            {
                "seed": anchors.seed,
                "doc_id": batch["doc_id"].to_numpy()[anchors.text],
                "position": anchors.position.astype(np.int32),
                "after": _to_bytes(
                    hashes32[ranges(anchors.place + shape.seed_length, n_after)],
                    n_after,
                ),
                "before": _to_bytes(
                    hashes32[-ranges(1 - anchors.place, anchors.far)], anchors.far
                ),
            }
        )


def match_neighbors(batches: Batches, shape: WindowSpec) -> Batches:
    """Yield the duplicate spans in each bucket. Suffixes must be sorted by `bucket` and `after`.

    When a `seed` is split across buckets, each bucket also emits the first occurrence of every
    window with a `window` hash, since it may have a duplicate in another bucket.
    """
    for batch in rebatch_by_key(batches, "bucket"):
        columns = {
            name: batch[name].to_numpy()
            for name in ("bucket", "seed", "doc_id", "position")
        }
        after, before = (
            _to_matrix(batch[side], shape.slack) for side in ("after", "before")
        )
        context = _SeedContext(*after, *before)
        states = _window_states(columns, context, shape.slack)

        run_offsets = run_starts(states.ravel())
        run_lengths = np.diff(run_offsets, append=states.size)
        run_states = states.ravel()[run_offsets]
        is_match = run_states >= FIRST
        row, left = np.divmod(run_offsets[is_match], states.shape[1])
        yield _build_span_batch(
            columns,
            row,
            left,
            run_lengths[is_match],
            run_states[is_match] == LATER,
            None,
            shape,
        )

        split_rows = np.flatnonzero(columns["bucket"] != columns["seed"])
        row, left = np.nonzero(np.isin(states[split_rows], [UNIQUE, FIRST]))
        left_hashes, right_hashes = (
            _prefix_hashes(side[split_rows]) for side in (context.before, context.after)
        )
        seeds = columns["seed"][split_rows[row]].view(np.uint64)
        window_hashes = mix64(
            mix64(seeds + left_hashes[row, left])
            + right_hashes[row, shape.slack - left]
        )
        yield _build_span_batch(
            columns,
            split_rows[row],
            left,
            1,
            np.zeros(len(row), bool),
            window_hashes,
            shape,
        )


def _window_states(
    columns: dict[str, np.ndarray], context: _SeedContext, slack: int
) -> np.ndarray:
    """Return the window state per suffix and left extension, plus a trailing `ABSENT` column.

    Adjacent suffixes are compared once to get their longest common prefix (LCP). Suffixes that
    share the right part of a window form a run. Within a run, those that also share the left part
    contain the same window.
    """
    buckets, (after, n_after, before, n_before) = columns["bucket"], context
    lcp = np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(axis=1)
    lcp = np.minimum(lcp, np.minimum(n_after[1:], n_after[:-1]))
    lcp = np.append(-1, np.where(buckets[1:] == buckets[:-1], lcp, -1))
    corpus_order = np.lexsort((columns["position"], columns["doc_id"]))

    states = np.full((len(buckets), slack + 2), ABSENT, dtype=np.int8)
    for left, left_hashes in enumerate(_prefix_hashes(before).T):
        run_ids = np.cumsum(lcp < slack - left).view(np.uint64)
        rows = corpus_order[
            ((n_after >= slack - left) & (n_before >= left))[corpus_order]
        ]
        window_ids, _ = pd.factorize(left_hashes[rows] + run_ids[rows])
        is_later = window_ids <= np.maximum.accumulate(np.append(-1, window_ids))[:-1]
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        states[rows, left] = np.select([is_later, is_repeated], [LATER, FIRST], UNIQUE)
    return states


def _build_span_batch(
    columns: dict[str, np.ndarray],
    row: np.ndarray,
    left: np.ndarray,
    n_windows: np.ndarray | int,
    is_later: np.ndarray,
    hashes: np.ndarray | None,
    shape: WindowSpec,
) -> pa.RecordBatch:
    last_start = columns["position"][row] - left
    return pa.record_batch(
        {
            "doc_id": columns["doc_id"][row],
            "start": (last_start - n_windows + 1).astype(np.int32),
            "end": (last_start + shape.length).astype(np.int32),
            "is_later": is_later,
            "window": (
                pa.nulls(len(row), pa.int64())
                if hashes is None
                else hashes.view(np.int64)
            ),
        }
    )


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Hash every prefix of each row, starting with the empty prefix."""
    hashes = np.zeros((words.shape[1] + 1, len(words)), dtype=np.uint64)
    for i, word in enumerate(words.T):
        hashes[i + 1] = mix64(hashes[i] + word + np.uint64(1))
    return hashes.T


def _select_anchors(anchors: Anchors, bitmaps: pa.Array) -> Anchors:
    """Select the anchors whose indices are set in their text's bitmap (64 `bits` per `block`)."""
    block, bits = (field.to_numpy() for field in pc.list_flatten(bitmaps).flatten())
    text_idx = np.repeat(
        np.arange(len(bitmaps)), pc.list_value_length(bitmaps).to_numpy()
    )
    entry, bit = np.nonzero(
        np.unpackbits(bits.view(np.uint8), bitorder="little").reshape(-1, 64)
    )
    indices = (np.searchsorted(anchors.text, text_idx) + 64 * block)[entry] + bit
    return Anchors(*(field[indices] for field in anchors))


def _to_bytes(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (
        np.append(lengths_to_offsets(counts), len(values)).astype(np.int32)
        * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _to_matrix(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a zero-padded word hash matrix and per-row word counts."""
    counts = pc.binary_length(column).to_numpy() // 4
    single_list = pa.ListArray.from_arrays([0, len(column)], column.combine_chunks())
    data = pc.binary_join(single_list, pa.scalar(b"", column.type))[0].as_buffer()
    matrix = np.zeros((len(counts), width), dtype=np.uint32)
    matrix[np.arange(width) < counts[:, None]] = np.frombuffer(data, np.uint32)
    return matrix, counts
