"""Kernels that build shingle sets and partition them to find the shingles shared between sets."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.kernels.arrays import lengths_to_offsets, ranges, run_starts
from reeltally.llm.kernels.words import (
    ngram_hashes,
    mix64,
    padded,
    split_words,
    sums,
    split_text_batches,
    to_ragged,
)

Batches = Iterator[pa.RecordBatch]
HASH_SLICES = 256


def shingle_sets(
    texts: pa.Array, width: int, slices: int = HASH_SLICES
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct shingle hashes in one flat array, and their count per text.

    The hash space is split into `HASH_SLICES` ranges. Only hashes in the first `slices` are kept.
    """
    words = split_words(texts)
    padded_hashes, starts = padded(words.hashes, words.counts, width - 1, 0)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = ngram_hashes(padded_hashes, width)[ranges(starts, counts)]
    if slices < HASH_SLICES:
        slice_mask = _in_slices(shingles, slices)
        shingles = shingles[slice_mask]
        counts = sums(slice_mask, counts)
    offsets = lengths_to_offsets(counts)
    for offset, count in zip(offsets.tolist(), counts.tolist()):
        shingles[offset : offset + count].sort()
    is_first_occurrence = np.ones(len(shingles), dtype=bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[counts > 0]] = True
    return shingles[is_first_occurrence], sums(is_first_occurrence, counts)


def compute_set_signatures(batches: Batches, width: int, slices: int) -> Batches:
    """Yield each set's size, its size within the first `slices` hash ranges, and a 128-bit digest."""
    for batch in split_text_batches(batches):
        shingles, sizes = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "sliced": sums(_in_slices(shingles, slices), sizes),
                "digest_a": sums(shingles, sizes).view(np.int64),
                "digest_b": sums(mix64(shingles), sizes).view(np.int64),
            }
        )


def find_locally_frequent_shingles(
    batches: Batches, width: int, min_sets: int
) -> Batches:
    """Yield the shingles that occur in at least `min_sets` sets of a batch, with their counts."""
    for batch in split_text_batches(batches):
        shingles, set_counts = np.unique(
            shingle_sets(batch["text"], width)[0], return_counts=True
        )
        is_frequent = set_counts >= min_sets
        yield pa.record_batch(
            {
                "shingle": shingles[is_frequent].view(np.int64),
                "sets": set_counts[is_frequent],
            }
        )


def partition_shingles(
    batches: Batches, width: int, slices: int, buckets: int, hot: pd.Series
) -> Batches:
    """Yield one row of shingles and their document ids per batch and bucket.

    Shingles in `hot` are bucketed by document id instead of by shingle hash to avoid skew.
    """
    for batch in split_text_batches(batches, size=2):
        shingles, sizes = shingle_sets(batch["text"], width, slices)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        is_hot = hot.index.get_indexer(shingles.view(np.int64)) >= 0
        partition_keys = shingles.copy()
        partition_keys[is_hot] = mix64(doc_ids[is_hot].view(np.uint64))
        bucket_ids = (partition_keys % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        sort_idx = np.argsort(bucket_ids, kind="stable")
        bucket_starts = run_starts(bucket_ids[sort_idx])
        counts = np.diff(bucket_starts, append=len(sort_idx))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[sort_idx[bucket_starts]].astype(np.int64),
                "shingles": to_ragged(shingles[sort_idx].view(np.int64), counts),
                "owners": to_ragged(doc_ids[sort_idx], counts),
            }
        )


def find_shared_shingles(rows: pa.Table, hot: pd.Series) -> pa.Table:
    """Return a bucket's occurrences of shingles found in multiple sets, with their set counts."""
    shingles = pc.list_flatten(rows["shingles"]).to_numpy()
    codes, unique_shingles = pd.factorize(shingles)
    set_counts = np.bincount(codes)
    hot_idx = hot.index.get_indexer(unique_shingles)
    set_counts[hot_idx >= 0] = hot.to_numpy()[hot_idx[hot_idx >= 0]]
    shared_idx = np.flatnonzero(set_counts[codes] > 1)
    doc_ids = pc.list_flatten(rows["owners"]).to_numpy()
    return pa.table(
        {
            "doc_id": doc_ids[shared_idx],
            "sets": set_counts[codes[shared_idx]],
            "shingle": shingles[shared_idx],
        }
    )


def _in_slices(shingles: np.ndarray, slices: int) -> np.ndarray:
    return shingles >> np.uint64(56) < slices
