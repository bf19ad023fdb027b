"""Kernels that encode n-grams as word ids, pack them for a shuffle and score them with Kneser-Ney.

Words in the `vocabulary` have small ids. All other words are rare and use a negative hash as id.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.kernels.arrays import ranges, run_starts
from reeltally.kernels.parcels import pack_table as in_parcels
from reeltally.llm.kernels.words import (
    mix64,
    padded,
    iter_run_bounds,
    split_words,
    sums,
    split_text_batches,
)

Batches = Iterator[pa.RecordBatch]
UNKNOWN, START, FIRST_WORD = 0, 1, 2
# Fixed-point scale: log-probabilities are summed as integers so the result is independent of order.
LOG_PROB_SCALE = 2**24
SCORE_COLUMNS = ["doc_id", "grams", "known_grams", "log_probability"]

_SIGN_BIT = np.int64(-(2**63))


def extract_ngrams(
    texts: pa.Array, vocabulary: pd.Index, order: int, max_run: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram matrix and the number of words per text.

    The matrix has one column per word, holding the `order` ids that end at that word. A word that
    follows `max_run` copies of itself is replaced with `UNKNOWN`.
    """
    words = split_words(texts)
    hashes = words.hashes.view(np.int64)
    vocab_idx = vocabulary.get_indexer(hashes)
    ids = np.where(vocab_idx < 0, hashes | _SIGN_BIT, vocab_idx + FIRST_WORD)
    padded_ids, starts = padded(ids, words.counts, order - 1, START)
    positions = ranges(starts, words.counts)
    if max_run:
        lagged_ids = (
            padded_ids.take(positions - lag, mode="clip")
            for lag in range(1, max_run + 1)
        )
        padded_ids[
            positions[
                np.logical_and.reduce([ids == prev_ids for prev_ids in lagged_ids])
            ]
        ] = UNKNOWN
    return (
        np.stack([padded_ids[positions - lag] for lag in reversed(range(order))]),
        words.counts,
    )


def partition_training_ngrams(
    batches: Batches, vocabulary: np.ndarray, order: int, shards: int
) -> Batches:
    """Yield all n-grams in compressed blocks, sharded by their second-to-last word."""
    vocab_index = pd.Index(vocabulary)
    for batch in split_text_batches(batches, size=2):
        ngrams, _ = extract_ngrams(batch["text"], vocab_index, order)
        for shard, indices in _group_by_shard(ngrams[-2], shards):
            yield pa.record_batch(
                {"shard": [shard], **_packed(ngrams.take(indices, axis=1))}
            )


def count_shard(blocks: pa.Table, order: int, filter_bytes: int) -> pa.Table:
    """Return one row with a shard's distinct n-grams and their occurrence counts (`seen`).

    The row also holds the shard's contribution to the global model: the `frequencies` of counts 1
    to 4 for each order from 2 up, each `word`'s continuation `count` (its number of distinct
    predecessors), and the shard's part of the `bigram_filter`.
    """
    ngrams = np.hstack(
        [_unpack_ngrams(*block) for block in zip(blocks["size"], blocks["planes"])]
    )
    ngrams, counts = _count_distinct_ngrams(ngrams)
    context_order = np.argsort(ngrams[-2], kind="stable")
    ngrams = ngrams.take(context_order, axis=1)
    counts = counts[context_order]
    levels = _count_ngrams_by_order(ngrams, counts)
    counts_of_counts = [
        np.bincount(np.minimum(level_counts, 5), minlength=5)[1:5]
        for _, level_counts in levels
    ]
    bigrams = levels[0][0]
    (words,), continuation_counts = _count_distinct_ngrams(bigrams[1:])
    bits = np.zeros(8 * filter_bytes, bool)
    bits[_filter_bits(bigrams, filter_bytes)] = True
    row = {
        "shard": blocks["shard"][:1],
        **_packed(ngrams),
        "seen": [counts],
        "frequencies": [np.concatenate(counts_of_counts)],
        "word": [words],
        "count": [continuation_counts],
        "bigram_filter": [np.packbits(bits, bitorder="little").tobytes()],
    }
    return pa.table(row)


def partition_scoring_ngrams(
    batches: Batches,
    vocabulary: np.ndarray,
    unigrams: np.ndarray,
    bigram_filter: np.ndarray,
    order: int,
    max_run: int | None,
    shards: range,
) -> Batches:
    """Yield a compressed block of n-grams to score for each batch and each shard in `shards`.

    N-grams are routed to the shard that holds their counts, keyed by the second-to-last word. No
    counts apply after an unknown word, so those n-grams can go to any shard. Words that the bigram
    filter proves irrelevant are masked: the first word of an unseen context bigram, and the last
    word of an unseen final bigram.

    Unigram log-probabilities are pre-aggregated into `settled`, treating rare words as unknown. A
    rare word's own shard corrects this when it scores the next n-gram, so each text ends with an
    extra n-gram that predicts `START`.
    """
    vocab_index = pd.Index(vocabulary)
    log_unigrams = _to_fixed_point_log(unigrams)
    log_unigrams[START] = 0
    is_target_shard = np.isin(np.arange(len(bigram_filter)), shards)
    for batch in split_text_batches(batches, size=2):
        ngrams, counts = extract_ngrams(batch["text"], vocab_index, order, max_run)
        ends = np.cumsum(counts)[counts > 0]
        end_ngrams = np.vstack([ngrams[1:, ends - 1], np.full(len(ends), START)])
        ngrams = np.insert(ngrams, ends, end_ngrams, axis=1)
        doc_idx = np.repeat(
            np.arange(len(counts), dtype=np.int32), counts + (counts > 0)
        )
        doc_ids = batch["doc_id"].to_numpy()
        shard_ids = np.where(ngrams[-2] != UNKNOWN, ngrams[-2], doc_ids[doc_idx]) % len(
            is_target_shard
        )
        selected_idx = np.flatnonzero(is_target_shard[shard_ids])
        ngrams, doc_idx, shard_ids = (
            ngrams.take(selected_idx, axis=1),
            doc_idx[selected_idx],
            shard_ids[selected_idx],
        )
        unigram_log_probs = log_unigrams[np.maximum(ngrams[-1], UNKNOWN)]
        bigrams = (ngrams[position : position + 2] for position in range(order - 1))
        keep_mask = np.stack(
            [
                _might_contain(bigram, bigram_filter) | (bigram[1] == START)
                for bigram in bigrams
            ]
        )
        ngrams[:-2] *= keep_mask[:-1]
        ngrams[-1] *= keep_mask[-1]
        for shard, indices in _group_by_shard(shard_ids, len(bigram_filter)):
            doc_starts = run_starts(doc_idx[indices])
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "doc_ids": [doc_ids[doc_idx[indices[doc_starts]]]],
                    "counts": [
                        np.diff(doc_starts, append=len(indices)).astype(np.int32)
                    ],
                    "settled": [
                        np.add.reduceat(unigram_log_probs[indices], doc_starts)
                    ],
                    **_packed(ngrams.take(indices, axis=1)),
                }
            )


def score_shard(
    blocks: pa.Table,
    counts: pa.Table,
    unigrams: np.ndarray,
    discounts: dict[int, list[float]],
) -> pa.Table:
    """Join blocks of n-grams with their shard's counts and sum log-probabilities per document."""
    unigram_model = _Unigrams(unigrams, counts)
    levels = []
    for size, planes, raw_counts in zip(
        *counts.select(["size", "planes", "seen"]).drop_null().columns
    ):
        for ngrams, adjusted_counts in _count_ngrams_by_order(
            _unpack_ngrams(size, planes), raw_counts.values.to_numpy()
        ):
            levels.append(
                _NgramLevel(
                    ngrams, adjusted_counts, discounts[len(ngrams)], unigram_model
                )
            )
    scores = {name: [np.zeros(0, np.int64)] for name in SCORE_COLUMNS}
    columns = blocks.select(["doc_ids", "counts", "settled", "size", "planes"]).columns
    for doc_ids, sizes, unigram_log_probs, *packed in zip(*columns):
        sizes = sizes.values.to_numpy().astype(np.int64)
        ngrams = _unpack_ngrams(*packed)
        lift = np.ones(ngrams.shape[1])
        is_known = np.zeros(ngrams.shape[1], np.int64)
        for level in levels:
            is_known = level.interpolate(ngrams, lift)
        log_adjustments = _to_fixed_point_log(lift) * (ngrams[-1] != START)
        rare_idx = np.flatnonzero(ngrams[-2] < 0)
        log_adjustments[rare_idx] += _to_fixed_point_log(
            unigram_model.of(ngrams[-2, rare_idx])
        ) - _to_fixed_point_log(unigrams[UNKNOWN])
        scores["doc_id"].append(doc_ids.values.to_numpy())
        scores["grams"].append(sizes)
        scores["known_grams"].append(sums(is_known, sizes))
        scores["log_probability"].append(
            sums(log_adjustments, sizes) + unigram_log_probs.values.to_numpy()
        )
    return pa.table({name: np.concatenate(chunks) for name, chunks in scores.items()})


def partition_scores_by_document(scores: pa.Table, n_partitions: int) -> pa.Table:
    """Hash-partition a shard's `scores` by `doc_id` into one packed block per partition."""
    return in_parcels(
        scores,
        mix64(scores["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(n_partitions),
    )


class _Unigrams:
    """Unigram probabilities for vocabulary words and a shard's rare words."""

    def __init__(self, vocab_probs: np.ndarray, counts: pa.Table):
        words, rare_probs = (
            pc.list_flatten(counts[name]).to_numpy() for name in ("word", "probability")
        )
        self.common = vocab_probs
        self.words = pd.Index(words)
        self.rare = np.append(rare_probs, vocab_probs[UNKNOWN])

    def of(self, ids: np.ndarray) -> np.ndarray:
        probabilities = self.common[np.maximum(ids, UNKNOWN)]
        rare_idx = np.flatnonzero(ids < 0)
        probabilities[rare_idx] = self.rare[self.words.get_indexer(ids[rare_idx])]
        return probabilities


class _NgramLevel:
    """Discounted probabilities and context backoff weights for a shard's n-grams of one order.

    Probabilities are stored relative to the unigram probability of the last word.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        seen: np.ndarray,
        discounts: list[float],
        unigram_model: _Unigrams,
    ):
        discount = np.array(discounts)[np.minimum(seen, 3) - 1]
        context_idx, contexts = pd.factorize(_hash_ngrams(ngrams[:-1]))
        totals = np.bincount(context_idx, seen)
        self.length = len(ngrams)
        self.contexts = pd.Index(contexts)
        self.grams = pd.Index(_hash_ngrams(ngrams))
        self.backoffs = np.bincount(context_idx, discount) / totals
        self.shares = np.append(
            (seen - discount) / totals[context_idx] / unigram_model.of(ngrams[-1]), 0.0
        )

    def interpolate(self, ngrams: np.ndarray, lift: np.ndarray) -> np.ndarray:
        """Interpolate this order into `lift` in place and return a 0/1 mask of the known n-grams.

        `lift` is the ratio of each word's conditional probability to its unigram probability.
        """
        context_idx = self.contexts.get_indexer(_hash_ngrams(ngrams[-self.length : -1]))
        matched_idx = np.flatnonzero(context_idx >= 0)
        discounted_lift = self.shares[
            self.grams.get_indexer(_hash_ngrams(ngrams[-self.length :, matched_idx]))
        ]
        lift[matched_idx] = (
            discounted_lift
            + self.backoffs[context_idx[matched_idx]] * lift[matched_idx]
        )
        return np.bincount(matched_idx[discounted_lift > 0], minlength=len(lift))


def _count_ngrams_by_order(
    ngrams: np.ndarray, seen: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return n-grams and counts for each order from 2 up. Lower orders use continuation counts."""
    lower_orders = (
        _count_ngrams_by_order(*_count_distinct_ngrams(ngrams[1:]))
        if len(ngrams) > 2
        else []
    )
    return [*lower_orders, (ngrams, seen)]


def _count_distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = _hash_ngrams(ngrams)
    sort_idx = np.argsort(keys)
    starts = run_starts(keys[sort_idx])
    return ngrams.take(sort_idx[starts], axis=1), np.diff(starts, append=len(keys))


def _group_by_shard(ids: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    if not len(ids):
        return
    shard_ids = (ids % shards).astype(np.min_scalar_type(shards))
    sort_idx = np.argsort(shard_ids, kind="stable")
    for start, end in iter_run_bounds(shard_ids[sort_idx]):
        yield int(shard_ids[sort_idx[start]]), sort_idx[start:end]


def _filter_bits(bigrams: np.ndarray, filter_bytes: int) -> np.ndarray:
    return _hash_ngrams(bigrams) % (8 * filter_bytes)


def _might_contain(bigrams: np.ndarray, bigram_filter: np.ndarray) -> np.ndarray:
    shards, filter_bytes = bigram_filter.shape
    bit_idx = _filter_bits(bigrams, filter_bytes)
    return (
        bigram_filter[bigrams[0] % shards, bit_idx >> 3] >> (bit_idx & 7) & 1
    ).astype(bool)


def _packed(ngrams: np.ndarray) -> dict[str, list]:
    """Serialise n-grams as compressed byte planes, followed by the uncompressed rare-word ids.

    Small ids are the most frequent, so each byte plane compresses best separately.
    """
    codec = pa.Codec("zstd", 1)
    short_ids = (np.maximum(ngrams, -1) + 1).astype("<i4", order="C")
    planes = short_ids.view(np.uint8).reshape(len(ngrams), -1, 4).swapaxes(1, 2)
    compressed = [
        codec.compress(plane.tobytes(), asbytes=True)
        for word_planes in planes
        for plane in word_planes
    ]
    return {
        "size": [ngrams.shape[1]],
        "planes": [[*compressed, ngrams[ngrams < 0].tobytes()]],
    }


def _unpack_ngrams(size: pa.Scalar, planes: pa.Scalar) -> np.ndarray:
    codec, (*compressed, rare_id_bytes) = pa.Codec("zstd"), planes.as_py()
    decompressed = [
        np.frombuffer(codec.decompress(plane, size.as_py()), np.uint8)
        for plane in compressed
    ]
    ngrams = (
        np.stack(decompressed, axis=1).view("<i4").T.astype(np.int64, order="C") - 1
    )
    ngrams[ngrams < 0] = np.frombuffer(rare_id_bytes, np.int64)
    return ngrams


def _to_fixed_point_log(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log(probabilities) * LOG_PROB_SCALE).astype(np.int64)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    keys = ngrams[0].astype(np.uint64)
    for ids in ngrams[1:]:
        keys = mix64(keys + np.uint64(1)) + ids.astype(np.uint64)
    return keys.view(np.int64)
