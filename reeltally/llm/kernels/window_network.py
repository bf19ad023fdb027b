"""A small neural network that predicts a word from its left and right context.

The concatenated context embeddings feed one tanh layer. A two-level hierarchical softmax predicts
the frequency class and then the word within it (Goodman, "Classes for Fast Maximum Entropy
Training", 2001), which gives exact normalization at a fraction of the cost of a full softmax.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from reeltally.kernels.arrays import lengths_to_offsets, ranges
from reeltally.llm.kernels.words import (
    Words,
    mix64,
    padded,
    iter_run_bounds,
    split_words,
    sums,
    split_text_batches,
    to_ragged,
)

TRAINING_BATCH = 2048
# Small enough for a batch's working set to fit in the CPU cache.
SCORING_BATCH = 1000
# Fixed-point scale. Weights are averaged as integers so that summation order does not matter.
WEIGHT_UNIT = 2**16

# Logits are clipped to this bound so that sums of exponentials do not overflow float32.
_MAX_LOGIT = 70


class NetworkConfig(NamedTuple):
    """Network architecture and vocabulary.

    Out-of-vocabulary words are hashed to the first `tail_ids` ids. The `vocabulary` ids follow,
    and the last id is reserved for padding.
    """

    vocabulary: np.ndarray
    class_borders: np.ndarray
    radius: int
    embedding_size: int
    hidden_size: int
    tail_ids: int = 1

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return the weight matrix shapes. All but the embeddings end with a bias column."""
        n_ids = self.tail_ids + len(self.vocabulary)
        input_size = 2 * self.radius * self.embedding_size
        return {
            "embeddings": (n_ids + 1, self.embedding_size),
            "hidden": (self.hidden_size, input_size + 1),
            "classes": (len(self.class_borders) - 1, self.hidden_size + 1),
            "words": (n_ids, self.hidden_size + 1),
        }

    def classes_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the frequency class of each id."""
        sizes = np.diff(self.class_borders)
        return np.repeat(np.arange(len(sizes), dtype=np.int16), sizes).take(ids)

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return the weight matrices as views into a flat parameter vector."""
        shapes = self.shapes()
        segments = np.split(
            flat, np.cumsum([rows * columns for rows, columns in shapes.values()])
        )
        return {
            name: segment.reshape(shapes[name])
            for name, segment in zip(shapes, segments)
        }


def initial_weights(layout: NetworkConfig, counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialize the weights so that the network matches the unigram model of the id `counts`."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(
        sum(rows * columns for rows, columns in layout.shapes().values()), np.float32
    )
    weights = layout.views(flat)
    weights["embeddings"][:] = rng.normal(0, 0.5, weights["embeddings"].shape)
    input_weights = weights["hidden"][:, :-1]
    input_weights[:] = rng.normal(
        0, input_weights.shape[1] ** -0.5, input_weights.shape
    )
    weights["words"][:, -1] = np.log(counts / counts.sum())
    class_counts = np.add.reduceat(counts, layout.class_borders[:-1])
    weights["classes"][:, -1] = np.log(class_counts / counts.sum())
    return flat


def log_probabilities(
    layout: NetworkConfig,
    flat: np.ndarray,
    contexts: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None = None,
) -> np.ndarray:
    """Return the log-probability of each target given its context.

    If provided, `gradient` must be zeroed and is filled with the gradient of their sum.
    """
    weights = layout.views(flat)
    classes = layout.classes_of(targets)
    order = np.argsort(classes, kind="stable")
    contexts, targets, classes = contexts[order], targets[order], classes[order]

    inputs, hidden_t = _hidden_layer(weights, contexts)
    hidden = hidden_t.T.copy()

    class_rows = [slice(*bounds) for bounds in pairwise(layout.class_borders.tolist())]
    blocks = [
        (slice(start, end), class_rows[classes[start]])
        for start, end in iter_run_bounds(classes)
    ]
    target_offsets = targets - layout.class_borders[classes]
    levels = {
        "classes": _Softmax(
            hidden, weights["classes"], [(slice(None), slice(None))], classes
        ),
        "words": _Softmax(hidden, weights["words"], blocks, target_offsets),
    }
    if gradient is not None:
        grads = layout.views(gradient)
        hidden_grad = sum(level.backward(grads[name]) for name, level in levels.items())
        pre_tanh_grad = (hidden_grad * (1 - hidden * hidden))[:, :-1]
        grads["hidden"][:] = np.column_stack(
            [pre_tanh_grad.T @ inputs, pre_tanh_grad.sum(axis=0)]
        )
        flat_idx = contexts.reshape(-1, 1) * layout.embedding_size + np.arange(
            layout.embedding_size
        )
        input_grad = pre_tanh_grad @ weights["hidden"][:, :-1]
        np.add.at(grads["embeddings"].ravel(), flat_idx.ravel(), input_grad.ravel())
    scores = np.empty(len(targets), np.float32)
    scores[order] = sum(level.scores for level in levels.values())
    return scores


class _Softmax:
    """Block-wise softmax in one flat buffer. Each block pairs examples with rows of `weights`."""

    def __init__(
        self, hidden: np.ndarray, weights: np.ndarray, blocks: list, targets: np.ndarray
    ):
        self.hidden = hidden
        self.weights = weights
        self.blocks = blocks
        heights = np.array([len(hidden[examples]) for examples, _ in blocks])
        widths = np.array([len(weights[rows]) for _, rows in blocks])
        self.odds = np.empty(heights @ widths, np.float32)
        segments = zip(
            pairwise([0, *np.cumsum(heights * widths).tolist()]), widths.tolist()
        )
        self.matrices = [
            self.odds[start:end].reshape(-1, width) for (start, end), width in segments
        ]
        for (examples, rows), logits in zip(blocks, self.matrices):
            np.dot(hidden[examples], weights[rows].T, out=logits)
        np.clip(self.odds, -_MAX_LOGIT, _MAX_LOGIT, out=self.odds)
        starts = lengths_to_offsets(np.repeat(widths, heights))
        self.picked = starts + targets
        target_logits = self.odds[self.picked]
        self.totals = np.add.reduceat(np.exp(self.odds, out=self.odds), starts)
        self.scores = target_logits - np.log(self.totals)

    def backward(self, weight_grad: np.ndarray) -> np.ndarray:
        """Fill `weight_grad` in place and return the gradient of the hidden activations."""
        self.odds[self.picked] -= self.totals
        scale = -1 / self.totals[:, None]
        scaled = self.hidden * scale
        hidden_grad = np.empty_like(self.hidden)
        for (examples, rows), errors in zip(self.blocks, self.matrices):
            np.dot(errors.T, scaled[examples], out=weight_grad[rows])
            np.dot(errors, self.weights[rows], out=hidden_grad[examples])
        return hidden_grad * scale


def train(
    batches: Iterator[pa.RecordBatch],
    layout: NetworkConfig,
    start: np.ndarray,
    mask_share: float,
    rate: float,
    seed: int,
) -> np.ndarray | None:
    """Train with Adagrad on masked words sampled from all texts.

    Returns the fixed-point weight delta multiplied by the example count, with that count appended,
    or None if there are no examples.
    """
    vocab_index = pd.Index(layout.vocabulary)
    flat = start.copy()
    n_examples = 0
    # Avoid `ones_like`: an unpickled array has its own dtype copy, which disables the fast path
    # of `add.at`.
    grad_sq_sum, gradient, buffer = np.ones((3, len(flat)), np.float32)
    for batch in split_text_batches(batches):
        ids, positions, counts = _encode(
            split_words(batch["text"]), vocab_index, layout
        )
        text_seeds = mix64(
            mix64(batch["doc_id"].to_numpy().view(np.uint64)) + np.uint64(seed)
        )
        random_keys = mix64(
            ranges(text_seeds.view(np.int64), counts).view(np.uint64)
        ) >> np.uint64(32)
        masked = np.flatnonzero(random_keys < int(mask_share * 2**32))
        masked = positions[masked[np.argsort(random_keys[masked])]]
        n_examples += len(masked)
        for contexts, targets in _iter_example_batches(
            ids, masked, layout.radius, TRAINING_BATCH
        ):
            gradient.fill(0)
            log_probabilities(layout, flat, contexts, targets, gradient)
            grad_sq_sum += np.square(gradient, out=buffer)
            gradient /= np.sqrt(grad_sq_sum, out=buffer)
            flat += np.multiply(gradient, rate, out=buffer)
    if not n_examples:
        return None
    return (
        np.append(np.rint((flat - start) * WEIGHT_UNIT).astype(np.int64), 1)
        * n_examples
    )


def score(
    batches: Iterator[pa.RecordBatch],
    layout: NetworkConfig,
    flat: np.ndarray,
    tail_totals: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's word count, log-likelihood and out-of-vocabulary `tail_words`.

    A tail word is scored as one occurrence out of the `tail_totals` entry for its id. The caller
    must still add the log of the word's own count.
    """
    vocab_index = pd.Index(layout.vocabulary)
    log_totals = np.log(tail_totals)
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        ids, positions, counts = _encode(words, vocab_index, layout)
        scores = _score_by_class(layout, flat, ids, positions)
        in_tail = ids[positions] < layout.tail_ids
        scores[in_tail] -= log_totals[ids[positions[in_tail]]]
        tail_words = words.hashes.view(np.int64)[in_tail]
        log_likelihoods = np.bincount(
            np.repeat(np.arange(len(counts)), counts), scores, len(counts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": counts,
                "log_likelihood": log_likelihoods.astype(float),
                "tail_words": to_ragged(tail_words, sums(in_tail, counts)),
            }
        )


def _score_by_class(
    layout: NetworkConfig, flat: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute `log_probabilities` in per-class batches, with one matmul for both softmax levels."""
    weights = layout.views(flat)
    classes = layout.classes_of(ids[positions])
    order = np.argsort(classes, kind="stable")
    scores = np.empty(len(positions))
    n_classes = len(weights["classes"])
    for start, end in iter_run_bounds(classes[order]):
        indices = order[start:end]
        class_id = classes[order[start]]
        batch_scores = []
        low, high = layout.class_borders[class_id : class_id + 2]
        output_weights = np.concatenate(
            [weights["classes"], weights["words"][low:high]]
        )
        may_overflow = np.abs(output_weights).sum(axis=1).max() > _MAX_LOGIT
        for contexts, targets in _iter_example_batches(
            ids, positions[indices], layout.radius, SCORING_BATCH
        ):
            logits = output_weights @ _hidden_layer(weights, contexts)[1]
            if may_overflow:
                np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
            target_logits = (
                logits[class_id]
                + logits[targets + (n_classes - low), np.arange(len(targets))]
            )
            exps = np.exp(logits, out=logits)
            batch_scores.append(
                target_logits
                - np.log(exps[:n_classes].sum(0))
                - np.log(exps[n_classes:].sum(0))
            )
        scores[indices] = np.concatenate(batch_scores)
    return scores


def _hidden_layer(
    weights: dict[str, np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return an input row and an activation column per context. Columns end in 1 for the bias."""
    inputs = (
        weights["embeddings"].take(contexts.ravel(), axis=0).reshape(len(contexts), -1)
    )
    hidden = np.empty((len(weights["hidden"]) + 1, len(contexts)), np.float32)
    activations = np.matmul(weights["hidden"][:, :-1], inputs.T, out=hidden[:-1])
    activations += weights["hidden"][:, -1:]
    np.tanh(activations, out=activations)
    hidden[-1] = 1
    return inputs, hidden


def _encode(
    words: Words, vocabulary: pd.Index, layout: NetworkConfig
) -> tuple[np.ndarray, ...]:
    hashes = words.hashes.view(np.int64)
    ids = vocabulary.get_indexer(hashes).astype(np.int32) + layout.tail_ids
    tail_idx = np.flatnonzero(ids < layout.tail_ids)
    ids[tail_idx] = hashes[tail_idx] % layout.tail_ids
    padded_ids, starts = padded(
        ids, words.counts, layout.radius, layout.tail_ids + len(vocabulary)
    )
    return padded_ids, ranges(starts, words.counts), words.counts


def _iter_example_batches(
    ids: np.ndarray, positions: np.ndarray, radius: int, size: int
) -> Iterator[tuple]:
    context_offsets = np.delete(np.arange(-radius, radius + 1), radius)
    if len(positions):
        for batch_positions in np.array_split(positions, -(-len(positions) // size)):
            yield ids.take(context_offsets[:, None] + batch_positions).T, ids.take(
                batch_positions
            )
