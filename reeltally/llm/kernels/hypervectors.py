"""Character n-grams as bipolar hypervectors. Vectors are bit-packed and bound with XOR."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.kernels.words import mix64, sums, split_text_batches

SPACE = ord(" ")
CODE_BITS = 21
TEXTS_PER_BLOCK = 256
GRAMS_PER_STEP = 1024
# Fixed-point scale: profiles are summed as integers so the result is independent of order.
PROFILE_UNIT = 2**20


class Encoder(NamedTuple):
    """Encodes texts as profile vectors of size `dimensions` from n-grams of `width` characters."""

    dimensions: int
    width: int
    seed: int

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's pseudorandom vector, packed into 64-bit words."""
        keys = mix64(code_points.astype(np.uint64) + np.uint64(self.seed << CODE_BITS))
        return mix64(keys[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64))

    def gram_vectors(self, ngrams: np.ndarray) -> np.ndarray:
        """Bind each n-gram's letter vectors, rotated by position, into a vector of 1 and -1."""
        bound = np.zeros((len(ngrams), self.dimensions // 64), dtype=np.uint64)
        for position in range(self.width):
            letter_idx, code_points = pd.factorize(
                (ngrams >> (CODE_BITS * position)) % 2**CODE_BITS
            )
            bound ^= np.roll(self.letter_vectors(code_points), position, axis=1)[
                letter_idx
            ]
        bits = np.unpackbits(bound.view(np.uint8), axis=1).view(np.int8)
        return (1 - 2 * bits).astype(np.float32)

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalised sum of n-gram vectors, or zeros if it has no letters.

        N-grams are weighted by the square root of their count so that repeated words don't dominate.
        """
        ngrams, counts = self._grams(texts)
        ngram_idx, unique_ngrams = pd.factorize(ngrams)
        flat_idx = ngram_idx * len(texts) + np.repeat(np.arange(len(texts)), counts)
        index_dtype = np.promote_types(
            np.min_scalar_type(len(unique_ngrams) * len(texts)), np.uint32
        )
        flat_idx, frequencies = np.unique(
            flat_idx.astype(index_dtype), return_counts=True
        )
        bundles = np.zeros((len(texts), self.dimensions), dtype=np.float32)
        for start in range(0, len(unique_ngrams), GRAMS_PER_STEP):
            chunk = unique_ngrams[start : start + GRAMS_PER_STEP]
            low, high = np.searchsorted(
                flat_idx, np.array([start, start + len(chunk)]) * len(texts)
            )
            weights = np.zeros((len(chunk), len(texts)), dtype=np.float32)
            # Integer weights keep the sums exact, regardless of which texts share a block.
            weights.ravel()[flat_idx[low:high] - start * len(texts)] = np.rint(
                4 * np.sqrt(frequencies[low:high])
            )
            bundles += weights.T @ self.gram_vectors(chunk)
        return normalize_rows(bundles)

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams that contain a letter, and their count per text.

        Texts are lower-cased, and non-letters are replaced with spaces.
        """
        lowercased = pc.utf8_lower(texts)
        padding = " " * (self.width - 1)
        joined = padding.join(["", *lowercased.to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32).astype(
            np.int64
        )
        char_counts = np.bincount(code_points)
        letters = [
            code for code in np.flatnonzero(char_counts).tolist() if chr(code).isalpha()
        ]
        translation_table = np.full(len(char_counts), SPACE)
        translation_table[letters] = letters
        code_points = translation_table[code_points]

        ngram_count = len(code_points) - len(padding)
        blank_ngram = 0
        ngrams = np.zeros(ngram_count, dtype=np.int64)
        for position in range(self.width):
            ngrams |= code_points[position : position + ngram_count] << (
                CODE_BITS * position
            )
            blank_ngram |= SPACE << (CODE_BITS * position)
        has_letter = ngrams != blank_ngram
        return ngrams[has_letter], sums(
            has_letter, pc.utf8_length(lowercased).to_numpy() + len(padding)
        )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    matrix = matrix.astype(float)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_language_profiles(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, languages: list[str]
) -> np.ndarray | None:
    """Return profile sums per language, flattened in `languages` order, or None if all are zero."""
    prototypes = np.zeros((len(languages), encoder.dimensions), dtype=np.int64)
    for block in _blocks(batches):
        profiles = np.rint(encoder.profiles(block["text"]) * PROFILE_UNIT).astype(
            np.int64
        )
        labels = pc.index_in(
            block["lang"], pa.array(languages, block["lang"].type)
        ).to_numpy()
        for label in np.unique(labels):
            prototypes[label] += profiles[labels == label].sum(axis=0)
    return prototypes.ravel() if prototypes.any() else None


def find_nearest_prototypes(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, prototypes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's nearest prototype and cosine similarity; null and 0 if it has no letters."""
    for block in _blocks(batches):
        profiles = encoder.profiles(block["text"])
        similarities = np.round(profiles @ prototypes.T, 9)
        nearest = pa.array(
            similarities.argmax(axis=1).astype(np.int32), mask=~profiles.any(axis=1)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "nearest": nearest,
                "cosine": similarities.max(axis=1),
            }
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for start in range(0, batch.num_rows, TEXTS_PER_BLOCK):
            yield batch[start : start + TEXTS_PER_BLOCK]
