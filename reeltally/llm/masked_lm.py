"""Score documents by masked pseudo-likelihood using a bidirectional context-window network.

See Salazar et al., "Masked Language Model Scoring" (2020). All documents are used both to build
the vocabulary and to train: in each pass, every task updates the current weights on its own
partition, and the updates are averaged. Document text is never shuffled. The weights vary slightly
with the partitioning of the corpus, but are unaffected by task retries.

Every word in the corpus has its own probability. The most frequent words get dedicated ids in the
network. The remaining (tail) words are hashed to additional ids, and words with the same id split
its probability in proportion to their counts. The counts stay in a table joined on the word hash.

Only A to Z are lowercased, and words are split on ASCII whitespace. Edge-case documents are
handled as described in `corpus`.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    pmod,
    rint,
    try_divide,
    zeroifnull,
)

from reeltally.llm.corpus import documents
from reeltally.llm.kernels import window_network as network
from reeltally.llm.kernels.ngrams import LOG_PROB_SCALE
from reeltally.llm.vector_sums import sum_over_tasks
from reeltally.llm.vocabulary import get_most_frequent_words, word_counts
from reeltally.operators.joins import MAX_HASHED_KEYS
from reeltally.session import estimate_num_partitions
from reeltally.storage.scratch import materialize

WORD_CLASSES = 64
# Pseudo-count that each tail id reserves for unseen words, lower than that of a word seen once.
UNSEEN_COUNT = 0.5
SCORE_SCHEMA = (
    "doc_id long, n_words long, log_likelihood double, tail_words array<long>"
)


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model, with per-word `counts` and per-tail-id `tail_totals`."""

    layout: network.NetworkConfig
    weights: np.ndarray
    counts: DataFrame
    tail_totals: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_size: int = 8192,
        radius: int = 2,
        embedding_size: int = 16,
        hidden_size: int = 32,
        passes: int = 2,
        mask_share: float = 0.15,
        rate: float = 0.1,
        seed: int = 0,
        tail_ids: int = 4096,
    ) -> "MaskedModel":
        """Train a model to predict a word from the `radius` words on either side.

        Each of the `passes` masks a new `mask_share` fraction of the words across every document.
        Words outside the `vocabulary_size` most frequent are hashed to at most `tail_ids` ids.
        """
        docs = documents(docs)
        counts_df = materialize(word_counts(docs), "word-counts")
        vocabulary, counts = get_most_frequent_words(counts_df, vocabulary_size)
        tail_ids = max(min(tail_ids, counts_df.count() - len(vocabulary)), 1)
        tail_totals = _count_tail_words(counts_df, vocabulary, counts, tail_ids)
        counts = np.append(tail_totals, counts)

        config = network.NetworkConfig(
            vocabulary,
            _compute_class_boundaries(counts),
            radius,
            embedding_size,
            hidden_size,
            tail_ids,
        )
        weights = network.initial_weights(config, counts, seed)
        for pass_index in range(passes):
            train = partial(
                network.train,
                layout=config,
                start=weights,
                mask_share=mask_share,
                rate=rate,
                seed=seed * passes + pass_index,
            )
            update_sums = sum_over_tasks(docs, train, len(weights) + 1)
            mean_update = (
                update_sums[:-1] / max(update_sums[-1], 1) / network.WEIGHT_UNIT
            )
            weights = weights + mean_update.astype(np.float32)
        return cls(config, weights, counts_df, tail_totals)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_words`, total `log_likelihood` and `pseudo_perplexity` for each document.

        Each word is masked and predicted in turn. A document with no words gets 0, 0 and null.
        """
        score_batches = partial(
            network.score,
            layout=self.layout,
            flat=self.weights,
            tail_totals=self.tail_totals,
        )
        scores = materialize(
            documents(docs).mapInArrow(score_batches, SCORE_SCHEMA), "network-scores"
        )
        total_log_likelihood = col("log_likelihood") + zeroifnull("log_counts")
        mean_log_likelihood = try_divide("log_likelihood", "n_words")
        return (
            scores.join(self._log_counts(scores), "doc_id", "left")
            .select("doc_id", "n_words", total_log_likelihood.alias("log_likelihood"))
            .withColumn("pseudo_perplexity", exp(-mean_log_likelihood))
        )

    def _log_counts(self, scores: DataFrame) -> DataFrame:
        """Sum the log counts of the `tail_words` for each document that has any."""
        num_partitions = estimate_num_partitions(
            scores.sparkSession, self.counts.count(), MAX_HASHED_KEYS
        )
        counts = self.counts.repartition(num_partitions, "word").hint("shuffle_hash")
        scaled_log_count = rint(
            log(coalesce("count", lit(UNSEEN_COUNT))) * LOG_PROB_SCALE
        ).cast("long")
        return (
            scores.select("doc_id", explode("tail_words").alias("word"))
            .join(counts, "word", "left")
            .groupBy("doc_id")
            .agg((F.sum(scaled_log_count) / LOG_PROB_SCALE).alias("log_counts"))
        )


def _count_tail_words(
    counts_df: DataFrame,
    vocabulary: np.ndarray,
    vocabulary_counts: np.ndarray,
    tail_ids: int,
) -> np.ndarray:
    """Count out-of-vocabulary word occurrences per tail id, adding `UNSEEN_COUNT` to each."""
    totals_by_id = (
        counts_df.groupBy(pmod("word", lit(tail_ids))).agg(F.sum("count")).toArrow()
    )
    ids, totals = (column.to_numpy() for column in totals_by_id.columns)
    vocabulary_totals = np.bincount(vocabulary % tail_ids, vocabulary_counts, tail_ids)
    return np.bincount(ids, totals, tail_ids) - vocabulary_totals + UNSEEN_COUNT


def _compute_class_boundaries(counts: np.ndarray) -> np.ndarray:
    """Split words into classes of equal sqrt-frequency mass, so frequent words get small classes."""
    cumulative_mass = np.cumsum(np.sqrt(counts))
    splits = (
        np.searchsorted(
            cumulative_mass,
            cumulative_mass[-1] * np.arange(1, WORD_CLASSES) / WORD_CLASSES,
        )
        + 1
    )
    return np.unique([0, *splits, len(counts)])
