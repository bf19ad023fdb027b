"""Perplexity-based quality classifier using an interpolated modified Kneser-Ney model.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
The count table is sharded by the last word of the context, so one shard holds all back-off orders
of an n-gram; see Brants et al., "Large Language Models in Machine Translation" (2007).
Corpus n-grams are pre-filtered with a fixed-size Bloom filter and shuffled to their shards in
compressed blocks. The join is salted (the `lane` column), and the number of salts scales with the
corpus to keep the work per task bounded. A large corpus is joined in several passes to limit the
shuffle data on disk at any one time. Each shard emits a few packed batches of partial sums, at most
one sum per n-gram, which are merged incrementally and only unpacked into one row per document after
the final aggregation.

Tokenization lowercases A-Z and splits on ASCII whitespace. Irregular documents are handled as in
`corpus`.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reeltally.kernels import parcels
from reeltally.llm.corpus import documents, limit_arrow_batch_size, join_by_id, lookup
from reeltally.llm.kernels import ngrams
from reeltally.llm.vocabulary import get_most_frequent_words, word_counts
from reeltally.operators.joins import join_null_safe, union_all
from reeltally.session import (
    estimate_num_partitions,
    session_settings,
    get_shuffle_partitions,
)
from reeltally.storage.scratch import materialize

# Number of words with compact ids, and the Bloom filter size. Neither affects perplexities.
SHORT_IDS = 250_000
FILTER_BYTES = 8 * 2**20
MIN_SHARDS = 16
TRAINING_BYTES_PER_SHARD = 5 * 2**20
TEXT_BYTES_PER_TASK = 64 * 2**20
DOCUMENTS_PER_TASK = 250_000
TASKS_PER_PARTITION = 8
MAX_PASSES = 4
# Discounts for counts of 1, 2 and 3+, used when there is too little training text to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Bin width of the log-perplexity histogram used to approximate quantiles.
BIN_WIDTH = 0.01
# A text is considered memorized if more than this fraction of its n-grams were seen in training.
MEMORIZED_SHARE = 0.75

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_PER_DOCUMENT = {
    "keys": ["doc_id"],
    "aggregates": dict.fromkeys(ngrams.SCORE_COLUMNS[1:], "sum"),
}
_SCORE_SCHEMA = ", ".join(f"{name} long" for name in ngrams.SCORE_COLUMNS)
_BLOCK_SCHEMA = """shard long, doc_ids array<long>, counts array<int>, settled array<long>,
    size long, planes array<binary>"""
_SHARD_SCHEMA = """shard long, size long, planes array<binary>, seen array<long>,
    frequencies array<long>, word array<long>, count array<long>, bigram_filter binary"""


@dataclass(frozen=True)
class KneserNey:
    """Kneser-Ney language model. `vocabulary` and `unigrams` cover the most frequent words.

    For each `shard`, `counts` has one row with its packed n-grams and their counts (`seen`), and
    one row with the unigram `probability` of each rare `word` the shard needs.
    """

    vocabulary: np.ndarray
    unigrams: np.ndarray
    discounts: dict[int, list[float]]
    bigram_filter: np.ndarray
    counts: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> "KneserNey":
        """Fit the model by counting all words and n-grams in `docs`."""
        if order < 2:
            raise ValueError("the order must be at least 2")
        docs = documents(docs)
        vocabulary, _ = get_most_frequent_words(word_counts(docs), SHORT_IDS)
        n_shards = max(
            MIN_SHARDS, math.ceil(_count_text_bytes(docs) / TRAINING_BYTES_PER_SHARD)
        )
        filter_bytes = math.ceil(FILTER_BYTES / n_shards)
        blocks = docs.mapInArrow(
            partial(
                ngrams.partition_training_ngrams,
                vocabulary=vocabulary,
                order=order,
                shards=n_shards,
            ),
            "shard long, size long, planes array<binary>",
        )
        shard_counts = _group_by_task(blocks, col("shard"), n_shards).applyInArrow(
            lambda blocks: ngrams.count_shard(blocks, order, filter_bytes),
            _SHARD_SCHEMA,
        )
        shard_counts = _materialize_and_release_shuffles(shard_counts, "gram-counts")

        bigram_filter = np.zeros((n_shards, filter_bytes), np.uint8)
        frequencies = np.zeros((order - 1, 4), np.int64)
        for shard, bits, shard_freqs in shard_counts.select(
            "shard", "bigram_filter", "frequencies"
        ).collect():
            bigram_filter[shard] = np.frombuffer(bits, np.uint8)
            frequencies += np.reshape(shard_freqs, frequencies.shape)
        discounts = dict(enumerate(map(_estimate_discounts, frequencies.tolist()), 2))

        shard_words = shard_counts.select("shard", inline(arrays_zip("word", "count")))
        words = _materialize_and_release_shuffles(
            shard_words.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        words, unseen_prob, discounts[1] = _fit_unigram_model(words)
        is_rare = col("word") < 0
        unigrams = np.full(len(vocabulary) + ngrams.FIRST_WORD, unseen_prob)
        frequent_words = words.filter(~is_rare).toArrow()
        unigrams[frequent_words["word"].to_numpy()] = frequent_words[
            "probability"
        ].to_numpy()

        rare_words = words.filter(is_rare)
        primary_shard = pmod("word", lit(n_shards))
        replicas = (
            shard_words.filter(is_rare & (col("shard") != primary_shard))
            .drop("count")
            .join(rare_words, "word")
        )
        rare_words = _materialize_and_release_shuffles(
            rare_words.withColumn("shard", primary_shard)
            .unionByName(replicas)
            .groupBy("shard")
            .agg(collect_list(struct("word", "probability")).alias("rare"))
            .select("shard", "rare.word", "rare.probability"),
            "rare-words",
        )
        counts = shard_counts.select("shard", "size", "planes", "seen")
        counts = counts.unionByName(rare_words, allowMissingColumns=True)
        return cls(vocabulary, unigrams, discounts, bigram_filter, counts)

    def perplexities(self, docs: DataFrame, max_run: int | None = None) -> DataFrame:
        """Return `n_words`, `perplexity` and `known_share` for each document that has words.

        `known_share` is the fraction of the document's n-grams seen in training. If `max_run` is
        set, consecutive occurrences of a word beyond that count are scored as unknown words.
        """
        docs = documents(docs)
        n_shards = len(self.bigram_filter)
        n_tasks = math.ceil(_count_text_bytes(docs) / TEXT_BYTES_PER_TASK)
        n_passes = min(n_tasks, MAX_PASSES)
        n_salts = math.ceil(n_tasks / n_shards)
        n_reducers = estimate_num_partitions(
            docs.sparkSession, docs.count(), DOCUMENTS_PER_TASK
        )
        partial_sums = []
        for pass_idx in range(n_passes):
            sums = self._sums(
                docs, range(pass_idx, n_shards, n_passes), n_salts, n_reducers, max_run
            )
            sums = sums.repartitionById(n_reducers, "task")
            sums = sums.mapInArrow(
                partial(parcels.merge_packed, **_PER_DOCUMENT), parcels.SCHEMA
            )
            partial_sums.append(_materialize_and_release_shuffles(sums, "sums"))
        # Exclude the end-of-text n-gram, which does not predict a word.
        n_words = col("grams") - 1
        return (
            union_all(partial_sums)
            .repartitionById(n_reducers, "task")
            .mapInArrow(partial(parcels.merge, **_PER_DOCUMENT), _SCORE_SCHEMA)
            .select(
                "doc_id",
                n_words.alias("n_words"),
                exp(-col("log_probability") / ngrams.LOG_PROB_SCALE / n_words).alias(
                    "perplexity"
                ),
                (col("known_grams") / n_words).alias("known_share"),
            )
        )

    def _sums(
        self,
        docs: DataFrame,
        shards: range,
        n_salts: int,
        n_reducers: int,
        max_run: int | None,
    ) -> DataFrame:
        """Compute per-document partial sums over `shards`, packed for `n_reducers` tasks."""
        unigrams = self.unigrams
        discounts = self.discounts
        partition_ngrams = partial(
            ngrams.partition_scoring_ngrams,
            vocabulary=self.vocabulary,
            unigrams=unigrams,
            bigram_filter=self.bigram_filter,
            order=max(discounts),
            max_run=max_run,
            shards=shards,
        )

        salt = pmod(F.hash(col("doc_ids")[0]), lit(n_salts))
        blocks = docs.mapInArrow(partition_ngrams, _BLOCK_SCHEMA).withColumn(
            "lane", salt
        )
        counts = self.counts.filter(col("shard") % shards.step == shards.start)
        counts = counts.withColumn("lane", explode(sequence(lit(0), lit(n_salts - 1))))
        task_id = col("lane") * len(shards) + floor(col("shard") / shards.step)

        def score_group(blocks, counts):
            scores = ngrams.score_shard(blocks, counts, unigrams, discounts)
            return ngrams.partition_scores_by_document(scores, n_reducers)

        return (
            _group_by_task(blocks, task_id, len(shards) * n_salts)
            .cogroup(_group_by_task(counts, task_id, len(shards) * n_salts))
            .applyInArrow(score_group, parcels.SCHEMA)
        )


@limit_arrow_batch_size
def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.7,
    margin: float = 0.3,
    word_noise: float = 10.0,
    max_run: int | None = 2,
) -> DataFrame:
    """Return `n_words`, `perplexity`, `max_perplexity` and a `kept` flag for each document.

    The model is fitted on the deduplicated texts with `trusted` ids and covers all their words.
    The threshold is the perplexity `quantile` for the document's `lang`, with null treated as a
    separate language. It is raised in log space by `margin` and by `word_noise / sqrt(n_words)`,
    since short texts have higher variance, so almost nothing is dropped from a clean corpus.
    The length adjustment stops `margin` below the log-perplexity of unknown words, so it never
    admits a text made up only of unknown words.

    The quantile counts duplicates once and excludes memorized texts. Otherwise, one heavily
    duplicated training text would set a threshold that no other text meets. A language with only
    memorized texts has no threshold.

    N-gram models assign high probability to "the the the ...", so consecutive occurrences of a word
    beyond `max_run` are scored as unknown words. Pass None for the standard perplexity.

    Texts without words have a null perplexity and are not kept. If there is no trusted text, all
    other texts are kept.
    """
    docs = documents(docs, "lang")
    model = KneserNey.fit(_get_training_texts(docs, trusted), order)
    scores = model.perplexities(docs, max_run)
    scores = materialize(
        docs.drop("text").join(scores, "doc_id", "left"), "perplexities"
    )
    quantiles = lookup(_log_perplexity_quantiles(scores, quantile), "quantiles")
    base_log_threshold = col("log_quantile") + margin
    max_adjustment = greatest(
        -math.log(model.unigrams[ngrams.UNKNOWN]) - margin - base_log_threshold,
        lit(0.0),
    )
    threshold = exp(
        base_log_threshold + least(word_noise / sqrt("n_words"), max_adjustment)
    )
    threshold = when(isnotnull("perplexity"), threshold)
    return join_null_safe(scores, quantiles, ["lang"], "left").select(
        "doc_id",
        zeroifnull("n_words").alias("n_words"),
        "perplexity",
        threshold.alias("max_perplexity"),
        coalesce(col("perplexity") <= threshold, isnotnull("perplexity")).alias("kept"),
    )


def _get_training_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    deduplicated = (
        join_by_id(docs, trusted.select("doc_id").distinct(), "left_semi")
        .groupBy(xxhash64("text"), octet_length("text"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return join_by_id(docs, deduplicated.select("doc_id"), "left_semi", reused=True)


def _materialize_and_release_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` and have Spark delete its upstream shuffle files immediately."""
    with session_settings(df.sparkSession, _FREE_SHUFFLES):
        return materialize(df, label)


def _count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 1


def _group_by_task(df: DataFrame, task_id: Column, n_tasks: int) -> GroupedData:
    n_partitions = min(
        n_tasks, TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    df = df.withColumn("task", task_id.cast("int"))
    return df.repartitionById(n_partitions, "task").groupBy("task")


def _log_perplexity_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("bin")) / F.sum("count").over(
        lang_window
    )
    return (
        scores.filter(col("known_share") <= MEMORIZED_SHARE)
        .select("lang", "perplexity")
        .distinct()
        .groupBy("lang", ceil(log("perplexity") / BIN_WIDTH).alias("bin"))
        .count()
        .withColumn("share", cdf)
        .filter(col("share") >= quantile)
        .groupBy("lang")
        .agg((F.min("bin") * BIN_WIDTH).alias("log_quantile"))
    )


def _estimate_discounts(grams_seen: list[int]) -> list[float]:
    """Estimate the three discounts from the number of n-grams seen exactly 1, 2, 3 and 4 times."""
    if not all(grams_seen):
        return FALLBACK_DISCOUNTS
    scale = grams_seen[0] / (grams_seen[0] + 2 * grams_seen[1])
    estimates = [
        k - (k + 1) * scale * grams_seen[k] / grams_seen[k - 1] for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _fit_unigram_model(words: DataFrame) -> tuple[DataFrame, float, list[float]]:
    """Return each `word`'s unigram `probability`, the unseen-word probability and the discounts.

    The model is interpolated with a uniform distribution over the seen words plus one unseen word.
    """
    count = col("count")
    frequency_aggs = [count_if(count == k) for k in (1, 2, 3, 4)]
    vocab_size, total, *frequencies = words.agg(
        F.count("*"), F.sum(count), *frequency_aggs
    ).first()
    discounts, (n1, n2) = _estimate_discounts(frequencies), frequencies[:2]
    backoff_mass = (
        np.dot(discounts, [n1, n2, vocab_size - n1 - n2]) / total if total else 1.0
    )
    unseen_prob = float(backoff_mass / (vocab_size + 1))
    discounted_prob = (count - lit(discounts)[least(count, lit(3)).cast("int") - 1]) / (
        total or 1
    )
    return (
        words.select("word", (discounted_prob + unseen_prob).alias("probability")),
        unseen_prob,
        discounts,
    )
