"""Quality filtering with rules and a hashed n-gram likelihood ratio. Uses only DataFrame functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from
all trusted documents and another from the whole corpus; see Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). The corpus is scanned twice, and document text
is never shuffled. Edge-case documents are handled as described in `corpus`.
"""

import json
import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from reeltally.llm.corpus import WORD, documents, join_by_id, words

# The n-gram model treats consecutive punctuation characters as one separate token.
TOKEN_PATTERN = r"\p{Punct}+|[^\s\p{Punct}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3


def evaluate_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.2,
    buckets: int = 10_000,
) -> DataFrame:
    """Return each document's metrics from `with_text_metrics`, quality score and filter decision.

    `base_failed` flags documents with too few words (including empty ones) or too many repeated
    words. `log_ratio` is the mean log ratio of trusted to corpus probability over the document's
    n-grams. It is 0 if the document has no n-grams, or if no document is in `trusted_ids`. A
    document is `kept` if it passes the rules and scores at least `min_log_ratio`.
    """
    docs = documents(docs)
    weights = _compute_bucket_weights(docs, trusted_ids, buckets)
    weight_lookup = from_json(lit(json.dumps(weights)), "array<double>")
    metrics_df = with_text_metrics(docs)
    token_weight = when(
        isnotnull("token"),
        sum(weight_lookup[bucket] for bucket in _ngram_buckets(buckets)) / 2,
    )
    n_words = col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return (
        _explode_tokens(metrics_df)
        .groupBy(*metrics_df.drop("text").columns)
        .agg(zeroifnull(avg(token_weight)).alias("log_ratio"))
        .withColumn("base_failed", fails_rules)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the non-null `text` with five metrics, computed without a shuffle.

    The metrics are `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by a word
    trigram that occurs more than once in the text).
    """
    n_windows = greatest(size("words") - REPEAT_NGRAM_SIZE + 1, lit(0))
    shifted_words = [
        F.slice("words", i + 1, n_windows).alias(f"w{i}")
        for i in range(REPEAT_NGRAM_SIZE)
    ]
    starts = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("start")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(_repeated_starts(col("windows"))),
    }
    return (
        docs.select(
            "doc_id", "text", words("text").alias("words"), lines.alias("lines")
        )
        .withColumn("windows", sort_array(arrays_zip(*shifted_words, starts)))
        .select(
            "doc_id",
            "text",
            *[expr.cast("long").alias(name) for name, expr in metrics.items()],
        )
    )


def _repeated_starts(ngrams: Column) -> Column:
    """Return the ordered start positions of duplicates in sorted `ngrams`; some may appear twice."""

    def index_if_duplicate(ngram: Column, index: Column) -> Column:
        word_matches = [
            ngram[f"w{i}"] == get(ngrams, index - 1)[f"w{i}"]
            for i in range(REPEAT_NGRAM_SIZE)
        ]
        return when(reduce(and_, reversed(word_matches)), index)

    duplicate_indices = array_compact(transform(ngrams, index_if_duplicate))
    start_pairs = transform(
        duplicate_indices, lambda i: array(ngrams[i - 1]["start"], ngrams[i]["start"])
    )
    return sort_array(flatten(start_pairs))


def _count_covered_words(starts: Column) -> Column:
    def make_state(covered: Column, last_start: Column) -> Column:
        return struct(covered.alias("covered"), last_start.alias("last"))

    def update_state(acc: Column, start: Column) -> Column:
        new_words = least(start - acc["last"], lit(REPEAT_NGRAM_SIZE))
        return make_state(acc["covered"] + new_words, start)

    return aggregate(starts, make_state(lit(0), lit(-REPEAT_NGRAM_SIZE)), update_state)[
        "covered"
    ]


def _explode_tokens(docs: DataFrame) -> DataFrame:
    """Return one row per `token`, or a single null-token row for a document with no tokens."""
    tokenized = docs.withColumn("tokens", words("text", TOKEN_PATTERN)).drop("text")
    return tokenized.select("*", posexplode_outer("tokens").alias("position", "token"))


def _ngram_buckets(buckets: int) -> list[Column]:
    """Hash a token's unigram and bigram to buckets, padding the last bigram with an empty token."""
    next_token = get("tokens", col("position") + 1)
    ngrams = (["token"], ["token", coalesce(next_token, lit(""))])
    return [pmod(F.hash(*ngram), lit(buckets)) for ngram in ngrams]


def _compute_bucket_weights(
    docs: DataFrame, trusted_ids: DataFrame, buckets: int
) -> list[float]:
    """Compute each bucket's log ratio, smoothing the trusted distribution toward the corpus."""
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    counts = (
        _explode_tokens(join_by_id(docs, trusted_flags, "left"))
        .filter(isnotnull("token"))
        .select("trusted", explode(array(*_ngram_buckets(buckets))).alias("bucket"))
        .groupBy("bucket")
        .agg(count("*").alias("raw"), count("trusted").alias("target"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    weights = [0.0] * buckets
    for bucket, raw_count, target_count in counts:
        raw_prob = raw_count / raw_total
        target_prob = (target_count + buckets * raw_prob) / (target_total + buckets)
        weights[bucket] = round(math.log(target_prob / raw_prob), 6)
    return weights
