import math
import random
import re
from collections import Counter

import pytest

from reeltally.llm import queries
from reeltally.llm.quality_rules import evaluate_quality
from tests.llm import made_up
from tests.llm.made_up import (
    by_id,
    make_document_rows,
    make_edge_case_documents,
    split,
    get_texts_by_id,
)


def reference_metrics(text: str) -> tuple:
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(6)
    fragments = ["a ", "b ", "A\t", "😀 ", "\n", "\r\n", "#<", " ", "é\u00a0", "c\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    distinct_words = [f"w{n}" for n in range(60)]
    texts += [" ".join(distinct_words[:length]) for length in (1, 2, 3, 49, 50)]
    texts += [
        " ".join(["x"] * repeats + distinct_words[repeats:])
        for repeats in (3, 4, 30, 31)
    ]
    rows = make_document_rows(texts) + make_edge_case_documents()
    actual = by_id(
        queries.quality_verdicts(spark, made_up.write_corpus(tmp_path, documents=rows))
    )
    expected = {
        doc_id: reference_metrics(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    assert actual == {
        doc_id: (doc_id, *metrics, not metrics[-1], 0.0)
        for doc_id, metrics in expected.items()
    }


def test_log_ratio_matches_multinomial_reference(docs_of):
    texts = ["a b a, c", "b c c", "d!! d!! a"]
    num_buckets = 50_000
    doc_tokens = [re.findall(r"\w+|[,!]+", text) for text in texts]
    doc_ngrams = [[*tokens, *zip(tokens, [*tokens[1:], ""])] for tokens in doc_tokens]
    raw_counts = Counter(sum(doc_ngrams, []))
    target_counts = Counter(doc_ngrams[0] + doc_ngrams[1])

    def log_ratio(ngram) -> float:
        raw_prob = raw_counts[ngram] / raw_counts.total()
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs = docs_of(make_document_rows(texts))
    actual = by_id(
        evaluate_quality(docs, docs.filter("doc_id < 2"), buckets=num_buckets)
    )
    expected = [sum(map(log_ratio, ngrams)) / len(ngrams) for ngrams in doc_ngrams]
    assert [actual[doc_id].log_ratio for doc_id in range(3)] == pytest.approx(
        expected, abs=1e-6
    )


def test_rejects_unlabelled_corrupted_text_that_passes_base_rules(spark, tmp_path):
    # Every eighth text is deliberately corrupted for the test.
    texts = [
        (" " if n % 8 else "~~ ").join(made_up.generate_words(n, 120))
        for n in range(400)
    ]
    labels = [(n, int(n % 8 > 0), 0) for n in range(150)] + [
        (None, 1, 0),
        (200, None, None),
    ]
    corpus_dir = made_up.write_corpus(
        tmp_path, documents=make_document_rows(texts), labels=labels
    )
    actual = by_id(queries.quality_verdicts(spark, corpus_dir))
    assert not any(row.base_failed for row in actual.values())
    assert [actual[n].kept for n in range(400)] == [n % 8 > 0 for n in range(400)]
