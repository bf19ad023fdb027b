import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import PandasCogroupedOps

from reeltally.llm import kneser_ney, queries
from tests.llm import made_up
from tests.llm.made_up import (
    by_id,
    lower,
    make_document_rows,
    make_edge_case_documents,
    split,
    text,
    get_texts_by_id,
)


def get_ngrams(content: str, order: int) -> list[tuple]:
    words = [None] * (order - 1) + split(lower(content))
    return list(zip(*(words[offset:] for offset in range(order))))


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.counts = {
            order: Counter(
                ngram for content in texts for ngram in get_ngrams(content, order)
            )
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [0] + [
                k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_reference_model(docs_of, small_slabs, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_TASK", 20_000)
    train_texts = [text(seed, 150) for seed in range(100)]
    unseen_texts = [text(-n, 7 * n).title() for n in range(20)]
    rows = (
        make_document_rows(train_texts[:5] + unseen_texts) + make_edge_case_documents()
    )
    reference = ReferenceModel(train_texts, order)
    context = get_ngrams(train_texts[0], order)[5][:-1]
    outcomes = [*reference.counts[1], ("unseen",)]
    assert sum(
        reference.probability(context + word) for word in outcomes
    ) == pytest.approx(1)

    model = kneser_ney.KneserNey.fit(docs_of(make_document_rows(train_texts)), order)
    actual = by_id(model.perplexities(docs_of(rows)))
    ngrams_by_id = {
        doc_id: get_ngrams(content, order)
        for doc_id, content in get_texts_by_id(rows).items()
        if split(content)
    }
    assert actual.keys() == ngrams_by_id.keys()
    for doc_id, ngrams in ngrams_by_id.items():
        mean_log_prob = sum(
            math.log(reference.probability(ngram)) for ngram in ngrams
        ) / len(ngrams)
        coverage = sum(ngram in reference.counts[order] for ngram in ngrams) / len(
            ngrams
        )
        assert actual[doc_id][1:] == (
            len(ngrams),
            pytest.approx(math.exp(-mean_log_prob), rel=1e-6),
            coverage,
        )


def test_rejects_only_corrupted_text_in_every_language(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    labels = []
    corrupted_ids = set()
    for doc_id in range(600):
        lang = "de" if doc_id % 6 == 5 else "en"
        words = made_up.generate_words(doc_id, rng.randint(40, 200), lang)
        if doc_id % 7 == 0:
            # Deliberately corrupted for the test.
            words = [word + rng.choice(["##", "$$", "~"]) for word in words]
            corrupted_ids.add(doc_id)
        rows.append((doc_id, " ".join(words), lang, "a"))
        labels += [(doc_id, int(doc_id not in corrupted_ids), None)] * (doc_id < 200)
    corpus_dir = made_up.write_corpus(
        tmp_path, documents=rows + make_edge_case_documents(), labels=labels * 2
    )
    actual = by_id(queries.perplexity_verdicts(spark, corpus_dir))
    assert actual.keys() == get_texts_by_id(rows + make_edge_case_documents()).keys()
    assert {doc_id for doc_id in range(600) if not actual[doc_id].kept} == corrupted_ids
    assert {actual[doc_id][1:] for doc_id in (9000, 9001, 9002)} == {
        (0, None, None, False)
    }


def test_excess_consecutive_repeats_score_as_oov_words(docs_of):
    # Deliberately corrupted for the test.
    words = list(dict.fromkeys(made_up.generate_words("stutter", 30)))
    repetitive_text = " ".join(" ".join([word] * 12) for word in words)
    oov_text = " ".join(" ".join([word] * 2 + ["unseen"] * 10) for word in words)
    docs = docs_of(
        make_document_rows(
            [text(seed, 150) for seed in range(200)] + [repetitive_text, oov_text]
        )
    )
    actual = by_id(kneser_ney.classify_quality(docs, docs.where("doc_id < 100")))
    assert actual[200].perplexity == pytest.approx(actual[201].perplexity)
    assert [actual[doc_id].kept for doc_id in range(202)] == [True] * 200 + [False] * 2


def test_rejects_short_documents_of_oov_words(docs_of):
    # Synthetic out-of-vocabulary (OOV) text.
    oov_texts = [" ".join(f"zq{n}##" for n in range(length)) for length in range(1, 11)]
    short_texts = [text(-length, length) for length in range(3, 13)]
    docs = docs_of(
        make_document_rows(
            [text(seed, 150) for seed in range(200)] + short_texts + oov_texts
        )
    )
    actual = by_id(kneser_ney.classify_quality(docs, docs.where("doc_id < 100")))
    assert [actual[doc_id].kept for doc_id in range(220)] == [True] * 210 + [False] * 10


def test_duplicates_do_not_skew_perplexity_threshold(docs_of):
    # Deliberately corrupted for the test.
    corrupted_text = text("junk", 150).replace(" ", "## ")
    duplicates = [f"{text(0, 150)} {n}" for n in range(900)] + [corrupted_text] * 300
    docs = docs_of(
        make_document_rows([text(seed, 150) for seed in range(200)] + duplicates)
    )
    actual = by_id(kneser_ney.classify_quality(docs, docs.where("doc_id < 100")))
    assert [actual[doc_id].kept for doc_id in range(1400)] == [True] * 1100 + [
        False
    ] * 300


def test_empty_trusted_set_keeps_all_nonempty_documents(docs_of):
    docs = docs_of(make_document_rows([text(1, 80), "!!! ###", ""]))
    actual = by_id(kneser_ney.classify_quality(docs, docs.limit(0)))
    assert [actual[doc_id].kept for doc_id in range(3)] == [True, True, False]


def test_trains_on_all_trusted_documents(docs_of):
    # Synthetic one-word documents. Any omitted from training would score like the untrusted one.
    docs = docs_of(make_document_rows([f"word{n}" for n in range(20_101)]))
    actual = by_id(kneser_ney.classify_quality(docs, docs.where("doc_id < 20100")))
    untrusted = actual.pop(20_100)
    (perplexity,) = {row.perplexity for row in actual.values()}
    assert perplexity < untrusted.perplexity


def test_words_without_short_ids_are_counted_separately(docs_of, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHORT_IDS", 20)
    train_texts = [text(seed, 150) for seed in range(100)]
    eval_texts = train_texts[:5] + [text(-n, n * n) for n in range(1, 15)]
    model = kneser_ney.KneserNey.fit(docs_of(make_document_rows(train_texts)))
    reference = ReferenceModel(train_texts, 3)
    actual = by_id(model.perplexities(docs_of(make_document_rows(eval_texts))))
    for doc_id, content in enumerate(eval_texts):
        log_probs = [
            math.log(reference.probability(ngram)) for ngram in get_ngrams(content, 3)
        ]
        assert actual[doc_id].perplexity == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs)), rel=1e-6
        )


def test_shards_do_not_emit_one_row_per_document(spark, docs_of, monkeypatch):
    docs = docs_of(make_document_rows([text(seed, 150) for seed in range(200)]))
    model = kneser_ney.KneserNey.fit(docs)
    row_counts = []
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_spy(*args):
        result_df = original_apply(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_spy)
    assert [row.n_words for row in model.perplexities(docs).collect()] == [150] * 200
    assert (
        0
        < sum(row_counts)
        <= kneser_ney.MIN_SHARDS * spark.sparkContext.defaultParallelism
    )
