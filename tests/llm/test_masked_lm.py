import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import queries
from reeltally.llm.kernels import window_network as network
from reeltally.llm.kernels.words import split_words
from reeltally.llm.masked_lm import MaskedModel
from tests.llm import made_up
from tests.llm.made_up import (
    by_id,
    make_document_rows,
    make_edge_case_documents,
    split,
    get_texts_by_id,
)


def generate_markov_words(seed: int, length: int = 200) -> list[str]:
    """Generate words from a Markov chain with two possible successors per word."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(length):
        state = (state * 7 + rng.choice([1, 12])) % 40
        words.append(f"w{state}")
    return words


def reference_log_probability(layout, flat, context, target) -> float:
    weights = layout.views(flat.astype(float))
    inputs = np.append(weights["embeddings"][context].ravel(), 1)
    hidden = np.append(np.tanh(weights["hidden"] @ inputs), 1)
    class_id = np.searchsorted(layout.class_borders, target, side="right") - 1
    start, end = layout.class_borders[class_id : class_id + 2]
    class_scores = np.exp(weights["classes"] @ hidden)
    word_scores = np.exp(weights["words"] @ hidden)
    return math.log(
        class_scores[class_id]
        / class_scores.sum()
        * word_scores[target]
        / word_scores[start:end].sum()
    )


def test_network_is_normalised_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    config = network.NetworkConfig(np.arange(6), np.array([0, 1, 3, 7]), 1, 3, 4)
    flat_weights = network.initial_weights(config, np.ones(7), 0)
    flat_weights += rng.normal(0, 0.3, len(flat_weights)).astype(np.float32)
    log_probs = network.log_probabilities(
        config, flat_weights, np.tile([2, 7], (7, 1)), np.arange(7)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)

    contexts = rng.integers(0, 8, (30, 2))
    targets = rng.integers(0, 7, 30)
    gradient = np.zeros_like(flat_weights)
    network.log_probabilities(config, flat_weights, contexts, targets, gradient)

    def log_likelihood(weights) -> float:
        return sum(
            reference_log_probability(config, weights, *example)
            for example in zip(contexts, targets)
        )

    numerical_gradient = [
        (log_likelihood(flat_weights + step) - log_likelihood(flat_weights - step))
        / 2e-5
        for step in 1e-5 * np.eye(len(flat_weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


@pytest.mark.parametrize("spread", [0.3, 60])
def test_scoring_by_class_matches_training_forward_pass(monkeypatch, spread):
    monkeypatch.setattr(network, "SCORING_BATCH", 7)
    rng = np.random.default_rng(1)
    words = ["rare", *"abcdef"]
    vocabulary = split_words(pa.array(words[1:])).hashes.view(np.int64)
    config = network.NetworkConfig(vocabulary, np.array([0, 1, 3, 7]), 1, 3, 4)
    flat_weights = network.initial_weights(config, np.ones(7), 0)
    flat_weights += rng.normal(0, spread, len(flat_weights)).astype(np.float32)
    token_ids = np.array([7, *rng.integers(0, 7, 100), 7])
    batch = pa.record_batch(
        {"doc_id": [1], "text": [" ".join(words[n] for n in token_ids[1:-1])]}
    )
    (scored_batch,) = network.score(
        iter([batch]), config, flat_weights, tail_totals=np.ones(1)
    )
    expected = network.log_probabilities(
        config, flat_weights, np.c_[token_ids[:-2], token_ids[2:]], token_ids[1:-1]
    )
    assert scored_batch["log_likelihood"].to_pylist() == [
        pytest.approx(expected.sum(), rel=1e-4)
    ]


def test_held_out_text_has_lower_perplexity_than_shuffled_text(docs_of, small_slabs):
    texts = [" ".join(generate_markov_words(seed)) for seed in range(1200)]
    model = MaskedModel.fit(docs_of(make_document_rows(texts)), vocabulary_size=37)
    held_out = generate_markov_words(-1)
    shuffled = random.Random(0).sample(held_out, len(held_out))
    actual = by_id(
        model.score(
            docs_of(make_document_rows([" ".join(held_out), " ".join(shuffled)]))
        )
    )
    assert actual[0].pseudo_perplexity < 4 and actual[1].pseudo_perplexity > 40

    vocab_ids = {
        word_hash: index + 3 for index, word_hash in enumerate(model.layout.vocabulary)
    }
    hashes = split_words(pa.array([" ".join(held_out)])).hashes.view(np.int64)
    token_ids = [
        40,
        40,
        *(vocab_ids.get(word_hash, word_hash % 3) for word_hash in hashes),
        40,
        40,
    ]
    network_log_prob = sum(
        reference_log_probability(model.layout, model.weights, [a, b, c, d], target)
        for a, b, target, c, d in zip(*(token_ids[shift:] for shift in range(5)))
    )
    counts = Counter(split_words(pa.array(texts)).hashes.view(np.int64))
    oov_counts = {
        word_hash: count
        for word_hash, count in counts.items()
        if word_hash not in vocab_ids
    }
    bucket_totals = [
        0.5
        + sum(
            oov_counts[word_hash] for word_hash in oov_counts if word_hash % 3 == bucket
        )
        for bucket in range(3)
    ]
    oov_log_prob = sum(
        math.log(oov_counts[word_hash] / bucket_totals[word_hash % 3])
        for word_hash in hashes
        if word_hash in oov_counts
    )
    assert actual[0].log_likelihood == pytest.approx(
        network_log_prob + oov_log_prob, rel=1e-4
    )


def test_oov_probabilities_are_proportional_to_word_counts(docs_of):
    counts = {f"w{count}": count for count in range(1, 60)}
    train_docs = docs_of(
        make_document_rows(" ".join([word] * count) for word, count in counts.items())
    )
    untrained_model = MaskedModel.fit(train_docs, vocabulary_size=5, passes=0)
    actual = by_id(
        untrained_model.score(docs_of(make_document_rows([*counts, "unseen"])))
    )
    likelihood_ratios = [
        math.exp(actual[doc_id].log_likelihood - actual[0].log_likelihood)
        for doc_id in range(60)
    ]
    assert likelihood_ratios == pytest.approx([*counts.values(), 0.5], rel=1e-4)


def test_seen_and_unseen_word_probabilities_sum_to_one(docs_of):
    train_docs = docs_of(
        make_document_rows(" ".join(generate_markov_words(seed)) for seed in range(100))
    )
    model = MaskedModel.fit(train_docs, vocabulary_size=5, tail_ids=4)
    unseen_words = [f"unseen{n}" for n in range(50)]
    unseen_by_bucket = dict(
        zip(split_words(pa.array(unseen_words)).hashes.view(np.int64) % 4, unseen_words)
    )
    words = [*(f"w{n}" for n in range(40)), *unseen_by_bucket.values()]
    actual = model.score(docs_of(make_document_rows(words))).collect()
    assert sum(math.exp(row.log_likelihood) for row in actual) == pytest.approx(
        1, abs=1e-5
    )


def test_distinguishes_oov_context_words(docs_of, small_slabs):
    texts = [" ".join(generate_markov_words(seed)) for seed in range(1200)] + [
        "filler " * 10_000
    ]
    model = MaskedModel.fit(docs_of(make_document_rows(texts)), vocabulary_size=1)
    held_out = generate_markov_words(-1)
    shuffled = random.Random(0).sample(held_out, len(held_out))
    actual = by_id(
        model.score(
            docs_of(make_document_rows([" ".join(held_out), " ".join(shuffled)]))
        )
    )
    assert 5 * actual[0].pseudo_perplexity < actual[1].pseudo_perplexity


def test_scores_every_word_in_edge_case_documents(spark, tmp_path):
    corpus_dir = made_up.write_corpus(tmp_path, documents=make_edge_case_documents())
    actual = by_id(queries.pseudo_likelihoods(spark, corpus_dir))
    word_counts = {
        doc_id: len(split(text))
        for doc_id, text in get_texts_by_id(make_edge_case_documents()).items()
    }
    assert {doc_id: row.n_words for doc_id, row in actual.items()} == word_counts
    for row in actual.values():
        assert (
            1 < row.pseudo_perplexity < math.inf
            if row.n_words
            else row[2:] == (0, None)
        )
    assert by_id(queries.pseudo_likelihoods(spark, corpus_dir)) == actual
