import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm import corpus, jaccard_join, queries
from reeltally.llm.kernels.shingles import shingle_sets
from tests.llm import made_up
from tests.llm.made_up import (
    by_id,
    lower,
    make_document_rows,
    make_edge_case_documents,
    generate_words,
    split,
    get_texts_by_id,
)


def get_shingles(text: str, width: int) -> frozenset:
    words = split(lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(shingles_by_id: dict, threshold: Fraction) -> dict:
    return {
        (left, right): len(shingles_by_id[left] & shingles_by_id[right])
        / len(shingles_by_id[left] | shingles_by_id[right])
        for left, right in combinations(
            sorted(doc_id for doc_id in shingles_by_id if shingles_by_id[doc_id]), 2
        )
        if (overlap := len(shingles_by_id[left] & shingles_by_id[right]))
        and overlap
        >= threshold
        * (len(shingles_by_id[left]) + len(shingles_by_id[right]) - overlap)
    }


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        old_label, new_label = max(labels[src], labels[dst]), min(
            labels[src], labels[dst]
        )
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }
    return labels


def edited(words: list[str], rng: random.Random, num_edits: int) -> str:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{rng.randrange(10**9)}"]
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build clusters around the similarity thresholds, a chain, boilerplate and boundary cases."""
    rng, texts = random.Random(1), []
    for cluster_id in range(14):
        base_words = generate_words(cluster_id, rng.choice([12, 40, 90, 200]))
        texts += [
            edited(base_words[rng.randint(0, 4) :], rng, rng.randint(0, 4))
            for _ in range(10)
        ]
    chain = generate_words("chain", 200)
    boilerplate = generate_words("plate", 90)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 7)]
    texts += [
        " ".join(boilerplate + generate_words(f"own{n}", 3 + n % 14)) for n in range(40)
    ]
    distinct_words = [f"w{n}" for n in range(23)]
    texts += [" ".join(distinct_words[:length]) for length in (23, 20, 16)]
    texts += ["A b", "a  B\n", "a b c", "É", "é", "a a a a", "a a a a a a"]
    rng.shuffle(texts)
    return make_document_rows(texts) + make_edge_case_documents()


@given(st.lists(st.text("aAb é😀\n\x00", max_size=40), min_size=1), st.integers(1, 5))
def test_distinct_hash_counts_match_distinct_shingle_counts(texts, width):
    hashes, sizes = shingle_sets(pa.array(texts, "string"), width)
    expected_sets = [get_shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected_sets))
    assert len(set(hashes)) == len(frozenset().union(*expected_sets))


@pytest.mark.parametrize("max_lookup_bytes", [corpus.MAX_LOOKUP_BYTES, 0])
def test_components_match_brute_force(
    spark, tmp_path, small_slabs, monkeypatch, max_lookup_bytes
):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    rows = make_near_duplicate_corpus()
    shingles_by_id = {
        doc_id: get_shingles(text, 4) for doc_id, text in get_texts_by_id(rows).items()
    }
    edges = reference_similar_pairs(shingles_by_id, Fraction(85, 100))
    assert 0.85 in edges.values()
    components = reference_components(shingles_by_id, edges)
    actual = by_id(
        queries.jaccard_components(
            spark, made_up.write_corpus(tmp_path, documents=rows)
        )
    )
    assert actual == {
        doc_id: (doc_id, len(shingles_by_id[doc_id]), components[doc_id])
        for doc_id in shingles_by_id
    }


def test_finds_all_similar_pairs_of_distinct_shingle_sets(docs_of):
    rows = make_near_duplicate_corpus()
    shingles_by_id = {
        doc_id: get_shingles(text, 3) for doc_id, text in get_texts_by_id(rows).items()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingles_by_id.items(), reverse=True)
        if shingles
    }
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        docs_of(rows), width=3, threshold=0.7
    )
    assert dict(members_df.collect()) == {
        doc_id: canonical_ids.get(shingles_by_id[doc_id], doc_id)
        for doc_id in shingles_by_id
    }
    expected = reference_similar_pairs(
        {doc_id: shingles_by_id[doc_id] for doc_id in canonical_ids.values()},
        Fraction(7, 10),
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(docs_of, monkeypatch):
    rng = random.Random(2)
    base_words = generate_words("base", 300)
    candidate_counts = []
    texts = [edited(base_words, rng, 2) for _ in range(600)] + [
        " ".join(generate_words("copy", 50))
    ] * 300
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    clusters_df = jaccard_join.find_duplicate_clusters(
        docs_of(make_document_rows(texts))
    )
    assert dict(clusters_df.groupBy("component_id").count().collect()) == {
        0: 600,
        600: 300,
    }
    assert sum(candidate_counts) < 10 * 600


def test_clustering_near_threshold_is_exact_over_multiple_passes(docs_of, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FIRST_RIVALS", 1)
    rng = random.Random(3)
    base_words = generate_words("crowd", 150)
    rows = make_document_rows(
        edited(base_words, rng, rng.choice([2, 2, 3])) for _ in range(150)
    )
    shingles_by_id = {
        doc_id: get_shingles(text, 4) for doc_id, text in get_texts_by_id(rows).items()
    }
    expected = reference_components(
        shingles_by_id, reference_similar_pairs(shingles_by_id, Fraction(85, 100))
    )
    assert 10 < len(set(expected.values())) < 140
    clusters_df = jaccard_join.find_duplicate_clusters(
        docs_of(rows), width=4, threshold=0.85
    )
    assert dict(clusters_df.drop("n_shingles").collect()) == expected


def test_rejects_out_of_range_threshold(docs_of):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.find_duplicate_clusters(docs_of([]), threshold=0)
