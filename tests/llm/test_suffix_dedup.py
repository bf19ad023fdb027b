import random
from collections import defaultdict

import pytest

from reeltally.llm import queries, suffix_dedup
from tests.llm import made_up
from tests.llm.made_up import (
    by_id,
    make_document_rows,
    make_edge_case_documents,
    generate_words,
    split,
    get_texts_by_id,
)


def reference_duplicate_words(texts: dict, window_size: int) -> tuple[dict, dict]:
    """Return word positions per document in all repeated windows and in non-first occurrences."""
    occurrences_by_window = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        for start in range(len(words) - window_size + 1):
            occurrences_by_window[" ".join(words[start : start + window_size])].append(
                (doc_id, start)
            )
    for occurrences in occurrences_by_window.values():
        for index, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + window_size))
            removed[doc_id].update(range(start, start + window_size) if index else [])
    return repeated, removed


def make_overlapping_documents() -> list[tuple]:
    rng = random.Random(8)
    sources = [generate_words(f"source{n}", 160) for n in range(4)]
    texts = []
    for doc_id in range(80):
        words = generate_words(doc_id, rng.randint(0, 40))
        for source in rng.sample(sources, rng.randint(0, 2)):
            start = rng.randint(0, 100)
            words += source[start : start + rng.choice([49, 50, 51, 90])] + [
                f"end{doc_id}"
            ]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return (
        make_document_rows([*texts, "la " * 130, "a b c " * 40])
        + make_edge_case_documents()
    )


def test_repeated_passages_match_brute_force(spark, tmp_path):
    texts = get_texts_by_id(make_overlapping_documents())
    repeated, removed = reference_duplicate_words(texts, 50)
    corpus_dir = made_up.write_corpus(tmp_path, documents=make_overlapping_documents())
    actual = by_id(queries.repeated_passages(spark, corpus_dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert (row.n_repeated_words, row.n_removed_words) == (
            len(repeated[doc_id]),
            len(removed[doc_id]),
        )
        assert [n for span in row.removed_spans for n in range(*span)] == sorted(
            removed[doc_id]
        )
        remaining_words = [
            word
            for n, word in enumerate(split(texts[doc_id]))
            if n not in removed[doc_id]
        ]
        assert split(row.text) == remaining_words
        assert removed[doc_id] or row.text == texts[doc_id]


def test_deduplication_keeps_first_occurrence_and_preserves_schema(docs_of):
    docs = docs_of(
        make_document_rows(["x a b c d", " y\ta b  c d\nz ", "A B C D", None])
    )
    deduplicated_docs = suffix_dedup.deduplicate(docs, min_words=4)
    assert deduplicated_docs.dtypes == docs.dtypes
    actual = sorted(deduplicated_docs.select("doc_id", "text", "n_chars").collect())
    assert actual == [
        (0, "x a b c d", 9),
        (1, " y\tz ", 5),
        (2, "A B C D", 7),
        (3, None, None),
    ]
