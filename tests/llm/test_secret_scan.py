"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import queries
from reeltally.llm.corpus import documents
from reeltally.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from reeltally.llm.trigram_index import MATCH_ALL, build_index, search, trigram_query
from tests.llm import made_up
from tests.llm.made_up import (
    by_id,
    make_document_rows,
    make_edge_case_documents,
    get_texts_by_id,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "token",
        "api_key",
        "APIKEY",
        "toKen",
        "paſſword",
        "İ",
    ),
    *(":", "=", " = ", "'", '":"', " ", "\n", "😀", "é", "abcde", "abcdef", "AKIA"),
    *(
        "AKIA" + "Q" * 15,
        "X7" * 8,
        "0f" * 6,
        "a" * 23,
        "ghp_" + "x" * 36,
        "ftp://user:pass@host",
    ),
]


def reference_spans(text: str, rules) -> list[str]:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [label for _, _, label in sorted(spans)]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def make_fuzz_rows() -> list[tuple]:
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(500)
    ]
    texts += ["token=token:abcdefgh", "😀 secret: abcdef " * 5000]
    return [
        (n * 7 - 1000, *row[1:]) for n, row in enumerate(make_document_rows(texts))
    ] + make_edge_case_documents()


def test_spans_match_full_regex_scan(spark, tmp_path):
    rows = make_fuzz_rows()
    actual = by_id(
        queries.secret_spans(spark, made_up.write_corpus(tmp_path, documents=rows))
    )
    assert actual.keys() == get_texts_by_id(rows).keys()
    for doc_id, text in get_texts_by_id(rows).items():
        base_spans = reference_spans(text, REFERENCE_RULES)
        counts = [
            sum(span.startswith(kind) for span in base_spans)
            for kind, *_ in REFERENCE_RULES
        ]
        all_spans = ",".join(reference_spans(text, [*REFERENCE_RULES, *FORMAT_RULES]))
        assert actual[doc_id] == (
            doc_id,
            *counts,
            sha256(",".join(base_spans).encode()).hexdigest(),
            all_spans,
        )


@pytest.mark.parametrize("is_complete", [False, True])
def test_index_search_matches_brute_force(docs_of, is_complete):
    rows = make_fuzz_rows()
    queries_by_kind = {rule.kind: trigram_query(rule.pattern) for rule in RULES[:2]}
    trigrams = (
        None
        if is_complete
        else queries_by_kind["assign"].trigrams() | queries_by_kind["access"].trigrams()
    )
    actual = search(
        build_index(documents(docs_of(rows)), trigrams), queries_by_kind
    ).collect()
    assert {(doc_id, kind) for doc_id, kinds in actual for kind in kinds} == {
        (doc_id, kind)
        for doc_id, text in get_texts_by_id(rows).items()
        for kind, query in queries_by_kind.items()
        if matches_query(query, text)
    }


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in RULES]
    + [
        "ab(c|de)?f[gh]i",
        "(abc)*x(def)+",
        "a[^b]cde|xyz",
        "abc|d",
        "éab.cd[e-g]",
        "a(?!bcd)xyz",
    ],
)
@settings(max_examples=20, deadline=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(trigram_query(pattern), text)


def test_only_patterns_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}


def test_finds_secrets_when_no_rule_has_trigrams(docs_of):
    actual = find_secrets(
        docs_of(make_document_rows(["pin 1234"])), [Rule("pin", "[0-9]{4}")]
    )
    assert actual.collect() == [(0, "pin", 4, 8)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(docs_of):
    rows = make_document_rows(
        ["😀 token=" + "ab" * 12 + " and AKIA" + "B" * 16, "token=short"]
    )
    docs = docs_of(rows + make_edge_case_documents())
    redacted_docs = redact_secrets(docs)
    actual = by_id(redacted_docs)
    assert redacted_docs.dtypes == docs.dtypes
    assert (actual[0].text, actual.pop(0).n_chars) == (
        "😀 [REDACTED] and [REDACTED]",
        27,
    )
    assert set(actual.values()) < set(docs.collect())
