import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from reeltally.llm import decontamination, queries
from reeltally.llm.corpus import read_corpus_table
from tests.llm import made_up
from tests.llm.made_up import (
    by_id,
    lower,
    make_document_rows,
    make_edge_case_documents,
    generate_words,
    get_texts_by_id,
)


def normalize_words(text: str | None) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")))


def reference_report(text: str, items) -> tuple:
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = normalize_words(item_text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ids_by_ngram[words[start : start + 10]].add(item_id)
    words = normalize_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= ids_by_ngram[words[start : start + length]] - {None}
    digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
    return (
        len(words),
        len(matched_positions),
        len(matched_ids),
        digest,
        bool(matched_positions),
    )


@pytest.mark.parametrize("set_bytes", [decontamination.MAX_SET_BYTES, 25_000])
def test_contamination_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, tmp_path, monkeypatch, set_bytes
):
    monkeypatch.setattr(decontamination, "MAX_SET_BYTES", set_bytes)
    rng = random.Random(10)
    items = [
        (n, made_up.text(f"item{n}", rng.choice([4, 9, 10, 11, 40]))) for n in range(14)
    ]
    items += [
        items[0],
        (100, items[2][1]),
        (2, "Élan"),
        (None, "no id"),
        (20, None),
        (21, "?!"),
    ]
    texts = ["élan", "ÉLAN", "No_id, no ID"]
    for seed in range(150):
        words = generate_words(seed, rng.randint(0, 12))
        for _, item_text in rng.sample(items[:14], rng.randint(0, 3)):
            words += item_text.title().split()[
                rng.choice([0, 0, 1, 5]) : rng.choice([9, 10, 15, 40])
            ]
        texts.append(rng.choice([" ", ", ", "_", "\n"]).join(words))
    rows = make_document_rows(texts) + make_edge_case_documents()
    corpus_dir = made_up.write_corpus(tmp_path, documents=rows, benchmark=items)
    actual = by_id(queries.benchmark_contamination(spark, corpus_dir))
    assert actual == {
        doc_id: (doc_id, *reference_report(text, items))
        for doc_id, text in get_texts_by_id(rows).items()
    }


def test_removes_contaminated_spans_or_whole_documents(spark, tmp_path):
    rows = make_document_rows(
        ['"Keep: What is, TWO? this. what is two', "what is three", None]
    )
    corpus_dir = made_up.write_corpus(
        tmp_path, documents=rows, benchmark=[(1, "What is two?")]
    )
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    cleaned_docs = decontamination.remove_contaminated_spans(docs, benchmark)
    filtered_docs = decontamination.drop_contaminated(docs, benchmark)
    assert cleaned_docs.dtypes == filtered_docs.dtypes == docs.dtypes
    assert [row.text for row in sorted(cleaned_docs.collect())] == [
        '"Keep: this. ',
        "what is three",
        None,
    ]
    assert sorted(filtered_docs.collect()) == sorted(docs.collect())[1:]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3
