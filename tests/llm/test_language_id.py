import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import queries
from reeltally.llm.kernels import hypervectors
from reeltally.llm.language_id import LanguageProfiles
from tests.llm import made_up
from tests.llm.made_up import (
    SYLLABLES,
    by_id,
    make_edge_case_documents,
    get_texts_by_id,
)


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def reference_profile(encoder, text: str) -> np.ndarray:
    def encode_letter(letter: str, position: int) -> np.ndarray:
        bits = np.unpackbits(
            encoder.letter_vectors(np.array([ord(letter)])).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * position)

    letters = (
        "  " + "".join(char if char.isalpha() else " " for char in text.lower()) + "  "
    )
    trigram_counts = Counter(
        letters[start : start + 3] for start in range(len(letters) - 2)
    )
    profile = np.zeros(encoder.dimensions)
    for trigram, count in trigram_counts.items():
        if trigram.strip():
            profile += round(4 * count**0.5) * math.prod(
                map(encode_letter, trigram, range(3))
            )
    return profile / (np.linalg.norm(profile) or 1)


def test_hypervector_profiles_match_reference(monkeypatch):
    monkeypatch.setattr(hypervectors, "GRAMS_PER_STEP", 16)
    encoder = hypervectors.Encoder(256, 3, 0)
    texts = ["Abab, ab!", "", "12 😀", "я", "𐐀ß 語", made_up.text(1, 80)]
    expected = np.stack([reference_profile(encoder, text) for text in texts])
    assert encoder.profiles(pa.array(texts)) == pytest.approx(expected)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rng = random.Random(11)
    true_labels = {
        n: rng.choices(list(SYLLABLES), [70, 15, 10, 5])[0] for n in range(1000)
    }
    rows = [
        (
            n,
            made_up.text(n, rng.randint(4, 60), lang),
            "wrong" if is_held_out(n) else lang,
            lang,
        )
        for n, lang in true_labels.items()
    ]
    corpus_dir = made_up.write_corpus(
        tmp_path, documents=rows + make_edge_case_documents()
    )
    actual = by_id(queries.predicted_languages(spark, corpus_dir))
    assert actual.keys() == get_texts_by_id(rows + make_edge_case_documents()).keys()
    for doc_id, row in actual.items():
        assert row.held_out == is_held_out(doc_id) and 0 <= row.score <= 1
    correct = [
        actual[doc_id].lang_pred == lang
        for doc_id, lang in true_labels.items()
        if is_held_out(doc_id)
    ]
    assert sum(correct) >= 0.99 * len(correct)
    undetermined = {
        doc_id: row[2:]
        for doc_id, row in actual.items()
        if row.lang_pred not in SYLLABLES
    }
    assert undetermined == dict.fromkeys([9000, 9001, 9002, 9007], ("und", 0))


def test_predicts_undetermined_without_training_labels(docs_of):
    docs = docs_of([(1, "some words", None, "a")])
    assert LanguageProfiles.fit(docs).predict(docs).collect() == [(1, "und", 0)]
