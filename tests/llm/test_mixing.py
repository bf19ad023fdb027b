import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest

from reeltally.llm import mixing, queries
from reeltally.session import session_settings
from tests.llm import made_up
from tests.llm.made_up import by_id, make_edge_case_documents, split, standing


def reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    remaining_budget = sum(source_sizes.values())
    while True:
        scale = Fraction(remaining_budget, sum(uncapped_weights.values()))
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source], remaining_budget = (
                3 * source_sizes[source],
                remaining_budget - 3 * source_sizes[source],
            )
            del uncapped_weights[source]


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(5)
    sources = rng.choices(
        ["hot", "B", "c", "😀", "\uffee", None], [60, 15, 3, 10, 1, 11], k=2000
    )
    rows = [
        (n, "w " * rng.randint(0, 60), "en", source) for n, source in enumerate(sources)
    ]
    return [*rows, (2000, "", "en", "without words")]


def test_source_mix_meets_targets_and_is_deterministic(spark, tmp_path):
    rows = make_skewed_rows() + make_edge_case_documents()
    corpus_dir = made_up.write_corpus(tmp_path, documents=rows)
    actual = by_id(queries.source_mix(spark, corpus_dir))
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = {}
    for doc_id, (_, text, _, source) in standing(rows).items():
        source_sizes[source] += (size := len(split(text or "")))
        sampled_sizes[source] += actual[doc_id].taken
        max_doc_sizes[source] = max(max_doc_sizes.get(source, 0), size)
        assert actual[doc_id].size == size and actual[doc_id].taken in (
            0,
            size,
            2 * size,
            3 * size,
        )
    targets = reference_targets(source_sizes)
    for doc_id, (*_, source) in standing(rows).items():
        assert actual[doc_id][2:4] == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
    assert sum(sampled_sizes.values()) <= sum(source_sizes.values())
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source], source
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert by_id(queries.source_mix(spark, corpus_dir)) == actual


def test_every_mix_prefix_matches_target_proportions(spark, docs_of):
    weights = [("hot", 1.0), (None, 3.0), ("B", 0.0), ("c", None), ("unknown", 5.0)]
    weights = spark.createDataFrame(weights, "source string, weight double")
    mix_df = mixing.mix_documents(docs_of(make_skewed_rows()), weights, budget=20_000)
    samples = sorted(mix_df.collect(), key=lambda sample: sample.offset)
    end_offsets = list(accumulate(len(split(sample.text)) for sample in samples))
    assert [sample.offset for sample in samples] == [
        0,
        *end_offsets[:-1],
    ] and 20_000 - 120 < end_offsets[-1] <= 20_000
    sampled_sizes = Counter()
    for sample, end in zip(samples, end_offsets):
        sampled_sizes[sample.source] += end - sample.offset
        assert abs(sampled_sizes["hot"] - end / 4) <= 60
    assert sampled_sizes.keys() == {"hot", None}
    epochs = [sample.epoch for sample in samples if sample.source is None]
    assert epochs == sorted(epochs) and epochs[-1] == 3
