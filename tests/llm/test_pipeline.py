import re

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reeltally.llm import corpus, plain_sql, queries
from reeltally.llm.__main__ import main
from reeltally.llm.corpus import read_corpus_table
from reeltally.session import session_settings
from reeltally.storage.scratch import materialize
from tests.llm import made_up
from tests.llm.made_up import by_id, make_edge_case_documents, text
from tests.support import assert_same_rows, get_executed_plan

NATIVE_QUERIES = [
    queries.secret_spans,
    queries.quality_verdicts,
    queries.benchmark_contamination,
]
OTHER_QUERIES = [
    queries.jaccard_components,
    queries.perplexity_verdicts,
    queries.source_mix,
    queries.pseudo_likelihoods,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.predicted_languages,
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, text(n, 100 + n % 50), "en", f"source{n % 4}") for n in range(300)
    ]
    # The corrupted text and the credential are synthetic test data.
    dirty_texts = {
        300: text("junk", 100).replace(" ", "## "),
        301: clean_rows[1][1],
        302: clean_rows[2][1].upper() + " th",
        303: f"{text('before', 50)} {text('item', 30)} {text('after', 50)}",
        304: f"{text('secret', 100)} password=made-up-value",
    }
    rows = (
        clean_rows
        + [
            (doc_id, content, "en", "source0")
            for doc_id, content in dirty_texts.items()
        ]
        + make_edge_case_documents()
    )
    corpus_dir = made_up.write_corpus(
        tmp_path,
        documents=rows,
        labels=[(n, 1, 0) for n in range(100, 200)],
        benchmark=[(1, text("item", 30))],
    )
    docs = read_corpus_table(spark, corpus_dir, "documents")
    remaining_ids = set(made_up.standing(rows))
    removed_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        assert docs.dtypes == input_dtypes
        output_by_id = by_id(docs)
        removed_per_stage.append(remaining_ids - output_by_id.keys())
        remaining_ids = set(output_by_id)
    oov_doc_ids = {9006, -(2**63), 2**63 - 1}
    assert removed_per_stage == [
        {300, 9000, 9001, 9002} | oov_doc_ids,
        {301, 302},
        {303},
        set(),
    ]
    assert output_by_id[304].text == f"{text('secret', 100)} [REDACTED]"
    assert all(output_by_id[row[0]][:4] == row for row in clean_rows)

    samples = corpus_pipeline.mix_sources(spark, docs, corpus_dir).collect()
    assert all(sample.text == output_by_id[sample.doc_id].text for sample in samples)
    assert (
        len({sample.offset for sample in samples})
        == len({(sample.doc_id, sample.epoch) for sample in samples})
        > 300
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.decontaminate, corpus_pipeline.redact]
)
def test_bucketed_documents_are_not_shuffled_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch, stage
):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", 0)
    # The credential is synthetic test data.
    rows = made_up.make_document_rows(
        [text(n, 30) for n in range(80)] + ["password=made-up-value"]
    )
    corpus_dir = made_up.write_corpus(
        tmp_path, documents=rows, benchmark=[(1, text(3, 30))]
    )
    unbucketed_docs = read_corpus_table(spark, corpus_dir, "documents")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = stage(
            spark,
            corpus.write_bucketed_by_id(unbucketed_docs, str(tmp_path / "buckets")),
            corpus_dir,
        )
        plan = get_executed_plan(result_df.groupBy("doc_id").agg(F.max("text")))
    assert "Bucketed: true" in plan and plan.count("Exchange ") == 1
    assert (
        by_id(result_df)
        == by_id(stage(spark, unbucketed_docs, corpus_dir))
        != by_id(unbucketed_docs)
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mix_df = corpus_pipeline.run(spark, made_up.write_corpus(tmp_path))
    assert mix_df.collect() == [] and {"doc_id", "text", "epoch", "offset"} <= set(
        mix_df.columns
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES + OTHER_QUERIES)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, made_up.write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["jaccard_components", "benchmark_contamination"])
def test_cli_output_matches_reference_sql(spark, medium_dir, tmp_path, name):
    main([name, "--data", medium_dir, "--out", str(tmp_path / name)])
    actual = spark.read.parquet(str(tmp_path / name))
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(plain_sql, name.upper()))
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual.collect(), expected.fetchall())
