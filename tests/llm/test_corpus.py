import pytest
from pyspark.sql.functions import col, lit

from reeltally.llm import corpus
from tests.llm.made_up import make_document_rows, make_edge_case_documents, text
from tests.support import get_executed_plan, collect_sorted


@pytest.fixture
def docs(docs_of):
    return docs_of(
        make_document_rows(text(n, 20) for n in range(40)) + make_edge_case_documents()
    )


@pytest.mark.parametrize(
    ("max_broadcast", "max_hashed", "expected"),
    [
        (2**20, 2**20, "BroadcastHashJoin"),
        (0, 2**20, "ShuffledHashJoin"),
        (0, 0, "SortMergeJoin"),
    ],
)
def test_uses_sort_merge_join_only_when_right_side_is_too_large_to_hash(
    spark, docs, monkeypatch, max_broadcast, max_hashed, expected
):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", max_broadcast)
    monkeypatch.setattr(corpus, "MAX_HASHED_BYTES", max_hashed)
    lookup_df = spark.range(0, 9010, 3).select(
        col("id").alias("doc_id"), lit(1).alias("fact")
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined = corpus.join_by_id(docs, lookup_df, how)
        plan = get_executed_plan(joined)
        assert expected in plan and "BuildLeft" not in plan
        assert ("Sort " in plan) == (expected == "SortMergeJoin")
        assert collect_sorted(joined) == collect_sorted(
            docs.join(lookup_df, "doc_id", how)
        )


def test_reused_join_does_not_reshuffle_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", 0)
    remaining_docs = corpus.join_by_id(
        docs, spark.range(10).toDF("doc_id"), "left_anti", reused=True
    )
    filtered_docs = corpus.join_by_id(
        remaining_docs, spark.range(15).toDF("doc_id"), "left_semi"
    )
    assert "Exchange" not in get_executed_plan(remaining_docs)
    assert get_executed_plan(filtered_docs).count("Exchange ") == 1
    assert collect_sorted(filtered_docs) == collect_sorted(
        docs.filter("doc_id BETWEEN 10 AND 14")
    )
