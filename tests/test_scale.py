"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import re

import pytest

from reeltally.audiences.queries import similar_movies
from reeltally.ingest.delivery import ingest_delivery
from reeltally.operators import joins
from reeltally.operators.summary import enrich_ratings
from reeltally.reports import queries
from reeltally.session import session_settings
from reeltally.storage.scratch import materialize
from reeltally.storage.warehouse import Warehouse
from tests.support import get_executed_plan, collect_sorted

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 90,000 rows, a third of which share the hot key 7."""
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 7, 10 + id % 5000) AS key"
    )
    return materialize(df, "skewed")


def test_summary_prunes_columns_and_aggregates_before_join(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(queries.top_rated_titles(spark, small_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:bigint>" in plan
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(year_of_release", plan)
    assert re.search(r"(?s)TakeOrderedAndProject.*Join.*partial_count\(rating", plan)


def test_uses_skew_join_when_titles_cannot_be_broadcast(spark, skewed):
    titles_df = spark.range(5010).selectExpr(
        "id AS movie_id", "1999d year_of_release", "'A' title"
    )
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, NO_BROADCAST | skew_settings):
        plan = get_executed_plan(
            enrich_ratings(skewed.withColumnRenamed("key", "movie_id"), titles_df)
        )
    assert "skew=true" in plan


def test_loaded_titles_size_estimate_enables_broadcast_join(spark, raw_dir):
    titles_df = ingest_delivery(raw_dir, Warehouse(spark)).titles
    large_ratings_df = spark.range(2_000_000).selectExpr("id AS movie_id")
    assert "ShuffleQueryStage" not in get_executed_plan(
        enrich_ratings(large_ratings_df, titles_df)
    )


def test_similar_movies_applies_top_k_limit_before_shuffle(spark, small_dir):
    downstream_plan = get_executed_plan(similar_movies(spark, small_dir)).split(
        "FlatMapGroupsInArrow"
    )[0]
    assert "Join" not in downstream_plan
    assert re.search("WindowGroupLimit.*Partial", downstream_plan.split("Exchange")[-1])


@pytest.mark.parametrize(
    ("max_keys", "expected"),
    [
        (90_000, "BroadcastHashJoin"),
        (4_500, r"(?s)ShuffledHashJoin.*, 24\), REPARTITION"),
    ],
)
def test_hash_join_strategy_depends_on_key_count(
    spark, skewed, monkeypatch, max_keys, expected
):
    monkeypatch.setattr(joins, "MAX_HASHED_KEYS", max_keys)
    joined_df = spark.range(89_998, 90_005).join(
        joins.prepare_unique_key_hash_join(skewed, ["id"]), "id", "left_semi"
    )
    assert re.search(expected, get_executed_plan(joined_df))
    assert collect_sorted(joined_df) == [(89_998,), (89_999,)]
