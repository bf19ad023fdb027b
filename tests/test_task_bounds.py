"""Test that task, shuffle and driver data sizes stay bounded as the tables grow."""

import tracemalloc
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from reeltally.learning import forecasts
from reeltally.operators import joins
from reeltally.reports.raters import compute_rater_deviation
from reeltally.session import session_settings
from reeltally.storage.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(
        F, "broadcast", lambda _: pytest.fail("a table went through the driver")
    )


def _make_ratings(spark, num_rows: int, num_users: int, num_movies: int):
    ratings = spark.range(num_rows).selectExpr(
        f"id % {num_movies} AS movie_id",
        f"pmod(xxhash64(id), {num_users}) AS user_id",
        "1L + pmod(hash(id), 5) AS rating",
        "timestamp_ntz '2024-01-01' + make_dt_interval(int(id % 401)) AS rating_date",
    )
    return materialize(ratings, "ratings")


def _assert_task_count_scales_with_rows(job, ratings, monkeypatch):
    """Assert that capping tasks at 1/20 of the ratings gives the same rows in at least 20 tasks."""
    expected = job(ratings).collect()
    monkeypatch.setattr(joins, "MAX_HASHED_KEYS", ratings.count() // 20)
    actual = job(ratings).withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in actual}) >= 20
    assert_same_rows([row[:-1] for row in actual], expected)


def test_rater_deviation_task_size_is_bounded(spark, monkeypatch):
    _assert_task_count_scales_with_rows(
        compute_rater_deviation, _make_ratings(spark, 6000, 300, 200), monkeypatch
    )


def test_user_snapshot_task_size_is_bounded(spark, monkeypatch):
    build_snapshots = partial(
        forecasts._build_snapshots, key="user_id", horizon=90, cutoffs=3, spans=[14]
    )
    _assert_task_count_scales_with_rows(
        build_snapshots, _make_ratings(spark, 6000, 300, 200), monkeypatch
    )


def test_movie_snapshot_task_size_is_bounded(spark, monkeypatch):
    build_snapshots = partial(
        forecasts._build_snapshots, key="movie_id", horizon=28, cutoffs=4, spans=[7]
    )
    _assert_task_count_scales_with_rows(
        build_snapshots, _make_ratings(spark, 6000, 300, 200), monkeypatch
    )


def _assert_ratings_are_not_sorted(spark, store, job):
    """Assert that `job(ratings, titles)` passes `store.replace` a large-catalog join with no sort."""
    titles = spark.range(20_000).selectExpr(
        "id movie_id", "1999d year_of_release", "'A' title"
    )
    replace_patch = patch.object(
        store, "replace", autospec=True, side_effect=store.replace
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), replace_patch as spy:
        job(_make_ratings(spark, 3000, 300, 3), titles)
        joined = spy.call_args_list[0].args[-1]
        assert "Sort" not in get_executed_plan(joined) and joined.count() == 3000
