"""Tests that packed shuffles, which avoid fully sorting large tables, match plain shuffles."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from reeltally.kernels import parcels as kernel
from reeltally.learning import forecasts
from reeltally.operators import parcels
from reeltally.operators.summary import enrich_ratings
from reeltally.operators.votes import get_latest_votes
from reeltally.session import session_settings
from reeltally.sources.tables import read_table
from reeltally.storage.files import FileSystemClient
from reeltally.storage.warehouse import Warehouse
from tests.support import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def ratings(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ratings")


@pytest.fixture
def packing(spark, monkeypatch):
    """Force multi-batch packed shuffles even for small tables, and spy on the packing calls."""
    monkeypatch.setattr(parcels, "MIN_ROWS", 0)
    monkeypatch.setattr(parcels, "FEW_ROWS", 0)
    monkeypatch.setattr(kernel, "SLAB_BYTES", 2000)
    monkeypatch.setattr(kernel, "ROWS_PER_BATCH", 30)
    with (
        session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}),
        patch.object(parcels, "_packed", side_effect=parcels._packed) as spy,
    ):
        yield spy


def _assert_packed_shuffle_matches_plain(job, pack_spy, column: str):
    """Assert that the job packs a DataFrame with `column` and matches the plain shuffle result."""
    with patch.object(parcels, "MAX_ROWS", 0):
        expected = job().collect()
    assert expected and not pack_spy.called
    assert_same_rows(job().collect(), expected)
    assert any(column in call.args[0].columns for call in pack_spy.call_args_list)


def test_packed_votes_use_under_five_bytes_per_row():
    rng, n_rows = np.random.default_rng(1), 100_000
    user_ids = rng.integers(0, 10**7, n_rows)
    scores = rng.integers(1, 6, n_rows)
    votes = pa.table(
        {"movie_id": np.arange(n_rows) // 100, "user_id": user_ids, "rating": scores}
    )
    packed = kernel.pack_table(votes, user_ids % 20)
    assert packed.nbytes < 5 * n_rows
    unpacked = pa.Table.from_batches(kernel.unpack(packed.to_batches()))
    assert unpacked == votes.take(np.argsort(user_ids % 20, kind="stable"))


def test_latest_votes_use_packed_shuffle(ratings, packing):
    _assert_packed_shuffle_matches_plain(
        partial(get_latest_votes, ratings), packing, "winner"
    )


def test_daily_vote_counts_use_packed_shuffle(ratings, packing):
    build_snapshots = partial(
        forecasts._build_snapshots, ratings, "movie_id", 28, cutoffs=4, spans=[7]
    )
    _assert_packed_shuffle_matches_plain(build_snapshots, packing, "day")


def test_ratings_titles_join_uses_packed_shuffle(spark, awkward_dir, ratings, packing):
    titles_df = read_table(spark, awkward_dir, "titles")
    _assert_packed_shuffle_matches_plain(
        partial(enrich_ratings, ratings, titles_df.union(titles_df)), packing, "title"
    )


def test_stored_ratings_use_under_six_bytes_per_row(spark):
    ratings_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id div 100 AS movie_id",
        "pmod(xxhash64(id), 10000000) AS user_id",
        "1L + pmod(hash(id), 5) AS rating",
        "timestamp_ntz '2024-01-01' AS rating_date",
    )
    warehouse = Warehouse(spark)
    assert ratings_df.exceptAll(warehouse.replace("ratings", ratings_df)).isEmpty()
    assert FileSystemClient(spark).size(warehouse.path("ratings")) < 6 * 100_000
