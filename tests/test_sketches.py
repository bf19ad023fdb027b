"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql.functions import col, floor

from reeltally.operators.plain_sql import JOINED_RATINGS, MOVIE_DECADES, VALID_VOTES
from reeltally.sketches import distributions, queries, raters
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_counts_are_close(estimate_exact_pairs):
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in estimate_exact_pairs
    ]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(error > max(0.05 * exact, 2) for error, exact in errors) <= 0.01 * len(
        errors
    )


def _group_sql_results(statement, data_dir):
    groups = defaultdict(list)
    for *key, value in run_sql(statement, data_dir)[1]:
        groups[tuple(key)].append(value)
    return groups


def test_title_reach(spark, data_dir):
    users = _group_sql_results(
        f"WITH {JOINED_RATINGS} SELECT title, year_of_release, user_id FROM joined "
        "WHERE rating IS NOT NULL",
        data_dir,
    )
    actual = {
        row[:2]: row for row in queries.approx_title_reach(spark, data_dir).collect()
    }
    assert {k: row.votes_number for k, row in actual.items()} == {
        k: len(users[k]) for k in users
    }
    _assert_counts_are_close(
        (actual[k].raters, len(set(users[k]) - {None})) for k in users
    )


def test_active_raters(spark, data_dir):
    users = _group_sql_results(
        "SELECT CAST(rating_date AS DATE), user_id FROM ratings "
        "WHERE rating_date IS NOT NULL AND user_id IS NOT NULL",
        data_dir,
    )
    actual = queries.approx_active_raters(spark, data_dir).collect()
    assert sorted(row[:1] for row in actual) == sorted(users)

    def count_distinct_users(day, window_days):
        return len(
            {
                u
                for lag in range(window_days)
                for u in users.get((day - timedelta(lag),), [])
            }
        )

    _assert_counts_are_close(
        (estimate, count_distinct_users(row.rating_day, window_days))
        for row in actual
        for estimate, window_days in zip(row[1:], (1, 7, 30))
    )


def test_audience_overlap(spark, data_dir):
    users = _group_sql_results(
        f"WITH {MOVIE_DECADES} SELECT decade, user_id FROM ratings JOIN decades USING (movie_id) "
        "WHERE user_id IS NOT NULL",
        data_dir,
    )
    actual = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        a + b for a, b in combinations(sorted(users), 2)
    ]
    for decade_a, decade_b, union_size, overlap_size in actual:
        a, b = set(users[decade_a,]), set(users[decade_b,])
        tolerance = max(0.05 * len(a | b), 2)
        assert (
            abs(union_size - len(a | b)) <= tolerance
            and abs(overlap_size - len(a & b)) <= tolerance
        )
        assert 0 <= overlap_size <= union_size


def test_audience_overlap_beyond_sketch_capacity(spark):
    ratings_df = spark.range(400_000).select(
        (col("id") % 2).alias("movie_id"),
        (floor(col("id") / 2) + col("id") % 2 * 150_000).alias("user_id"),
    )
    titles_df = spark.createDataFrame(
        [(0, 1990.0, "a"), (1, 2000.0, "b")],
        "movie_id long, year_of_release double, title string",
    )
    (row,) = raters.estimate_audience_overlap(ratings_df, titles_df).collect()
    assert row[2:] == pytest.approx((350_000, 50_000), abs=0.05 * 350_000)


def test_vote_quantiles(spark, data_dir):
    by_user = _group_sql_results(
        f"WITH {VALID_VOTES} SELECT user_id, rating FROM valid", data_dir
    )
    by_movie = _group_sql_results(
        f"WITH {VALID_VOTES} SELECT movie_id, rating FROM valid", data_dir
    )
    values_by_metric = {
        "user_votes": sorted(map(len, by_user.values())),
        "movie_votes": sorted(map(len, by_movie.values())),
        "movie_mean": sorted(map(fmean, by_movie.values())),
    }
    actual = queries.approx_vote_quantiles(spark, data_dir).collect()
    assert len(actual) == (21 if by_user else 0)
    for metric, pct, population, estimate in actual:
        values = values_by_metric[metric]
        min_rank = bisect_left(values, estimate - 1e-9) + 1
        max_rank = bisect_right(values, estimate + 1e-9)
        tolerance = population / 1000 + 1
        assert population == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= population * pct / 100 <= max_rank + tolerance


def test_heavy_hitter_movies(spark, data_dir):
    _, exact_counts = run_sql(
        "SELECT shard, movie_id, count(*), sum(count(*)) OVER (PARTITION BY shard) FROM ratings "
        "WHERE movie_id IS NOT NULL GROUP BY shard, movie_id",
        data_dir,
    )
    actual = {
        row[:2]: row for row in queries.approx_heavy_movies(spark, data_dir).collect()
    }
    for shard, movie_id, movie_rows, shard_rows in exact_counts:
        if row := actual.pop((shard, movie_id), None):
            assert row.shard_rows == shard_rows and movie_rows >= 0.001 * shard_rows
            assert abs(row.estimated_rows - movie_rows) <= 0.001 * shard_rows
        else:
            assert movie_rows <= 0.002 * shard_rows
    assert not actual


def test_heavy_hitter_movies_beyond_sketch_capacity(spark):
    movie_expr = "CASE WHEN id % 10000 < 21 THEN -1 WHEN id % 10000 < 30 THEN -2 ELSE id END AS movie_id"
    ratings_df = spark.range(0, 1_000_000, 1, 12).selectExpr("1 AS shard", movie_expr)
    (row,) = distributions.find_heavy_hitter_movies(ratings_df).collect()
    assert row == (1, -1, pytest.approx(2100, abs=1000), 1_000_000)
