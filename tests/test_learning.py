"""Tests for the ML models: output structure on every dataset and accuracy on held-out votes."""

from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from reeltally import schemas
from reeltally.learning import forecasts, queries
from reeltally.operators.plain_sql import CURRENT_VOTES, VALID_VOTES
from reeltally.sources.tables import read_table
from reeltally.storage.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_same_rows, run_sql

# Accuracy is only evaluated on results with at least this many rows.
LARGE_LIMIT = 500


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@cache
def _train_test_split(data_dir):
    """Return the training and held-out votes as (user, movie, rating) tuples."""
    _, votes = run_sql(
        f"""WITH {CURRENT_VOTES}
        SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY user_id) >= 10
               AND row_number() OVER (PARTITION BY user_id
                                      ORDER BY rating_date DESC, movie_id DESC) = 1
        FROM latest""",
        data_dir,
    )
    return [vote[:3] for vote in votes if not vote[3]], [
        vote[:3] for vote in votes if vote[3]
    ]


def _rms(errors):
    return np.sqrt(np.mean(np.square(list(errors))))


def _fit_ridge_vectors(votes, fixed_factors, mean, penalties):
    """Fit a ridge regression per ID in column 0 of `votes`, given `fixed_factors` for column 1."""
    factors = {}
    for entity_id, group in pd.DataFrame(votes).groupby(0):
        inputs = np.array([fixed_factors[other_id] for other_id in group[1]])
        targets = group[2].to_numpy() - mean - inputs[:, 0]
        inputs[:, 0] = 1
        factors[entity_id] = np.linalg.solve(
            inputs.T @ inputs + np.diag(penalties), inputs.T @ targets
        )
    return factors


def _assert_leading_directions(actual, votes):
    matrix = pd.DataFrame(votes).pivot(index=0, columns=1, values=2)
    assert {row.movie_id: row.votes for row in actual} == matrix.count().to_dict()
    centered = (matrix - 3).fillna(0).to_numpy()
    components = np.array([row.factors for row in sorted(actual)])
    singular_values = np.sqrt(
        np.linalg.eigvalsh(centered.T @ centered)[::-1][:8].clip(0)
    )
    rank = int(np.sum(singular_values > 1e-5))
    assert np.allclose(
        components.T @ components, np.diag(np.arange(8) < rank), atol=1e-3
    )
    projection_norms = np.linalg.norm(centered @ components, axis=0)
    assert np.allclose(projection_norms[:rank], singular_values[:rank], rtol=0.01)


def _to_ratings_df(spark, votes):
    rows = [
        (movie, user, rating, datetime(2024, 1, 1), 1) for user, movie, rating in votes
    ]
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_user_segments_have_low_variance_and_centroids_are_saved(
    spark, data_dir, tmp_path
):
    segments_df = queries.user_segments(spark, data_dir, str(tmp_path))
    shares = ", ".join(
        f"avg(CAST(rating = {n} AS INT)) AS share_{n}" for n in range(1, 6)
    )
    assert_matches_sql(
        segments_df.drop("segment"),
        f"""WITH {CURRENT_VOTES}
            SELECT user_id, {shares} FROM latest GROUP BY 1 HAVING count(*) >= 10""",
        data_dir,
    )
    users_pdf = segments_df.drop("user_id").toPandas().set_index("segment")
    groups = users_pdf.groupby("segment")
    centroids = [
        (int(key), len(group), *group.mean().tolist()) for key, group in groups
    ]
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).read("segment_centers").collect(), centroids
    )
    if len(users_pdf) >= LARGE_LIMIT:
        points = users_pdf.to_numpy()
        within_cluster_sse = np.square(
            points - groups.transform("mean").to_numpy()
        ).sum()
        assert set(users_pdf.index) == set(range(6))
        assert (
            within_cluster_sse <= 0.45 * np.square(points - points.mean(axis=0)).sum()
        )


def _get_votes_with_age(horizon):
    """Return SQL for valid votes with their `age` in days, `horizon` days before the last vote."""
    return f"""WITH {VALID_VOTES}
        SELECT *, max(rating_day) OVER () - rating_day - {horizon} AS age FROM valid"""


def test_churn_probabilities_rank_churned_users_higher(spark, data_dir):
    predictions_df = queries.predict_rater_churn(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("churn_probability"),
        f"""SELECT user_id, count(*) FILTER (age BETWEEN 0 AND 89) AS recent_votes,
                   min(age) >= 0 AS churned
            FROM ({_get_votes_with_age(90)}) GROUP BY user_id HAVING recent_votes > 0""",
        data_dir,
    )
    pdf = predictions_df.toPandas()
    assert pdf.churn_probability.between(0, 1).all()
    if len(pdf) >= LARGE_LIMIT:
        n_churned = pdf.churned.sum()
        u_statistic = (
            pdf.churn_probability.rank()[pdf.churned].sum()
            - n_churned * (n_churned + 1) / 2
        )
        assert u_statistic / (n_churned * (len(pdf) - n_churned)) >= 0.65


def test_vote_forecast_beats_naive_baseline(spark, data_dir):
    forecast_df = queries.forecast_movie_votes(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_votes"),
        f"""SELECT movie_id, count(*) FILTER (age BETWEEN 0 AND 27) AS previous_votes,
                   count(*) FILTER (age < 0) AS actual_votes
            FROM ({_get_votes_with_age(28)}) GROUP BY movie_id HAVING max(age) >= 0""",
        data_dir,
    )
    rows = forecast_df.collect()
    assert all(0 <= row.forecast_votes < np.inf for row in rows)
    if len(rows) >= LARGE_LIMIT:
        previous, actual, forecast = np.log1p([row[1:] for row in rows]).T
        assert _rms(forecast - actual) <= 0.95 * _rms(previous - actual)


@pytest.mark.parametrize(
    ("forecast", "horizon"),
    [(forecasts.predict_churn, 90), (forecasts.movie_votes, 28)],
)
def test_votes_after_cutoff_do_not_leak_into_forecast(
    spark, small_dir, forecast, horizon
):
    ratings_df = read_table(spark, small_dir, "ratings")
    day = col("rating_date").cast("date")
    last_day = run_sql(
        f"WITH {VALID_VOTES} SELECT max(rating_day) FROM valid", small_dir
    )[1][0][0]
    filtered_df = ratings_df.where(
        (day <= last_day - timedelta(horizon)) | (day == last_day)
    )
    expected, actual = (
        {r[0]: r[-1] for r in forecast(df).collect()}
        for df in (ratings_df, filtered_df)
    )
    assert actual == pytest.approx(expected, abs=1e-6)
