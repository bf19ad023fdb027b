"""Test reports, checks and scores against hand-computed results on small tables.

The cases cover ties, nulls and exact thresholds. Expected rows are derived without SQL.
"""

from datetime import date, datetime, timedelta
from math import nan, sqrt

import pytest

from reeltally.audiences import queries as audiences
from reeltally.learning import queries as learning
from reeltally.reports import queries as reports
from tests.support import assert_same_rows, write_tables

NEW_YEAR = datetime(2024, 1, 1)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def at(day: float | None) -> datetime | None:
    return None if day is None else NEW_YEAR + timedelta(days=day)


def make_vote(movie, user, rating, day=0, shard=1) -> tuple:
    return movie, user, rating, at(day), shard


def likes(movie: int, users) -> list[tuple]:
    return [make_vote(movie, user, 5) for user in users]


@pytest.fixture
def check(spark, tmp_path):
    """Provide `check(query, expected, **tables)`; omit tables to reuse the previous call's."""

    def assert_query_result(query, expected, **tables):
        if tables:
            write_tables(tmp_path, **tables)
        assert_same_rows(query(spark, str(tmp_path)).collect(), expected)

    return assert_query_result


# Movies 1 and 2 share a title, 3 is duplicated, 4 has no title, 5 no year, 6 only a null rating.
MESSY_TABLES = {
    "titles": [
        (1, 1999.0, "Harbor"),
        (2, 1999.9, "Harbor"),
        *[(3, 2001.0, "Harbor")] * 2,
        (4, -15.0, None),
        (5, nan, "old HARBOR"),
        (6, 1990.0, "Silent"),
        (7, 1990.0, "Unseen"),
        (None, 1990.0, "Harbor"),
    ],
    "ratings": [
        make_vote(1, 1, 5),
        make_vote(2, 1, 2),
        make_vote(2, None, 2, day=None),
        make_vote(3, 2, 3, day=31),
        *[make_vote(4, 2, rating) for rating in (0, 6, 3)],
        make_vote(5, 3, 4, shard=2),
        make_vote(6, 3, None, shard=2),
        make_vote(8, 3, 1, shard=2),
        make_vote(None, 3, 1, shard=2),
    ],
}


def test_dashboard_reports(check):
    harbor_1999 = ("Harbor", 1999, 1990, 3.0, 3)
    untitled = (None, -15, -10, 3.0, 3)
    harbor_2001 = ("Harbor", 2001, 2000, 3.0, 2)
    check(
        reports.title_summary,
        [harbor_1999, untitled, harbor_2001, ("Silent", 1990, 1990, None, 0)],
        **MESSY_TABLES
    )
    for ranking_query in (reports.top_rated_titles, reports.most_voted_titles):
        check(ranking_query, [(1, *harbor_1999), (2, *untitled), (3, *harbor_2001)])
    check(
        reports.title_rating_distribution,
        [
            ("Harbor", 1999, 3, 0, 2, 0, 0, 1, 2.0, sqrt(2)),
            ("Harbor", 2001, 2, 0, 0, 2, 0, 0, 3.0, 0.0),
            (None, -15, 1, 0, 0, 1, 0, 0, 3.0, 0.0),
        ],
    )
    check(
        reports.decade_rollup,
        [
            ("year", -10, -15, 1, 1, 3, 3.0),
            ("year", 1990, 1990, 1, 1, 0, None),
            ("year", 1990, 1999, 2, 1, 3, 3.0),
            ("year", 2000, 2001, 1, 1, 2, 3.0),
            ("decade", -10, None, 1, 1, 3, 3.0),
            ("decade", 1990, None, 3, 2, 3, 3.0),
            ("decade", 2000, None, 1, 1, 2, 3.0),
            ("all", None, None, 5, 3, 8, 3.0),
        ],
    )
    check(
        reports.rating_by_movie_age,
        [(25, 2, 2, 3.5), (23, 1, 2, 3.0), (2039, 1, 3, 3.0)],
    )
    check(
        reports.title_drilldown,
        [
            (1, JANUARY, "Harbor", 1, 5.0),
            (2, JANUARY, "Harbor", 1, 2.0),
            (3, FEBRUARY, "Harbor", 1, 3.0),
            (5, JANUARY, "old HARBOR", 1, 4.0),
        ],
    )


def test_vote_thresholds_and_series(check):
    titles = [(1, 1991.0, " Saga : One"), (2, 1995.0, "Saga"), (3, 1995.0, "saga: Two")]
    ratings = (
        [make_vote(1, 1, 4)] * 25 + [make_vote(2, 1, 2)] * 24 + [make_vote(3, 1, 2)]
    )
    top_title = (1990, 1, " Saga : One", 1991, 4.0, 25)
    check(reports.top_titles_per_decade, [top_title], titles=titles, ratings=ratings)
    check(reports.series_summary, [("Saga", 2, 1991, 1995, 49, 3.02)])
    check(
        reports.weighted_title_ranking,
        [
            (" Saga : One", 1991, 25, 3.5, 1),
            ("saga: Two", 1995, 1, 77 / 26, 2),
            ("Saga", 1995, 24, 123 / 49, 3),
        ],
    )


def test_time_series_reports(check):
    ratings = [
        make_vote(1, 1, 5),
        make_vote(1, 1, 3, 29),
        make_vote(1, 1, 1, 30),
        make_vote(2, 2, 4),
        make_vote(3, 2, 4),
    ]
    ratings += [
        make_vote(2, 1, 2, 60),
        make_vote(2, 3, 6, 61),
        make_vote(2, None, 3, 61),
    ]
    check(
        reports.monthly_rating_activity,
        [
            (JANUARY, 5, 2, 2, 3, 3.4, None),
            (FEBRUARY, 0, 0, 0, 0, None, -5),
            (MARCH, 1, 1, 0, 1, 2.0, 1),
        ],
        ratings=ratings,
        titles=[(2, 2005.0, "B"), (2, 1995.0, "B"), (3, 1985.0, "C")],
    )
    retention = [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 2, 0, 0.0),
        (JANUARY, 2, 2, 1, 0.5),
    ]
    check(reports.user_cohort_retention, retention)
    january_rows = [
        (JANUARY, 1, 1, 3, 3.0),
        (JANUARY, 2, 2, 1, 4.0),
        (JANUARY, 3, 3, 1, 4.0),
    ]
    check(
        reports.monthly_movie_chart,
        [(*row, None) for row in [*january_rows, (MARCH, 1, 2, 1, 2.0)]],
    )
    check(
        reports.movie_rating_trend,
        [
            (1, JANUARY, 1, 1, 5.0, 1, 5.0),
            (1, date(2024, 1, 30), 1, 2, 4.0, 2, 4.0),
            (1, date(2024, 1, 31), 1, 3, 3.0, 2, 2.0),
            (2, JANUARY, 1, 1, 4.0, 1, 4.0),
            (2, MARCH, 1, 2, 3.0, 1, 2.0),
            (3, JANUARY, 1, 1, 4.0, 1, 4.0),
        ],
    )
    check(
        reports.user_profiles,
        [
            (1, 4, 2, 2.75, JANUARY, MARCH, 4, 2, 1990),
            (2, 2, 2, 4.0, JANUARY, JANUARY, 1, 1, 1980),
        ],
    )


def test_burst_requires_ten_votes_and_ten_times_daily_mean(check):
    ratings = [make_vote(movie, 1, 5, 28) for movie in (1, 2, 3)] * 10 + [
        make_vote(4, 1, 5)
    ] * 9
    ratings += [
        make_vote(movie, 1, 1, day) for movie in (1, 2) for day in range(-1, 28)
    ]
    ratings += [make_vote(2, 1, 1)]
    burst_date = date(2024, 1, 29)
    bursts = [(1, burst_date, 10, 28, 5.0, 1.0), (3, burst_date, 10, 0, 5.0, None)]
    check(reports.rating_bursts, bursts, ratings=ratings)


def test_deviation_requires_ten_comparable_votes(check):
    ratings = [make_vote(movie, 1, 1) for movie in range(11)] + [
        make_vote(0, 1, 5, day=-1)
    ]
    ratings += [make_vote(movie, 2, 3) for movie in range(9)] + [
        make_vote(9, 3, 4),
        make_vote(9, 3, 5),
    ]
    check(reports.rater_deviation, [(1, 10, 2.2, True)], ratings=ratings)


def test_similar_movies_require_ten_raters_and_positive_covariance(check):
    ratings_by_movie = {
        1: [1] * 5 + [5] * 5,
        2: [1] * 6 + [5] * 4,
        3: [3] * 10,
        4: [5] * 5 + [1] * 5,
    }
    ratings_by_movie[5] = ratings_by_movie[1][:9]
    ratings = [
        make_vote(movie, *user_rating)
        for movie, values in ratings_by_movie.items()
        for user_rating in enumerate(values)
    ]
    similar_pairs = [(1, 1, 2, 10, sqrt(2 / 3)), (2, 1, 1, 10, sqrt(2 / 3))]
    check(audiences.similar_movies, similar_pairs, ratings=ratings)


def test_iterative_scores_match_recurrence_relations(check):
    centrality = 1.0
    for _ in range(5):
        centrality = 0.15 + 0.85 * 2 * (0.15 + 0.85 * centrality / 2)
    ratings = likes(1, [1, 2]) + [make_vote(2, 3, 2), make_vote(2, 3, 5, day=None)]
    check(
        audiences.movie_centrality, [(1, 2, centrality), (2, 1, 1.0)], ratings=ratings
    )

    def compute_adjusted_score(num_votes: int, residual: float) -> float:
        user_bias = 0.0
        for _ in range(10):
            movie_bias = num_votes * (residual - user_bias) / (num_votes + 25)
            user_bias = (residual - movie_bias) / 11
        return 4 + movie_bias

    scores = [
        (1, 2, 5.0, compute_adjusted_score(2, 1)),
        (2, 1, 2.0, compute_adjusted_score(1, -2)),
    ]
    check(learning.bias_adjusted_scores, scores)

    score = 4.0
    for _ in range(4):
        high_rating_weight = 1 / (1 + (5 - score) ** 2)
        low_rating_weight = 1 / (1 + (2 - score) ** 2)
        score = (10 * high_rating_weight + 2 * low_rating_weight) / (
            2 * high_rating_weight + low_rating_weight
        )
    ratings = likes(1, [1, 2]) + [make_vote(1, 3, 2)]
    check(learning.trust_weighted_scores, [(1, 3, 4.0, score)], ratings=ratings)


def test_remake_is_compared_to_latest_prior_release_with_votes(check):
    releases = [(year, "Harbor") for year in (1950.0, 1970.0, 1990.0, 1990.0, 2010.0)]
    unmatched_releases = [
        (1960.0, None),
        (1980.0, None),
        (2000.0, "harbor"),
        (nan, "Harbor"),
    ]
    check(
        reports.remake_comparison,
        [
            ("Harbor", 1990, 2.5, 2, 1950, 5.0, 1),
            ("Harbor", 2010, 1.0, 1, 1990, 2.5, 2),
        ],
        titles=[
            (movie, *title) for movie, title in enumerate(releases + unmatched_releases)
        ],
        ratings=[
            make_vote(movie, 1, rating)
            for movie, rating in enumerate([5, None, 2, 3, 1, *[4] * 4])
        ],
    )
