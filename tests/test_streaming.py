"""Test each stream against a reference result with shuffled input, late duplicates and failures."""

import os
import random
import shutil
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from reeltally import schemas
from reeltally.cli import main
from reeltally.operators.summary import enrich_ratings, summarize_ratings
from reeltally.sources.tables import read_table
from reeltally.storage.commits import CommitLog
from reeltally.streaming import sessions
from reeltally.streaming.base import read_feed
from reeltally.streaming.charts import DailyVotes, TrendingMovies
from reeltally.streaming.files import FileIngest
from reeltally.streaming.sessions import RatingSessions
from reeltally.streaming.titles import EnrichedRatings, TitleSummary
from tests import awkward, by_hand
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted,
    inject_failure,
    write_files,
)

TABLES = awkward.make_tables()
EVENTS = sorted(
    Row(*schemas.RATING_FEED.names)(*row) for row in set(TABLES["rating_feed"])
)
ATTRIBUTED_EVENTS = [
    e for e in EVENTS if None not in (e.movie_id, e.user_id, e.rating_date)
]
VOTES = [event for event in ATTRIBUTED_EVENTS if event.rating in range(1, 6)]


def _append_events(spark, events, feed_dir):
    events_df = spark.createDataFrame(events, schemas.RATING_FEED)
    events_df.coalesce(1).write.mode("append").parquet(str(feed_dir))


def _replay_with_failures(spark, tmp_path, job_class, *job_args):
    """Replay the feed in three overlapping batches, failing once before and once after a commit."""
    events = random.Random(2).sample(TABLES["rating_feed"], len(TABLES["rating_feed"]))

    def run_job():
        job = job_class(spark, str(tmp_path / "out"), *job_args)
        job.run(read_feed(spark, str(tmp_path / "feed")))
        return job

    for batch, fail_after_commit in ((events[:400], False), (events[300:700], True)):
        _append_events(spark, batch, tmp_path / "feed")
        failure = inject_failure(CommitLog, "seal", after_running=fail_after_commit)
        with failure, pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
        run_job()
    _append_events(spark, events[700:] + events[:50], tmp_path / "feed")
    return run_job()


def _group_by_key(keyed_values):
    groups = defaultdict(list)
    for key, value in keyed_values:
        groups[key].append(value)
    return groups


def _make_rated_events_df(spark):
    return spark.createDataFrame(
        [e for e in EVENTS if e.rating is not None], schemas.RATING_FEED
    )


def _get_latest_events():
    valid_events = [e for e in ATTRIBUTED_EVENTS if e.rating is None or e in VOTES]
    by_movie_user = _group_by_key(((e.movie_id, e.user_id), e) for e in valid_events)
    return [
        max(events, key=lambda e: (e.rating_date, e.event_id))
        for events in by_movie_user.values()
    ]


def test_enriched_ratings(spark, awkward_dir, tmp_path):
    titles = read_table(spark, awkward_dir, "titles")
    job = _replay_with_failures(spark, tmp_path, EnrichedRatings, titles)
    assert collect_sorted(job.result()) == collect_sorted(
        enrich_ratings(_make_rated_events_df(spark), titles).drop("received_at")
    )


def test_title_summary(spark, awkward_dir, tmp_path):
    titles = read_table(spark, awkward_dir, "titles")
    job = _replay_with_failures(spark, tmp_path, TitleSummary, titles)
    assert collect_sorted(job.result()) == collect_sorted(
        summarize_ratings(_make_rated_events_df(spark), titles)
    )


def test_daily_votes_stores_late_votes_separately(spark, tmp_path):
    job = _replay_with_failures(spark, tmp_path, DailyVotes)
    late_votes = [
        v for v in VOTES if v.received_at - v.rating_date > timedelta(hours=24)
    ]
    daily_ratings = _group_by_key(
        ((v.rating_date.date(), v.movie_id), v.rating)
        for v in VOTES
        if v not in late_votes
    )
    expected = [
        (*key, len(ratings), fmean(ratings)) for key, ratings in daily_ratings.items()
    ]
    assert_same_rows(job.result().collect(), expected)
    assert_same_rows(job.late.read().drop("batch").collect(), late_votes)


def test_backfills_count_each_late_vote_once(spark, tmp_path):
    job = DailyVotes(spark, str(tmp_path / "stream-daily-votes"))
    job.backfill()
    for batch, fail_after_commit in ((EVENTS[:500], False), (EVENTS[400:], True)):
        _append_events(spark, batch, tmp_path / "feed")
        job.run(read_feed(spark, str(tmp_path / "feed")))
        with inject_failure(
            CommitLog, "seal", after_running=fail_after_commit
        ), pytest.raises(Stopped):
            job.backfill()
        main(["backfill", "--out", str(tmp_path)])
    daily_votes = _group_by_key(
        ((vote.rating_date.date(), vote.movie_id), vote) for vote in VOTES
    )
    expected = [
        (
            *key,
            len(votes),
            sum(
                vote.received_at - vote.rating_date > timedelta(hours=24)
                for vote in votes
            ),
            fmean(vote.rating for vote in votes),
        )
        for key, votes in daily_votes.items()
    ]
    assert_same_rows(job.with_backfills().collect(), expected)


def test_trending_movies(spark, tmp_path):
    windows = _group_by_key(
        (v.rating_date.date() - timedelta(n), v) for v in VOTES for n in range(7)
    )
    expected = []
    for window_start, votes in windows.items():
        ratings_by_movie = _group_by_key((vote.movie_id, vote.rating) for vote in votes)
        top_movies = sorted(
            ratings_by_movie, key=lambda movie: (-len(ratings_by_movie[movie]), movie)
        )[:10]
        expected += [
            (
                window_start,
                rank,
                movie,
                len(ratings_by_movie[movie]),
                fmean(ratings_by_movie[movie]),
            )
            for rank, movie in enumerate(top_movies, 1)
        ]
    assert_same_rows(
        _replay_with_failures(spark, tmp_path, TrendingMovies).result().collect(),
        expected,
    )


def test_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sessions, "MAX_PUSHED_IDS", 5)
    user_sessions = []
    for vote in sorted(VOTES, key=lambda v: (v.user_id, v.rating_date)):
        prev_vote = user_sessions[-1][-1] if user_sessions else None
        same_user = prev_vote and prev_vote.user_id == vote.user_id
        if not same_user or vote.rating_date - prev_vote.rating_date > timedelta(
            minutes=30
        ):
            user_sessions.append([])
        user_sessions[-1].append(vote)
    expected = [
        (
            votes[0].user_id,
            votes[0].rating_date,
            votes[-1].rating_date,
            len(votes),
            len({vote.movie_id for vote in votes}),
            fmean(vote.rating for vote in votes),
        )
        for votes in user_sessions
    ]
    assert_same_rows(
        _replay_with_failures(spark, tmp_path, RatingSessions).result().collect(),
        expected,
    )


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    lines = TABLES["rating_lines"]
    landing_dir = tmp_path / "landing"
    file_names = sorted({name for name, _, _ in lines})

    def run_job():
        job = FileIngest(spark, str(tmp_path / "out"), str(landing_dir))
        job.run(job.arrivals(files_per_batch=2))
        return job

    for batch, fail_after_commit in ((file_names[3:], False), (file_names[2:3], True)):
        write_files(landing_dir, [line for line in lines if line[0] in batch])
        failure = inject_failure(CommitLog, "seal", after_running=fail_after_commit)
        with failure, pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
    write_files(
        landing_dir,
        [line for line in lines if line[0] in file_names[:2]] + TABLES["title_lines"],
    )
    os.utime(landing_dir / file_names[1], (10**9, 10**9))
    job = run_job()
    assert_same_rows(job.result().collect(), by_hand.get_valid_ratings(lines))
    rejected = job.ingest.rejected().select("file_name", "line_no")
    assert_same_rows(rejected.collect(), by_hand.get_rejected_positions(lines))
