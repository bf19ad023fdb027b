"""Tests for the generic operators against brute-force results, sized to trigger skew handling."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc_nulls_last,
    floor,
    last,
    row_number,
    when,
)
from reeltally.operators.components import connected_components
from reeltally.operators.ranking import add_global_rank
from reeltally.operators.running import add_running_columns
from reeltally.operators.sessions import sessionize
from reeltally.session import session_settings
from reeltally.storage.scratch import materialize
from tests.support import assert_same_rows, collect_sorted

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed_sets():
    """Return values keyed by item and member, skewed by two hot items and five hot members."""
    rng = random.Random(5)
    values_by_item = defaultdict(dict)
    for member in range(-5, 150):
        is_hot_member = member < 0
        items = rng.sample(range(60), 55 if is_hot_member else rng.randint(1, 9))
        for item in items + [
            hot_item for hot_item in (-(2**63), 2**63 - 1) if rng.random() < 0.9
        ]:
            values_by_item[item][member] = rng.choice([0, 1, 5, 127])
    return values_by_item


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    clique = nodes[390:398]
    pair = nodes[398:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [*combinations(clique, 2), pair]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low long, high long"
    )
    expected = [
        (node, min(group)) for group in (chain, star, clique, pair) for node in group
    ]
    assert_same_rows(
        connected_components(materialize(edges_df, "edges")).collect(), expected
    )


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_running_columns_are_independent_of_chunking(spark):
    df = spark.range(600).select(
        "id",
        (col("id") % 3).alias("key"),
        floor(col("id") / 20).alias("chunk"),
        when(col("id") % 47 == 30, col("id")).alias("value"),
    )
    has_value = col("value").isNotNull()
    previous_cols = {"last": col("value")}
    count_cols = {"n": has_value}
    actual_df = add_running_columns(
        df, ["key"], ["chunk"], ["id"], previous_cols, count_cols
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*", last("value", True).over(preceding), count("value").over(window)
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_global_rank_matches_row_number_across_range_partitions(spark):
    df = spark.range(2000).withColumn(
        "score", when(col("id") % 3 > 0, F.hash("id") % 50)
    )
    order_by = [desc_nulls_last("score"), asc("id")]
    with session_settings(spark, NO_COALESCE):
        actual = collect_sorted(add_global_rank(df, order_by))
    assert actual == collect_sorted(
        df.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def test_sessionize_splits_only_when_inactivity_gap_is_exceeded(spark):
    start = datetime(1969, 12, 31, 22, 50)
    offsets = [timedelta(minutes=m) for m in (0, 0, 30, 60)]
    offsets.append(timedelta(minutes=90, microseconds=1))
    votes_df = spark.createDataFrame(
        [(i % 2, 1, 4, start + offset) for i, offset in enumerate(offsets)],
        "movie_id long, user_id long, rating long, rating_date timestamp_ntz",
    )
    assert collect_sorted(sessionize(votes_df)) == [
        (1, start, start + offsets[3], 4, 2, 4.0),
        (1, start + offsets[4], start + offsets[4], 1, 1, 4.0),
    ]
