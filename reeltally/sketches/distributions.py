"""Rating distributions: percentiles for choosing thresholds, and heavy hitters that cause skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from reeltally.operators.votes import filter_valid_votes
from reeltally.sketches.merging import build_partial_sketches

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# A percentile's relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 10_000
# Counters per potential heavy hitter; limits the count error to about a tenth of the share threshold.
_COUNTERS_PER_MOVIE = 10


def estimate_vote_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of votes per user, votes per movie and mean rating per movie."""
    votes = filter_valid_votes(ratings)
    user_stats = votes.groupBy("user_id").agg(
        count("*").cast("double").alias("user_votes")
    )
    movie_stats = votes.groupBy("movie_id").agg(
        count("*").cast("double").alias("movie_votes"),
        avg("rating").alias("movie_mean"),
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _ACCURACY
    )
    return (
        user_stats.unpivot([], ["user_votes"], "metric", "value")
        .unionByName(
            movie_stats.unpivot([], ["movie_votes", "movie_mean"], "metric", "value")
        )
        .groupBy("metric")
        .agg(count("*").alias("population"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select("metric", "population", inline(arrays_zip("pct", "estimate")))
        .select("metric", "pct", "population", "estimate")
    )


def find_heavy_hitter_movies(ratings: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all movies with more than `share` of their shard's rows, and none below `share / 2`.

    Runs in a single pass with one fixed-size frequent-items sketch per shard.
    """
    top_k = math.ceil(2 / share)
    num_counters = lit(top_k * _COUNTERS_PER_MOVIE)
    sketch = call_function("approx_top_k_accumulate", col("movie_id"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_movies = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    # Use the midpoint of the two bounds so that estimation error cannot violate either one.
    threshold = 0.75 * share * col("shard_rows")
    movies = ratings.filter(col("movie_id").isNotNull()).select("shard", "movie_id")
    return (
        build_partial_sketches(
            movies, "shard", sketch.alias("sketch"), count("*").alias("rows")
        )
        .groupBy("shard")
        .agg(top_movies.alias("leaders"), F.sum("rows").alias("shard_rows"))
        .select(
            "shard", inline("leaders").alias("movie_id", "estimated_rows"), "shard_rows"
        )
        .filter(col("estimated_rows") >= threshold)
    )
