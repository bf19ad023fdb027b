"""Movie similarity, clustering and centrality based on audience overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, desc, explode, sqrt

from reeltally.functions.numbers import quantize_score, ceil_fraction
from reeltally.operators.components import connected_components
from reeltally.operators.joins import prepare_skew_join
from reeltally.operators.overlap import both_ways, overlaps
from reeltally.operators.ranking import get_top_n_per_group
from reeltally.operators.vote_matrix import VoteMatrix
from reeltally.operators.votes import (
    get_liked_pairs,
    get_rated_pairs,
    materialize_latest_votes,
)
from reeltally.storage.scratch import iterate, materialize


def similar_movies(
    ratings: DataFrame, top_n: int = 10, min_shared: int = 10
) -> DataFrame:
    """Return each movie's most similar movies by Pearson correlation over their shared raters."""
    pairs = overlaps(
        materialize_latest_votes(ratings),
        "movie_id",
        "user_id",
        min_shared,
        value="rating",
    )
    # Use exact integer arithmetic so that a zero covariance is never mistaken for a positive one.
    n, sum_a, sum_b = (
        col(name).cast("decimal(18,0)") for name in ("shared", "sum_a", "sum_b")
    )
    covariance = n * col("products") - sum_a * sum_b
    variance_a = (n * col("squares_a") - sum_a * sum_a).cast("double")
    variance_b = (n * col("squares_b") - sum_b * sum_b).cast("double")
    correlated = pairs.filter(covariance > 0).select(
        "item_a",
        "item_b",
        col("shared").alias("shared_raters"),
        (covariance.cast("double") / sqrt(variance_a * variance_b)).alias("similarity"),
    )
    detail_columns = ["similar_movie_id", "shared_raters", "similarity"]
    order_by = [
        quantize_score("similarity").desc(),
        desc("shared_raters"),
        asc("similar_movie_id"),
    ]
    ranked = get_top_n_per_group(
        both_ways(correlated, "movie_id", *detail_columns),
        ["movie_id"],
        order_by,
        top_n,
    )
    return ranked.select("movie_id", "place", *detail_columns)


def movie_families(
    ratings: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Cluster movies into connected components, linking pairs with high audience overlap."""
    audiences = materialize(get_rated_pairs(ratings), "audiences")
    edges = materialize(
        overlaps(audiences, "movie_id", "user_id", min_shared, min_jaccard)
        .withColumn("either", col("size_a") + col("size_b") - col("shared"))
        .filter(col("shared") >= ceil_fraction("either", min_jaccard))
        .select(col("item_a").alias("low"), col("item_b").alias("high")),
        "links",
    )
    components = connected_components(edges).toDF("movie_id", "family_id")
    component_sizes = components.groupBy("family_id").agg(
        count("*").alias("family_size")
    )
    degrees = (
        edges.select(explode(array("low", "high")).alias("movie_id"))
        .groupBy("movie_id")
        .agg(count("*").alias("links"))
    )
    return (
        components.join(prepare_skew_join(component_sizes), "family_id")
        .join(degrees, "movie_id")
        .select("movie_id", "family_id", "family_size", "links")
    )


def movie_centrality(
    ratings: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute movie PageRank on the bipartite user-movie graph of likes, for `steps` iterations.

    Movie ranks depend only on the previous iteration's user ranks, and vice versa. Only the
    alternating sequence that ends in the final movie ranks is computed, which halves the work.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be a positive even number")
    degree = count("*")
    rank = (1 - damping) + damping * F.sum("outflow")
    contribution = (rank / degree).alias("outflow")
    with VoteMatrix(materialize(get_liked_pairs(ratings), "likes")) as matrix:

        def run_two_steps(movie_ranks: DataFrame) -> DataFrame:
            movie_aggs = [degree.alias("fans"), rank.alias("centrality"), contribution]
            return matrix.round_trip(movie_ranks, contribution, *movie_aggs)

        initial_state = matrix.votes.groupBy("movie_id").agg(
            (1 / degree).alias("outflow")
        )
        return iterate(run_two_steps, initial_state, steps // 2).drop("outflow")
