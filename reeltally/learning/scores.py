"""Movie scores that adjust the mean rating for user bias and reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reeltally.functions.numbers import clamp
from reeltally.operators.vote_matrix import VoteMatrix
from reeltally.operators.votes import materialize_latest_votes
from reeltally.storage.scratch import iterate, materialize


def _compute_unadjusted_scores(matrix: VoteMatrix) -> DataFrame:
    aggregates = [count("*").alias("votes"), avg("rating").alias("mean_rating")]
    return materialize(
        matrix.votes.groupBy("movie_id").agg(*aggregates), "plain-scores"
    )


def bias_adjusted_scores(
    ratings: DataFrame,
    iterations: int = 10,
    movie_damping: int = 25,
    user_damping: int = 10,
) -> DataFrame:
    """Compute each movie's rating adjusted for user bias.

    A rating is modeled as the global mean plus a movie bias and a user bias. Each iteration refits
    the movie biases; damping shrinks estimates based on few votes toward zero.
    """
    with VoteMatrix(materialize_latest_votes(ratings)) as matrix:
        unadjusted = _compute_unadjusted_scores(matrix)
        votes = col("votes")
        (global_mean,) = unadjusted.select(
            F.sum(votes * col("mean_rating")) / F.sum(votes)
        ).first()
        global_mean = lit(global_mean).cast("double")

        def fit_bias(other_bias: Column, damping: int) -> Column:
            residual = col("rating") - global_mean - other_bias
            return (F.sum(residual) / (count("*") + damping)).alias("offset")

        def update_biases(movies: DataFrame) -> DataFrame:
            user_bias = fit_bias(col("offset"), user_damping)
            return matrix.round_trip(
                movies, user_bias, fit_bias(col("offset"), movie_damping)
            )

        initial_bias = (
            votes * (col("mean_rating") - global_mean) / (votes + movie_damping)
        )
        biases = iterate(
            update_biases,
            unadjusted.select("movie_id", initial_bias.alias("offset")),
            iterations - 1,
        )
    adjusted = biases.select(
        "movie_id", (global_mean + col("offset")).alias("adjusted_rating")
    )
    return unadjusted.join(adjusted, "movie_id")


def trust_weighted_scores(ratings: DataFrame, iterations: int = 5) -> DataFrame:
    """Compute each movie's mean rating, down-weighting users who deviate from the consensus.

    A user's weight is 1 / (1 + their mean squared error against the previous iteration's scores).
    """
    residual = col("rating") - col("trusted_rating")
    weight = (1 / (1 + avg(residual * residual))).alias("weight")
    weighted_mean = F.sum(col("weight") * col("rating")) / F.sum("weight")
    # Clamp so floating-point error cannot push a movie with only five-star votes above five.
    score = clamp(weighted_mean, F.min("rating"), F.max("rating")).alias(
        "trusted_rating"
    )
    with VoteMatrix(materialize_latest_votes(ratings)) as matrix:

        def update_scores(movies: DataFrame) -> DataFrame:
            return matrix.round_trip(movies, weight, score)

        unadjusted = _compute_unadjusted_scores(matrix)
        initial_scores = unadjusted.select(
            "movie_id", col("mean_rating").alias("trusted_rating")
        )
        return unadjusted.join(
            iterate(update_scores, initial_scores, iterations - 1), "movie_id"
        )
