"""Machine learning jobs that run on the ratings in a data directory.

Models and tables are written to `out_dir`, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.learning import forecasts, scores, segments
from reeltally.operators.votes import USER_MOVIE_KEY
from reeltally.sources.tables import read_table
from reeltally.storage.warehouse import Warehouse


def bias_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores adjusted for user rating bias."""
    return scores.bias_adjusted_scores(read_table(spark, data_dir, "ratings"))


def trust_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores that down-weight users who deviate from the consensus."""
    return scores.trust_weighted_scores(read_table(spark, data_dir, "ratings"))


def user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster active users into six rating segments and save the centroids as `segment_centers`."""
    segmented = segments.segment_users(read_table(spark, data_dir, "ratings"))
    Warehouse(spark, out_dir).replace(
        "segment_centers", segments.describe_segments(segmented)
    )
    return segmented


def predict_rater_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recently active user casts no vote in the next 90 days."""
    return forecasts.predict_churn(read_table(spark, data_dir, "ratings"))


def forecast_movie_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each movie's vote count over the next four weeks."""
    return forecasts.movie_votes(read_table(spark, data_dir, "ratings"))
