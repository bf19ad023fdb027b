"""User segmentation by rating distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from reeltally.operators.votes import VALID_RATINGS, get_latest_votes
from reeltally.storage.scratch import materialize

SHARE_COLUMNS = [f"share_{star}" for star in VALID_RATINGS]

_SEED = 1


def segment_users(
    ratings: DataFrame, num_segments: int = 6, min_votes: int = 10
) -> DataFrame:
    """Compute each active user's rating distribution and assign it a k-means `segment`."""
    vote_count = count("*")
    shares = [
        (count_if(col("rating") == star) / vote_count).alias(name)
        for star, name in zip(VALID_RATINGS, SHARE_COLUMNS)
    ]
    users = materialize(
        get_latest_votes(ratings)
        .groupBy("user_id")
        .agg(*shares, vote_count.alias("votes"))
        .filter(col("votes") >= min_votes)
        .drop("votes"),
        "star-shares",
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    user_features = users.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    kmeans = KMeans(
        k=num_segments, seed=_SEED, maxIter=40, tol=1e-3, predictionCol="segment"
    )
    return kmeans.fit(user_features).transform(user_features).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's user count and centroid."""
    centroid_columns = [avg(name).alias(name) for name in SHARE_COLUMNS]
    return segmented.groupBy("segment").agg(
        count("*").alias("users"), *centroid_columns
    )
