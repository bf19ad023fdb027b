"""Audience analysis queries over the `ratings` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.audiences import movies
from reeltally.sources.tables import read_table


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by rating correlation."""
    return movies.similar_movies(read_table(spark, data_dir, "ratings"))


def movie_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series and other movie clusters using only audience overlap."""
    return movies.movie_families(read_table(spark, data_dir, "ratings"))


def movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the user-movie graph of likes."""
    return movies.movie_centrality(read_table(spark, data_dir, "ratings"))
