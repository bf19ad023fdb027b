"""The user-movie rating matrix, partitioned and cached for iterative algorithms."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from reeltally.kernels import ARROW_SETTINGS
from reeltally.operators.skew import hot_keys
from reeltally.session import estimate_num_partitions, session_settings
from reeltally.storage.scratch import materialize

# Broadcasts go through the driver on every iteration. This limit assumes one number per movie.
MAX_BROADCAST_MOVIES = 1_000_000
VOTES_PER_PARTITION = 10_000_000
# Per-movie values hold at most a few dozen numbers, so this many movies take about 200 MB.
MOVIES_PER_PARTITION = 1_000_000

_BLOCK_COLUMN = "_block"
_SWEEP_SETTINGS = {
    # Every iteration generates the same code. A stable class name lets the JVM compile it once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Avoid a shuffle when joining on block and id if the rows are partitioned by block only.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    **ARROW_SETTINGS,
}
# The routing table is small on disk, so Spark would otherwise broadcast it on every iteration.
_SHUFFLE_JOIN_SETTINGS = {
    **_SWEEP_SETTINGS,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class VoteMatrix:
    """Propagates values between movies and users without reshuffling the votes each iteration.

    `votes` should be a materialized table so that lost cache partitions can be recomputed from it.
    Votes are cached in user blocks, with each hot user salted across several blocks. Per-movie
    values (`width` numbers each) are broadcast if they fit the broadcast limit. Otherwise they are
    shuffled once to each block that has a vote for the movie, as in MLlib's ALS. Use the matrix as
    a context manager and materialize the results before exiting, which unpersists the cache.
    """

    def __init__(
        self,
        votes: DataFrame,
        max_broadcast_movies: int = MAX_BROADCAST_MOVIES,
        width: int = 1,
    ):
        self.votes = votes
        # Safe to collect: there are fewer than sqrt(2 * total votes) distinct vote counts.
        vote_counts = votes.groupBy("movie_id").agg(F.count("*").alias("audience"))
        histogram = dict(vote_counts.groupBy("audience").count().collect())
        self._blocks = _estimate_num_blocks(votes.sparkSession, histogram)
        self._pieces = hot_keys(votes, "user_id", self._blocks)
        self.hot_users = list(self._pieces)

        salt = pmod(F.hash("movie_id", "user_id"), self._pieces_of_user())
        partitioned_votes = self._in_blocks(votes, self._block_of(salt))
        self._rows = partitioned_votes.sortWithinPartitions("user_id", _BLOCK_COLUMN)
        # Joins can reuse a cache's partitioning only after the cache is materialized.
        self._rows.persist().count()
        self._routes = None
        if sum(histogram.values()) * width > max_broadcast_movies:
            routes = (
                self._rows.select(_BLOCK_COLUMN, "movie_id")
                .distinct()
                .groupBy("movie_id")
            )
            self._routes = materialize(
                routes.agg(collect_list(_BLOCK_COLUMN).alias(_BLOCK_COLUMN)), "routes"
            )
        self._cleanup = ExitStack()

    def __enter__(self) -> "VoteMatrix":
        settings = _SWEEP_SETTINGS if self._routes is None else _SHUFFLE_JOIN_SETTINGS
        self._cleanup.enter_context(session_settings(self.votes.sparkSession, settings))
        self._cleanup.callback(self._rows.unpersist)
        return self

    def __exit__(self, *_exc_info) -> None:
        self._cleanup.close()

    def per_user(self, movie_values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join the votes to `movie_values` and aggregate by user."""
        return self._per_user(movie_values, aggregates).drop(_BLOCK_COLUMN)

    def per_movie(self, user_values: DataFrame, *aggregates: Column) -> DataFrame:
        """Join the votes to `user_values` and aggregate by movie."""
        if _BLOCK_COLUMN not in user_values.columns:
            salts = explode(sequence(lit(0), self._pieces_of_user() - 1))
            salted = user_values.withColumn("_salt", salts)
            user_values = self._in_blocks(salted, self._block_of(col("_salt"))).drop(
                "_salt"
            )
        joined = self._rows.join(user_values.hint("merge"), ["user_id", _BLOCK_COLUMN])
        return joined.groupBy("movie_id").agg(*aggregates)

    def round_trip(
        self, movie_values: DataFrame, user_aggregate: Column, *movie_aggregates: Column
    ) -> DataFrame:
        """Aggregate by user and then by movie, keeping the per-user values in their blocks."""
        return self.per_movie(
            self._per_user(movie_values, [user_aggregate]), *movie_aggregates
        )

    def user_by_user(self, movie_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join the votes to `movie_values`, with contiguous rows per user or hot-user salt bucket."""
        return (
            self._with_movies(movie_values, how)
            .drop(_BLOCK_COLUMN)
            .sortWithinPartitions("user_id")
        )

    def _per_user(
        self, movie_values: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        keys = ["user_id"] if self.hot_users else ["user_id", _BLOCK_COLUMN]
        return self._with_movies(movie_values, "inner").groupBy(*keys).agg(*aggregates)

    def _with_movies(self, movie_values: DataFrame, how: str) -> DataFrame:
        if self._routes is None:
            return self._rows.join(broadcast(movie_values), "movie_id", how)
        routed = self._in_blocks(
            movie_values.join(self._routes, "movie_id"), explode(_BLOCK_COLUMN)
        )
        return self._rows.join(
            routed.hint("shuffle_hash"), ["movie_id", _BLOCK_COLUMN], how
        )

    def _pieces_of_user(self) -> Column:
        if not self.hot_users:
            return lit(1)
        salt_counts = [min(count, self._blocks) for count in self._pieces.values()]
        salt_count_map = map_from_arrays(lit(self.hot_users), lit(salt_counts))
        user_id = col("user_id")
        return when(user_id.isin(self.hot_users), salt_count_map[user_id]).otherwise(1)

    def _block_of(self, salt: Column) -> Column:
        return pmod(F.hash("user_id").cast("long") + salt, lit(self._blocks)).cast(
            "int"
        )

    def _in_blocks(self, df: DataFrame, block_id: Column) -> DataFrame:
        return df.withColumn(_BLOCK_COLUMN, block_id).repartitionById(
            self._blocks, _BLOCK_COLUMN
        )


def _estimate_num_blocks(spark: SparkSession, histogram: dict[int, int]) -> int:
    """Estimate the number of blocks needed to meet the per-partition vote and movie limits.

    `histogram` maps a vote count to the number of movies with that many votes.
    """

    def estimate_movies_per_block(num_blocks: int) -> float:
        return sum(
            count * (1 - (1 - 1 / num_blocks) ** votes)
            for votes, count in histogram.items()
        )

    total_votes = sum(votes * count for votes, count in histogram.items())
    num_blocks, step = (
        estimate_num_partitions(spark, num_rows, VOTES_PER_PARTITION)
        for num_rows in (total_votes, 0)
    )
    while estimate_movies_per_block(num_blocks) > MOVIES_PER_PARTITION:
        num_blocks += step
    return num_blocks
