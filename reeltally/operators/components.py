"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the length of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from reeltally.operators.joins import prepare_skew_join
from reeltally.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by the component's smallest node.

    `edges` must be distinct (`low`, `high`) pairs with `low` < `high`, and should be materialized.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("high", "low")
    new_low = coalesce("lowest", "low").alias("low")
    return edges.join(min_neighbors, "low", "left").select(new_low, "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(_get_min_neighbors(edges), "high")
        .select(col("lowest").alias("low"), new_high.alias("high"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg(((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
