"""Two-stage sketch aggregation with salted keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

_NUM_SALT_BUCKETS = 256


def build_partial_sketches(df: DataFrame, key: str, *sketch_aggs: Column) -> DataFrame:
    """Pre-aggregate `sketch_aggs` into a bounded number of rows per `key` for the caller to merge.

    Each scan task emits one sketch per key it reads. With a low-cardinality key and a very large
    number of tasks, a single-stage merge would overload the one reducer that handles each key.
    """
    salted_df = df.withColumn("lane", spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.groupBy(key, "lane").agg(*sketch_aggs)
