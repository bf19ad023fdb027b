"""Distinct rater counts, estimated from sketches to avoid shuffling every user ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from reeltally.functions.dates import day_of
from reeltally.operators.summary import (
    TITLE_KEY,
    join_titles_to_totals,
    get_movie_decades,
)
from reeltally.sketches.merging import build_partial_sketches
from reeltally.storage.scratch import materialize

# Sketches with 2**14 buckets have a standard error of 0.8% and are nearly exact at low cardinality.
HLL_LG_CONFIG_K = 14

TRAILING_DAYS = {"day_raters": 1, "week_raters": 7, "month_raters": 30}


def estimate_title_reach(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each title's exact vote count and approximate distinct rater count."""
    per_movie = (
        ratings.filter(col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            count("*").alias("votes_number"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        join_titles_to_totals(per_movie, titles, ["votes_number"])
        .groupBy(*TITLE_KEY)
        .agg(
            F.sum("votes_number").alias("votes_number"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("raters"),
        )
    )


def build_daily_sketches(ratings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of each day's raters, at most about 16 KB each."""
    user_days = ratings.select("user_id", day_of().alias("rating_day")).dropna()
    sketch = hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")
    return (
        build_partial_sketches(user_days, "rating_day", sketch)
        .groupBy("rating_day")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters over the trailing 1, 7 and 30 days from `build_daily_sketches` output."""
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("sketch")))
        ).alias(name)
        for name, days in TRAILING_DAYS.items()
    ]
    day_offsets = sequence(lit(0), lit(max(TRAILING_DAYS.values()) - 1))
    return (
        sketches.withColumn("age", explode(day_offsets))
        .groupBy(date_add("rating_day", day_offset).alias("rating_day"))
        .agg(*estimates, F.min(day_offset).alias("age"))
        .filter(day_offset == 0)
        .drop("age")
    )


def estimate_audience_overlap(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Estimate rater union and intersection sizes for each pair of release decades.

    Raters are first aggregated into one theta sketch per decade, so only the sketches are paired.
    """
    ratings_with_decade = ratings.filter(col("user_id").isNotNull()).join(
        get_movie_decades(titles), "movie_id"
    )
    sketch = theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch")
    decade_sketches = materialize(
        build_partial_sketches(
            ratings_with_decade.select("user_id", "decade"), "decade", sketch
        )
        .groupBy("decade")
        .agg(theta_union_agg("sketch", HLL_LG_CONFIG_K).alias("sketch")),
        "decade-audiences",
    )
    window = Window.orderBy(desc("decade")).rowsBetween(Window.unboundedPreceding, -1)
    decade_pairs = decade_sketches.select(
        "decade", collect_list("decade").over(window).alias("later")
    ).select(col("decade").alias("decade_a"), explode("later").alias("decade_b"))
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", HLL_LG_CONFIG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        decade_pairs.join(decade_sketches.toDF("decade_a", "sketch_a"), "decade_a")
        .join(decade_sketches.toDF("decade_b", "sketch_b"), "decade_b")
        .withColumn("either_raters", union_size)
        .withColumn("shared_raters", least(intersection_size, "either_raters"))
        .select("decade_a", "decade_b", "either_raters", "shared_raters")
    )
