"""User churn prediction and movie vote count forecasting.

Both are backtests. They predict from a cutoff one horizon before the last vote, so the forecast
can be compared with the actual outcome. Models are trained on earlier cutoffs whose outcomes
were already known at that point, so no data after the cutoff leaks into training.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from reeltally.functions.dates import day_of
from reeltally.functions.numbers import coalesce_zero
from reeltally.operators.joins import repartition_for_aggregation
from reeltally.operators.parcels import aggregate_duplicates
from reeltally.operators.votes import filter_valid_votes
from reeltally.storage.scratch import materialize

_REG_PARAM = 0.001


def predict_churn(ratings: DataFrame, horizon: int = 90) -> DataFrame:
    """Predict the probability that a user active in the last horizon casts no vote in the next."""
    snapshots = _build_snapshots(
        ratings, "user_id", horizon, cutoffs=3, spans=(14, 45, 2 * horizon)
    )
    examples = materialize(
        snapshots.filter(col("recent") > 0).withColumn(
            "label", (col("outcome") == 0).cast("int")
        ),
        "churn-examples",
    )
    training, latest = _split_train_and_latest(examples)
    num_examples, num_churned = training.select(
        count("*"), coalesce_zero(F.sum("label"))
    ).first()
    probability = lit((num_churned + 1) / (num_examples + 2))
    if 0 < num_churned < num_examples:
        model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-4).fit(
            training
        )
        latest = model.transform(latest)
        probability = vector_to_array(col("probability"))[1]
    return latest.select(
        "user_id",
        col("recent").alias("recent_votes"),
        (col("label") == 1).alias("churned"),
        probability.alias("churn_probability"),
    )


def movie_votes(ratings: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast each movie's vote count over the next `horizon` days by log-scale regression."""
    snapshots = _build_snapshots(
        ratings, "movie_id", horizon, cutoffs=4, spans=(7, 14, 84, 182)
    )
    examples = materialize(
        snapshots.withColumn("label", log1p("outcome")), "vote-examples"
    )
    training, latest = _split_train_and_latest(examples)
    forecast = col("recent").cast("double")
    if training.select(F.max("label") > F.min("label")).first()[0]:
        model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(training)
        latest = model.transform(latest)
        forecast = greatest(expm1("prediction"), lit(0.0))
    return latest.select(
        "movie_id",
        col("recent").alias("previous_votes"),
        col("outcome").alias("actual_votes"),
        forecast.alias("forecast_votes"),
    )


def _split_train_and_latest(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = examples.withColumn("features", array_to_vector(col("features")))
    return examples.filter(col("horizons_ago") > 1), examples.filter(
        col("horizons_ago") == 1
    )


def _build_snapshots(
    ratings: DataFrame, key: str, horizon: int, cutoffs: int, spans: Sequence[int]
) -> DataFrame:
    """Build point-in-time snapshots of each `key`, 1 to `cutoffs` horizons before the last vote.

    Keys with no votes by a cutoff are omitted from that snapshot. `recent` counts the votes in the
    horizon ending at the cutoff, and `outcome` those in the next horizon. `features` uses only data
    up to the cutoff: votes and active days over several lookback windows, and days since the first
    and last vote.
    """
    votes = filter_valid_votes(ratings)
    last_day = votes.select(F.max(day_of())).first()[0]
    # Days before the cutoff; negative for days after it.
    age = col("age")

    def count_votes_between(min_age: int, max_age: int) -> Column:
        return coalesce_zero(F.sum(when(age.between(min_age, max_age), col("count"))))

    past_age = when(age >= 0, age)
    features = [F.min(past_age), F.max(past_age), count(past_age)]
    for days in (horizon, *spans):
        features += [
            count_votes_between(0, days - 1),
            count_if(age.between(0, days - 1)),
        ]
    num_rows = ratings.count()
    daily_keys = [key, "day"]
    daily_counts = aggregate_duplicates(
        votes.select(key, day_of().alias("day")), daily_keys, num_rows
    )
    # Pre-aggregating by day limits skew: even a hot key has few rows.
    return (
        repartition_for_aggregation(daily_counts, [key], num_rows)
        .withColumn("horizons_ago", explode(sequence(lit(1), lit(cutoffs))))
        .withColumn(
            "age", date_diff(lit(last_day), "day") - col("horizons_ago") * horizon
        )
        .filter(age >= -horizon)
        .groupBy(key, "horizons_ago")
        .agg(
            array(*map(log1p, features)).alias("features"),
            count_votes_between(0, horizon - 1).alias("recent"),
            count_votes_between(-horizon, -1).alias("outcome"),
            (F.max(age) >= 0).alias("has_past"),
        )
        .filter("has_past")
        .drop("has_past")
    )
