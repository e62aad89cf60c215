"""Predict repeat orders within a week using logistic regression on order frequency and recency.

Days are numbered from the epoch, in UTC. The model is trained on the previous week, with features
from before that week and labels from within it.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    exp,
    lit,
    sqrt,
    transform,
    when,
)

from orderloom.functions.timestamps import DAY, period_number
from orderloom.operators.orders import with_order_fields
from orderloom.scratch import materialize, temporary_folder

_log = logging.getLogger(__name__)

_HORIZON_DAYS = 7

# Daily decay factor with a two-week half-life.
_DECAY = 0.5 ** (1 / 14)


def predict_next_week(messages: DataFrame) -> DataFrame:
    """Predict each customer's order ``probability`` for the seven days after the last message."""
    active_days, first_day, last_day = _get_customer_activity(messages)
    return predict_week(active_days, first_day, week_start=last_day + 1).drop(
        "ordered_again"
    )


def backtest_repeat_orders(messages: DataFrame) -> DataFrame:
    """Hold out the last week of the messages and predict it from the earlier data.

    Returns one row per previously seen customer, with ``probability`` and ``ordered_again``.
    """
    active_days, first_day, last_day = _get_customer_activity(messages)
    return predict_week(active_days, first_day, week_start=last_day - _HORIZON_DAYS + 1)


def predict_week(
    active_days: DataFrame, first_day: int, week_start: int, decimals: int = 2
) -> DataFrame:
    """Predict a past or future week from the distinct (``customer_id``, ``day``) rows before it.

    Features are rounded to ``decimals`` places and identical examples are aggregated into one
    weighted example to keep the training set small. If all examples have the same label, logs a
    warning and extrapolates each customer's daily rate instead of fitting a model.
    """
    history = active_days.filter(col("day") < week_start)
    examples = (
        _build_features(history, first_day, week_start - _HORIZON_DAYS)
        .groupBy(
            transform("inputs", lambda value: F.round(value, decimals)).alias("inputs"),
            col("ordered_again").cast("double").alias("label"),
        )
        .agg(count("*").alias("weight"))
    )
    with temporary_folder(active_days.sparkSession) as temp_dir:
        probability = _fitted_probability(materialize(examples, temp_dir))
    features = _build_features(active_days, first_day, week_start)
    return features.select(
        "customer_id", probability.alias("probability"), "ordered_again"
    )


def _fitted_probability(examples: DataFrame) -> Column:
    if examples.select("label").distinct().count() < 2:
        _log.warning(
            "all examples have one outcome; predicting from daily rates instead"
        )
        return 1 - exp(-_HORIZON_DAYS * col("daily_rate"))
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(col("inputs")))
    )
    terms = [
        col("inputs")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _get_customer_activity(messages: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the distinct (customer, day) pairs in the messages, and the first and last day."""
    active_days = materialize(
        with_order_fields(messages, "customer_id")
        .select("customer_id", period_number("timestamp", DAY).alias("day"))
        .dropna()
        .distinct()
    )
    first_day, last_day = active_days.agg(F.min("day"), F.max("day")).first()
    return active_days, first_day or 0, last_day or 0


def _build_features(
    active_days: DataFrame, first_day: int, week_start: int
) -> DataFrame:
    """Build features as of ``week_start``, using rates to support any history length."""
    age = when(col("day") < week_start, week_start - 1 - col("day"))
    in_week = col("day").between(week_start, week_start + _HORIZON_DAYS - 1)
    total_weight = (1 - _DECAY ** max(week_start - first_day, 1)) / (1 - _DECAY)
    rate = col("daily_rate")
    idle_days = col("idle_days")
    return (
        active_days.groupBy("customer_id")
        .agg(
            (F.sum(F.pow(_DECAY, age)) / total_weight).alias("daily_rate"),
            F.min(age).alias("idle_days"),
            bool_or(in_week).alias("ordered_again"),
        )
        .filter(idle_days.isNotNull())
        .withColumn("inputs", array(sqrt(rate), F.pow(_DECAY, idle_days)))
    )
