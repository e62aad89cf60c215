"""Detect orders that are anomalous relative to the customer's order history.

Each order has three features: size, price level, and the number of products that appear in none of
the customer's other orders. Each feature is compared with a leave-one-out customer baseline, so an
outlier can't mask itself. The mean and variance are shrunk towards the global statistics, so new
customers are scored against the global average and frequent customers against their own history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
)

from orderloom.functions.amounts import finite_or_null, sum_revenue, sum_or_zero
from orderloom.scratch import materialize, temporary_folder

_FEATURE_COLUMNS = ["size", "price", "novelty"]

# Weight of the global prior, as a pseudo-count of customer orders.
_PRIOR_ORDERS = 4
# Features are log-scaled, so this treats differences under about 5% as noise even at zero variance.
_MIN_STDDEV = 0.05


def score_orders(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return one row per customer and order, with a z-score for each feature.

    ``score`` is the largest deviation, ``reason`` names its feature, and ``unusual`` flags scores
    at or above ``threshold``. Price is two-sided; size and novelty are anomalous only when high.
    """
    with temporary_folder(lines.sparkSession) as temp_dir:
        orders = materialize(_build_order_features(lines, temp_dir))
    global_stats = orders.agg(
        *[array(avg(c), var_pop(c)).alias(c) for c in _FEATURE_COLUMNS]
    ).first()
    customer_stats = materialize(
        orders.groupBy("customer_id").agg(*map(_moments, _FEATURE_COLUMNS))
    )
    scored = orders.join(customer_stats, "customer_id").select(
        "customer_id",
        "order_id",
        "lines",
        "units",
        "total",
        *[
            _z_score(feature, *global_stats[feature]).alias(f"{feature}_z")
            for feature in _FEATURE_COLUMNS
        ],
    )
    deviations = {
        "size": col("size_z"),
        "price": F.abs("price_z"),
        "novelty": col("novelty_z"),
    }
    max_deviation = greatest(
        *[
            struct(z.alias("score"), lit(c).alias("reason"))
            for c, z in deviations.items()
        ]
    )
    return scored.withColumns(
        {
            "score": max_deviation["score"],
            "reason": max_deviation["reason"],
            "unusual": max_deviation["score"] >= threshold,
        }
    )


def _build_order_features(lines: DataFrame, temp_dir: str) -> DataFrame:
    price = finite_or_null(col("price"))
    purchases = materialize(
        lines.dropna(subset=["customer_id", "order_id"])
        .distinct()
        .select(
            "customer_id", "order_id", "product_id", "quantity", "price", "subtotal"
        ),
        temp_dir,
    )
    order_keys = ["customer_id", "order_id"]
    new_product_counts = (
        purchases.dropna(subset="product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_id").alias("order_id"), F.max("order_id").alias("last_order"))
        .filter(col("order_id") == col("last_order"))
        .groupBy(order_keys)
        .agg(F.count("*").alias("new_products"))
    )
    return (
        purchases.groupBy(order_keys)
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero(F.abs("quantity")).alias("units"),
            sum_revenue().alias("total"),
            avg(log1p(F.abs(price))).alias("price"),
        )
        .join(new_product_counts, order_keys, "left")
        .withColumn("size", log1p("units"))
        .withColumn("novelty", log1p(coalesce("new_products", lit(0))))
    )


def _moments(feature: str) -> Column:
    value = col(feature)
    return struct(
        F.count(value).alias("count"),
        F.sum(value).alias("sum"),
        F.sum(value**2).alias("squares"),
    ).alias(f"{feature}_habit")


def _z_score(
    feature: str, global_mean: float | None, global_variance: float | None
) -> Column:
    """Return the per-customer leave-one-out z-score with a global prior, or 0 for a null feature."""
    if global_mean is None:
        return lit(0.0)
    value = col(feature)
    moments = col(f"{feature}_habit")
    count = moments["count"] - 1 + _PRIOR_ORDERS
    mean = (moments["sum"] - value + _PRIOR_ORDERS * global_mean) / count
    mean_square = (
        moments["squares"]
        - value**2
        + _PRIOR_ORDERS * (global_variance + global_mean**2)
    ) / count
    stddev = sqrt(greatest(mean_square - mean**2, lit(_MIN_STDDEV**2)))
    return coalesce((value - mean) / stddev, lit(0.0))
