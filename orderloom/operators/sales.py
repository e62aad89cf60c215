"""Sales reports.

Re-sent orders create duplicate rows in the order-line table, so reports over it deduplicate first.
All aggregates support map-side partial aggregation, which limits skew from hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    grouping,
    lead,
    lit,
    max_by,
    percentile_approx,
    row_number,
    sequence,
    when,
)

from orderloom.functions.amounts import (
    sum_finite_array,
    sum_revenue,
    sum_or_zero,
    sum_units,
)
from orderloom.functions.messages import message_sort_key
from orderloom.functions.timestamps import utc_day
from orderloom.operators.orders import with_order_fields

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def totals_per_order(lines: DataFrame) -> DataFrame:
    """Return each order's customer, line count, distinct product count, units and total."""
    return (
        lines.dropna(subset="order_id")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            count("*").alias("lines"),
            count_distinct("product_id").alias("products"),
            sum_units(),
            sum_revenue().alias("total"),
        )
    )


def revenue_by_place(lines: DataFrame) -> DataFrame:
    """Roll up lines, orders, customers and revenue to the 'city', 'state' and 'all' levels."""
    measures = ["lines", "orders", "customers", "revenue"]
    # Rollups and distinct counts expand their input, so pre-aggregate to order level.
    orders = (
        lines.distinct()
        .groupBy("state", "city", "order_id", "customer_id")
        .agg(count("*").alias("lines"), sum_revenue())
    )
    level = when(grouping("state") == 1, "all").when(grouping("city") == 1, "state")
    rollup_df = orders.rollup("state", "city").agg(
        level.otherwise("city").alias("level"),
        F.sum("lines").alias("lines"),
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
    )
    # A rollup of empty input has no grand total, so add a placeholder row that aggregates to zeros.
    placeholder_total = lines.sparkSession.range(1).select(lit("all").alias("level"))
    return (
        rollup_df.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("level", "state", "city")
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
    )


def best_sellers(lines: DataFrame, top: int = 10) -> DataFrame:
    """Return each state's ``top`` products by units, breaking ties by lowest product id.

    Spark applies the rank limit within each task before it shuffles by state.
    """
    rank_window = Window.partitionBy("state").orderBy(desc("units"), "product_id")
    return (
        lines.dropna(subset="product_id")
        .distinct()
        .groupBy("state", "product_id")
        .agg(sum_units(), sum_revenue())
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top)
        .select("state", "rank", "product_id", "units", "revenue")
    )


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per state using mergeable sketches."""
    estimates = percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lines.dropna(subset="order_id")
        .distinct()
        .groupBy("state", "order_id")
        .agg(sum_revenue())
        .groupBy("state")
        .agg(
            count("*").alias("orders"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def revenue_by_day(messages: DataFrame) -> DataFrame:
    """Return order count, revenue and 7-day rolling revenue for every calendar day.

    An order is attributed to the UTC day it was first sent, using the amount of its latest
    version. The window functions only process one row per day.
    """
    amount = sum_finite_array(col("line_items.order_item_subtotal"))
    orders = (
        with_order_fields(messages, "order_id", "order_item_subtotal")
        .dropna(subset=["order_id", "line_items"])
        .select(
            "order_id",
            "timestamp",
            amount.alias("amount"),
            message_sort_key().alias("sent"),
        )
        .groupBy("order_id")
        .agg(
            utc_day(F.min("timestamp")).alias("sales_day"),
            max_by("amount", "sent").alias("amount"),
        )
    )
    next_sales_day = lead("sales_day").over(Window.orderBy("sales_day"))
    daily_sales = (
        orders.groupBy("sales_day")
        .agg(count("*").alias("orders"), F.sum("amount").alias("revenue"))
        .withColumn("quiet_until", date_sub(next_sales_day, 1))
    )
    date_range = sequence("sales_day", coalesce("quiet_until", "sales_day"))
    has_sales = col("day") == col("sales_day")
    rolling_window = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return (
        daily_sales.withColumn("day", explode(date_range))
        .select(
            "day",
            when(has_sales, col("orders")).otherwise(0).alias("orders"),
            when(has_sales, col("revenue")).otherwise(0.0).alias("revenue"),
        )
        .withColumn("revenue_7d", F.sum("revenue").over(rolling_window))
    )
