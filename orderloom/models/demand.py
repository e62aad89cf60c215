"""Forecast next week's daily demand as each product's sales share times the shop's weekday volume.

Per-product sales are too sparse to show weekly seasonality, so it is estimated across the whole
shop. Both factors use exponential decay to give recent days more weight.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, when

from orderloom.functions.amounts import sum_or_zero, sum_units
from orderloom.functions.timestamps import utc_day
from orderloom.operators.orders import order_lines
from orderloom.schemas import prune_order_schema
from orderloom.scratch import materialize

_HORIZON_DAYS = 7

# Daily decay factor with a four-week half-life.
_DECAY = 0.5 ** (1 / 28)


def daily_units(messages: DataFrame) -> DataFrame:
    """Sum ``units`` per ``product_id`` and UTC ``day``, excluding returns and zero quantities."""
    schema = prune_order_schema("order_item_product_id", "order_item_quantity")
    return (
        order_lines(messages, schema, keep=["timestamp"])
        .filter(col("product_id").isNotNull() & (col("quantity") > 0))
        .groupBy("product_id", utc_day("timestamp").alias("day"))
        .agg(sum_units())
    )


def forecast_next_week(messages: DataFrame) -> DataFrame:
    """Forecast the seven days after the last sale in the messages."""
    sales = materialize(daily_units(messages))
    return forecast_week(sales, _last_day(sales) + datetime.timedelta(1)).drop(
        "actual_units"
    )


def backtest_demand(messages: DataFrame) -> DataFrame:
    """Hold out the last week of the messages and forecast it from the earlier data."""
    sales = materialize(daily_units(messages))
    return forecast_week(
        sales, _last_day(sales) - datetime.timedelta(_HORIZON_DAYS - 1)
    )


def forecast_week(sales: DataFrame, week_start: datetime.date) -> DataFrame:
    """Forecast seven days for each product in ``daily_units`` that sold before ``week_start``.

    ``actual_units`` holds the observed ``sales`` for those days and is not used in the forecast.
    """
    day, units = col("day"), col("units")
    shop_units = dict(
        sales.filter(day < week_start).groupBy(day).agg(F.sum(units)).collect()
    )
    last_sale_day = max(shop_units, default=week_start)
    weights = {
        sale_day: _DECAY ** (last_sale_day - sale_day).days for sale_day in shop_units
    }
    shop_total = (
        sum(weights[sale_day] * shop_units[sale_day] for sale_day in shop_units) or 1.0
    )

    weighted_units = when(
        day < week_start, units * F.pow(_DECAY, datediff(lit(last_sale_day), day))
    )
    share = F.sum(weighted_units) / shop_total
    daily_forecasts = [
        struct(
            lit(target_day).alias("day"),
            (share * _estimate_shop_volume(shop_units, weights, target_day)).alias(
                "forecast_units"
            ),
            sum_or_zero(when(day == target_day, units)).alias("actual_units"),
        )
        for target_day in (
            week_start + datetime.timedelta(offset) for offset in range(_HORIZON_DAYS)
        )
    ]
    return (
        sales.groupBy("product_id")
        .agg(share.alias("share"), array(*daily_forecasts).alias("week"))
        .dropna(subset="share")
        .select("product_id", inline("week"))
    )


def _last_day(sales: DataFrame) -> datetime.date:
    return sales.agg(F.max("day")).first()[0] or datetime.date.today()


def _estimate_shop_volume(
    shop_units: Mapping[datetime.date, int],
    weights: Mapping[datetime.date, float],
    target_day: datetime.date,
) -> float:
    """Return the shop's weighted mean units for the target weekday, falling back to all days."""
    recent_days = [day for day, weight in weights.items() if weight > 0]
    sample_days = [
        day for day in recent_days if day.weekday() == target_day.weekday()
    ] or recent_days
    total_weight = sum(weights[day] for day in sample_days)
    return float(
        sum(weights[day] / total_weight * shop_units[day] for day in sample_days)
    )
