"""Alerts for customers who place many distinct orders within a one-hour sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.timestamps import DAY, MINUTE, period_number
from orderloom.operators.orders import with_order_fields
from orderloom.scratch import materialize, temporary_folder
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.history import HistoryStore, collect_ticks
from orderloom.streaming.results import ResultTable
from orderloom.streaming.settings import StreamSettings

_SLIDE_INTERVAL = 15 * MINUTE
_SLIDES_PER_WINDOW = 4
_WINDOW_KEY = ["customer_id", "window_start"]


def start_burst_alerts(
    topic: Topic, table: Table, settings: StreamSettings, min_orders: int = 3
) -> StreamingQuery:
    """Maintain one row per customer and one-hour window with at least ``min_orders`` distinct orders.

    Windows slide every 15 minutes, aligned to UTC. Only windows affected by a micro-batch are
    recomputed. The aggregation is distributed by order to avoid skew from high-volume customers.
    """
    orders_df = (
        with_order_fields(topic.stream(), "customer_id", "order_id")
        .select(
            "customer_id",
            "order_id",
            period_number("timestamp", _SLIDE_INTERVAL).alias("step"),
        )
        .dropna()
    )
    history = HistoryStore(
        table.spark, settings, orders_df.schema, "step", DAY // _SLIDE_INTERVAL
    )
    schema = _detect_bursts(_assign_windows(orders_df), min_orders).schema
    alerts = ResultTable(table, settings, schema, _WINDOW_KEY, day_of="window_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(table.spark) as folder:
            new_orders_df = materialize(batch_df.distinct(), folder)
            history.add(new_orders_df, batch_id)
            steps_df = materialize(_get_overlapping_steps(new_orders_df), folder)
            history_df = history.read(collect_ticks(steps_df, "step")).join(
                steps_df, steps_df.columns, "left_semi"
            )
            affected_windows_df = materialize(
                _assign_windows(new_orders_df).select(_WINDOW_KEY).distinct(), folder
            )
            windowed_df = _assign_windows(history_df).join(
                affected_windows_df, _WINDOW_KEY, "left_semi"
            )
            alerts.store(_detect_bursts(windowed_df, min_orders), batch_id)

    return alerts.start(orders_df, process_batch)


def _get_overlapping_steps(orders_df: DataFrame) -> DataFrame:
    max_distance = _SLIDES_PER_WINDOW - 1
    steps = explode(sequence(col("step") - max_distance, col("step") + max_distance))
    return orders_df.select("customer_id", steps.alias("step")).distinct()


def _assign_windows(orders_df: DataFrame) -> DataFrame:
    first_steps = sequence(col("step") - (_SLIDES_PER_WINDOW - 1), col("step"))
    window_start = timestamp_seconds(col("first_step") * _SLIDE_INTERVAL).alias(
        "window_start"
    )
    return orders_df.withColumn("first_step", explode(first_steps)).select(
        "customer_id", window_start, "order_id"
    )


def _detect_bursts(windowed_df: DataFrame, min_orders: int) -> DataFrame:
    return (
        windowed_df.groupBy(_WINDOW_KEY)
        .agg(count_distinct("order_id").alias("orders"))
        .filter(col("orders") >= min_orders)
    )
