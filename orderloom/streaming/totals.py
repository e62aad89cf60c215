"""Running totals, computed by streaming aggregations and upserted into tables.

There is no watermark, so late messages are never dropped. This is affordable because the state
grows with hours and products, not with messages. Each micro-batch emits complete totals rather
than increments, so the writes are idempotent.
"""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import finite_or_null, sum_revenue, sum_units
from orderloom.functions.timestamps import utc_hour
from orderloom.operators.orders import order_lines
from orderloom.schemas import prune_order_schema
from orderloom.sources.keyed_tables import KeyedTable
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.following import stream_table
from orderloom.streaming.results import ResultTable
from orderloom.streaming.settings import (
    SMALL_STATE_PARTITIONS,
    StreamSettings,
    with_state_partitions,
)


def start_hourly_revenue(
    topic: Topic, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Maintain line counts, units and revenue per UTC hour and state."""
    schema = prune_order_schema("state", "order_item_quantity", "order_item_subtotal")
    totals = (
        order_lines(topic.stream(), schema, keep=["timestamp"])
        .groupBy(utc_hour("timestamp").alias("hour_start"), "state")
        .agg(count("*").alias("lines"), sum_units(), sum_revenue())
    )
    results = ResultTable(table, settings, totals.schema, ["hour_start", "state"])
    return results.start(with_state_partitions(totals), results.store, "update")


def start_product_totals(
    lines: Table,
    table: Table,
    settings: StreamSettings,
    state_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain totals and the price range per product from rows appended to an order lines table.

    Raises if the source table has been rewritten; use ``rebuild_product_totals`` to recover.
    """
    price = finite_or_null(col("price"))
    by_product = stream_table(lines, settings).groupBy("product_id")
    totals = by_product.agg(
        count("*").alias("lines"),
        sum_units(),
        sum_revenue(),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    results = ResultTable(table, settings, totals.schema, ["product_id"])
    query = results.start(
        with_state_partitions(totals, state_partitions), results.store, "update"
    )
    return lines.used_by(query)


def rebuild_product_totals(
    lines: Table, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Truncate and recompute the totals. ``settings`` must point to an unused checkpoint."""
    if settings.has_progress(table.spark):
        raise ValueError(
            f"{settings.checkpoint} has counted rows already; name a new checkpoint"
        )
    KeyedTable.reopen(table).changes.rewrite(lambda changes: changes.limit(0))
    return start_product_totals(lines, table, settings)
