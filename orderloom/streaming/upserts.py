"""Streaming upserts that maintain the latest state of each customer and each order.

Versions are ordered by message timestamp, partition and offset, which are stored with each record,
so late messages, replayed micro-batches and restarts all produce the same table. Each micro-batch
writes one row per key without reading existing data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct, transform
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.messages import message_sort_key
from orderloom.operators.orders import extract_order_versions, with_order_fields
from orderloom.schemas import ITEM_COLUMNS, LINE_COLUMNS, ORDER_COLUMNS
from orderloom.sources.keyed_tables import (
    MIN_VALUES_COLUMN,
    ORIGIN,
    ROWS,
    SEED,
    STREAM,
    VERSION,
    KeyedTable,
)
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.settings import StreamSettings

CUSTOMER_DETAIL_COLUMNS = [
    "customer_fname",
    "customer_lname",
    "city",
    "state",
    "pincode",
]

_SEND_ORDER_TYPE = "struct<timestamp:timestamp,partition:int,offset:bigint>"


def start_customer_upserts(
    topic: Topic, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Upsert one row per customer with their latest details and first/last seen timestamps."""
    customer_events = with_order_fields(
        topic.stream(), "customer_id", *CUSTOMER_DETAIL_COLUMNS
    )
    customer_events = customer_events.dropna(subset="customer_id").drop("key", "value")
    return _start_upserts(customer_events, _customer_changes, table, settings)


def seed_current_orders(table: Table, lines: DataFrame) -> None:
    """Seed the target table of ``start_order_upserts`` with existing order lines.

    Overwrites any previous seed data. Streamed messages always take precedence over seed rows.
    """
    seed_df = lines.select(
        "order_id",
        lit(None).cast(_SEND_ORDER_TYPE).alias(VERSION),
        array(struct(*LINE_COLUMNS[1:])).alias(ROWS),
        lit(SEED).alias(ORIGIN),
    )
    KeyedTable.ensure(table, seed_df.schema).changes.replace_partitions(seed_df)


def start_order_upserts(
    topic: Topic, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the lines of each order's latest version; a version without items cancels the order.

    Cancellations are kept as tombstones so that an older version can't restore the order.
    """
    return _start_upserts(
        extract_order_versions(topic.stream()), _order_changes, table, settings
    )


def _start_upserts(
    stream_df: DataFrame,
    build_changes: Callable[[DataFrame], DataFrame],
    table: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    keyed_table = KeyedTable.ensure(table, build_changes(stream_df).schema)
    query = settings.for_each_batch(
        stream_df, lambda batch_df, _: keyed_table.apply(build_changes(batch_df))
    )
    return keyed_table.changes.used_by(query)


def _customer_changes(customer_events: DataFrame) -> DataFrame:
    details = struct(*CUSTOMER_DETAIL_COLUMNS, col("timestamp").alias("last_seen"))
    return customer_events.groupBy("customer_id").agg(
        F.max(message_sort_key()).alias(VERSION),
        array(max_by(details, message_sort_key())).alias(ROWS),
        struct(F.min("timestamp").alias("first_seen")).alias(MIN_VALUES_COLUMN),
    )


def _order_changes(versions: DataFrame) -> DataFrame:
    def to_order_line(item: Column) -> Column:
        item_columns = (
            item[field].alias(column) for field, column in ITEM_COLUMNS.items()
        )
        return struct(*ORDER_COLUMNS[1:], *item_columns)

    return versions.groupBy("order_id").agg(
        F.max(message_sort_key()).alias(VERSION),
        max_by(transform("line_items", to_order_line), message_sort_key()).alias(ROWS),
        lit(STREAM).alias(ORIGIN),
    )
