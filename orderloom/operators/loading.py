"""Batch loads from a topic into order-line tables."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from orderloom.functions.timestamps import utc_day
from orderloom.operators.orders import order_lines
from orderloom.schemas import LINE_COLUMNS
from orderloom.scratch import materialize
from orderloom.sources.tables import Table
from orderloom.sources.topics import Offsets, Topic

_LINE_KEY = ["order_id", "item_id"]
_ARRIVAL_ORDER = ["timestamp", "partition", "offset", "position"]


def backfill(
    topic: Topic, table: Table, start: Offsets | None = None, end: Offsets | None = None
) -> None:
    """Append order lines from a topic, optionally limited to the offset range ``[start, end)``.

    Writes the same rows as the streaming ingest. Existing files are not modified.
    """
    table.append(order_lines(topic.read(start, end)))


def insert_new_lines(messages: DataFrame, table: Table) -> DataFrame:
    """Append and return the earliest line for each (order, item) key not already in the table.

    The load is idempotent: rerunning it on the same messages inserts nothing. The returned lines
    are materialized next to the table, where ``outdated_files`` can find them.
    """
    value_columns = [name for name in LINE_COLUMNS if name not in _LINE_KEY]
    earliest_lines = (
        order_lines(messages, keep=_ARRIVAL_ORDER)
        .dropna(subset=_LINE_KEY)
        .groupBy(_LINE_KEY)
        .agg(min_by(struct(*value_columns), struct(*_ARRIVAL_ORDER)).alias("line"))
    )
    existing_keys = table.read().select(_LINE_KEY).distinct()
    new_lines = earliest_lines.join(existing_keys, _LINE_KEY, "left_anti").select(
        "*", "line.*"
    )
    inserted = materialize(new_lines.select(LINE_COLUMNS), table.spare_folder())
    table.append(inserted)
    return inserted


def load_days(
    messages: DataFrame, table: Table, day: datetime.date | None = None
) -> None:
    """Load lines with their log position into a table partitioned by UTC ``order_day``.

    Overwrites each partition that has input lines, restricted to ``day`` if given. All other
    partitions are left untouched, including days that have since expired from the log.
    """
    if day is not None:
        day_start = datetime.datetime.combine(day, datetime.time(), datetime.UTC)
        timestamp = col("timestamp")
        messages = messages.filter(
            (timestamp >= day_start) & (timestamp < day_start + datetime.timedelta(1))
        )
    messages_with_day = messages.withColumn("order_day", utc_day("timestamp"))
    lines = order_lines(
        messages_with_day, keep=["order_day", "partition", "offset", "position"]
    )
    table.ensure(lines.schema, partition_by=["order_day"])
    table.replace_partitions(lines)
