"""Sessionize each customer's messages, allowing inactivity gaps of up to 30 minutes.

Time is bucketed into slots the length of that gap, so a slot never holds two sessions for one
customer. Messages are pre-aggregated per slot before sorting. The rows that one task processes for
a customer are therefore bounded by the time range, not by the customer's order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.conditions import any_of
from orderloom.functions.timestamps import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    period_start,
    utc_day,
)
from orderloom.operators.orders import with_order_fields
from orderloom.scratch import materialize, temporary_folder
from orderloom.sources import keyed_tables
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.history import (
    HistoryStore,
    to_consecutive_ranges,
    collect_ticks,
)
from orderloom.streaming.results import ResultTable
from orderloom.streaming.settings import StreamSettings

_SESSION_GAP = 30 * MINUTE
_SESSION_KEY = ["customer_id", "session_start", "session_end"]
_SLOT_KEY = ["customer_id", "slot"]


def start_sessions(
    topic: Topic, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Maintain one row per session, including open sessions.

    Sessions adjacent to a customer's new messages are recomputed, so a late message can extend a
    session or merge two. Only those sessions are written, and only the affected slots are read.
    """
    messages = (
        with_order_fields(topic.stream(), "customer_id", "order_id")
        .dropna(subset="customer_id")
        .select("customer_id", "order_id", "timestamp")
    )
    history = HistoryStore(
        table.spark,
        settings,
        _aggregate_visits(messages).schema,
        "slot",
        DAY // _SESSION_GAP,
    )
    schema = _aggregate_sessions(
        history.read([]), _assign_slots_to_sessions(history.read([]))
    ).schema
    sessions = ResultTable(table, settings, schema, _SESSION_KEY, day_of="session_end")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_folder(table.spark) as folder:
            new_visits = materialize(_aggregate_visits(batch), folder)
            if not (slots := collect_ticks(new_visits, "slot")):
                return
            history.add(new_visits, batch_id)
            candidate_sessions = _with_slots(
                sessions.keys(_is_adjacent_to_slots(slots), batch_id), margin=1
            )
            affected_sessions = (
                candidate_sessions.join(new_visits, _SLOT_KEY, "left_semi")
                .select(_SESSION_KEY)
                .distinct()
            )
            affected_sessions = materialize(affected_sessions, folder)
            affected_slots = (
                _with_slots(affected_sessions)
                .select(_SLOT_KEY)
                .union(new_visits.select(_SLOT_KEY))
            )
            affected_slots = materialize(affected_slots.distinct(), folder)
            visits = history.read(collect_ticks(affected_slots, "slot")).join(
                affected_slots, _SLOT_KEY, "left_semi"
            )
            slot_assignments = materialize(_assign_slots_to_sessions(visits), folder)
            sessions.store(
                _aggregate_sessions(visits, slot_assignments),
                batch_id,
                outdated_keys=affected_sessions,
            )

    return sessions.start(messages, process_batch)


def _aggregate_visits(messages: DataFrame) -> DataFrame:
    """Aggregate messages by customer, slot and order."""
    slot = period_number("timestamp", _SESSION_GAP).alias("slot")
    return messages.groupBy("customer_id", slot, "order_id").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        count("*").alias("messages"),
    )


def _assign_slots_to_sessions(visits: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_micros = unix_micros("first") - unix_micros(lag("last").over(customer_window))
    return (
        visits.groupBy("customer_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", gap_micros > _SESSION_GAP * MICROS_PER_SECOND)
        .select(
            "customer_id",
            "slot",
            count_if("opens").over(customer_window).alias("session"),
        )
    )


def _aggregate_sessions(visits: DataFrame, slot_assignments: DataFrame) -> DataFrame:
    return (
        visits.join(slot_assignments, _SLOT_KEY)
        .groupBy("customer_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("messages").alias("messages"),
            count_distinct("order_id").alias("orders"),
        )
        .drop("session")
    )


def _is_adjacent_to_slots(slots: set[int]) -> Column:
    """Match stored sessions within one slot of any of ``slots``, pruning earlier day partitions."""
    start = col("session_start")
    end = col("session_end")
    overlaps = [
        (end >= period_start(first - 1, _SESSION_GAP))
        & (start < period_start(last + 2, _SESSION_GAP))
        for first, last in to_consecutive_ranges(slots)
    ]
    first_day = utc_day(period_start(min(slots) - 1, _SESSION_GAP))
    return (col(keyed_tables.DAY_COLUMN) >= first_day) & any_of(overlaps)


def _with_slots(sessions: DataFrame, margin: int = 0) -> DataFrame:
    first_slot, last_slot = (
        period_number(name, _SESSION_GAP) for name in ("session_start", "session_end")
    )
    return sessions.withColumn(
        "slot", explode(sequence(first_slot - margin, last_slot + margin))
    )
