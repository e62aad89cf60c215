"""Reconcile a publisher's successful delivery reports with the messages in the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.conditions import any_of
from orderloom.functions.timestamps import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    period_number,
    period_start,
    utc_day,
)
from orderloom.scratch import cached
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

_POSITION_KEY = ["topic", "partition", "offset"]
_REPORT_COLUMNS = ["file_name", "line_no", *_POSITION_KEY, "reported_at"]

# A message confirms a report only if it was sent at most this many seconds before the report.
_MAX_DELAY = HOUR


def start_confirmations(
    reports_df: DataFrame, topic: Topic, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the confirmation status of each successful report in the ``reports_df`` stream.

    Reports are written immediately and marked ``confirmed`` when their message arrives. Both sides
    of the join are persisted to files, so either may arrive first, days late, or after a restart.
    Each micro-batch reads only the hours that could contain a match for its rows.
    """
    successes_df = reports_df.filter(col("error").isNull()).select(_REPORT_COLUMNS)
    messages_df = topic.stream().select(
        *_POSITION_KEY,
        "timestamp",
        period_number("timestamp", _MAX_DELAY).alias("period")
    )
    history = HistoryStore(
        table.spark, settings, messages_df.schema, "period", DAY // _MAX_DELAY
    )
    schema = _match_reports_to_messages(successes_df, messages_df).schema
    results = ResultTable(
        table, settings, schema, _REPORT_COLUMNS, day_of="reported_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_messages_df = batch_df.dropna(subset="timestamp").select(
                messages_df.columns
            )
            new_reports_df = batch_df.dropna(subset="reported_at").select(
                _REPORT_COLUMNS
            )
            history.add(new_messages_df, batch_id)
            periods = collect_ticks(
                new_reports_df, period_number("reported_at", _MAX_DELAY)
            )
            history_df = history.read(periods | {period - 1 for period in periods})
            candidates_df = results.rows(
                _candidate_report_predicate(collect_ticks(new_messages_df, "period"))
            )
            confirmed_df = _match_reports_to_messages(
                candidates_df.filter(~col("confirmed")), new_messages_df
            ).filter("confirmed")
            new_results_df = _match_reports_to_messages(
                new_reports_df.distinct(), history_df
            )
            results.store(confirmed_df.unionByName(new_results_df).distinct(), batch_id)

    return results.start(
        successes_df.unionByName(messages_df, allowMissingColumns=True), process_batch
    )


def _candidate_report_predicate(periods: set[int]) -> Column:
    """Build a filter for reports in each period or the next, with partition pruning by day."""
    day = col(keyed_tables.DAY_COLUMN)
    reported_at = col("reported_at")
    time_ranges = [
        (period_start(first, _MAX_DELAY), period_start(last + 2, _MAX_DELAY))
        for first, last in to_consecutive_ranges(periods)
    ]
    day_filter = any_of(
        [day.between(utc_day(start), utc_day(end)) for start, end in time_ranges]
    )
    return day_filter & any_of(
        [reported_at.between(start, end) for start, end in time_ranges]
    )


def _match_reports_to_messages(
    reports_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Left-join reports to their message timestamps. Each join key matches at most one message."""
    delay = unix_micros("reported_at") - unix_micros("timestamp")
    message_time = when(
        delay.between(0, _MAX_DELAY * MICROS_PER_SECOND), col("timestamp")
    )
    return reports_df.join(messages_df, _POSITION_KEY, "left").select(
        *_REPORT_COLUMNS,
        message_time.alias("message_time"),
        message_time.isNotNull().alias("confirmed")
    )
