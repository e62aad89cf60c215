"""Analyze delivery reports, retry failures and reconcile source files against the message log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    substring,
    unix_micros,
    when,
)

from orderloom.functions.amounts import sum_or_zero
from orderloom.functions.messages import digest
from orderloom.functions.timestamps import utc_hour
from orderloom.operators.publishing import with_message_key
from orderloom.scratch import materialize
from orderloom.sources.topics import Topic

_LINE_KEY = ["file_name", "line_no"]


def count_hourly_outcomes(reports: DataFrame) -> DataFrame:
    """Count attempts per topic, UTC hour and error (null on success) from deduplicated reports."""
    hourly_attempts = F.sum("attempts").over(Window.partitionBy("topic", "hour_start"))
    return (
        reports.distinct()
        .groupBy("topic", utc_hour("reported_at").alias("hour_start"), "error")
        .agg(count("*").alias("attempts"), count_distinct(*_LINE_KEY).alias("lines"))
        .withColumn("share", col("attempts") / hourly_attempts)
    )


def find_undelivered_lines(reports: DataFrame) -> DataFrame:
    """Return lines whose delivery attempts all failed, with the failure count and latest error."""
    newest_first = struct((-unix_micros("reported_at")).alias("age"), "error")
    return (
        reports.distinct()
        .groupBy(*_LINE_KEY)
        .agg(
            count("*").alias("failures"),
            F.min(newest_first)["error"].alias("last_error"),
            bool_and(col("error").isNotNull()).alias("all_failed"),
        )
        .filter("all_failed")
        .drop("all_failed")
    )


def retry_failures(reports: DataFrame, lines: DataFrame, topic: Topic) -> DataFrame:
    """Republish undelivered lines to the topic and return the records sent."""
    undelivered = find_undelivered_lines(reports.filter(col("topic") == topic.name))
    retries = materialize(
        with_message_key(lines.join(undelivered, _LINE_KEY))
        .filter(col("key").isNotNull())
        .select(*undelivered.columns, "key", col("line").alias("value"))
    )
    topic.publish(retries.orderBy(_LINE_KEY))
    return retries


def find_failed_lines_in_topic(
    reports: DataFrame, lines: DataFrame, topic: Topic
) -> DataFrame:
    """Return lines whose attempts all failed but whose content is already in the topic.

    This happens when an acknowledgement times out or an identical line was sent successfully.
    Retrying these lines would create duplicates.
    """
    undelivered = find_undelivered_lines(reports.filter(col("topic") == topic.name))
    line_digests = lines.join(undelivered, _LINE_KEY).select(
        *undelivered.columns, digest("line").alias("digest")
    )
    return line_digests.join(
        materialize(_count_messages_by_digest(topic.read())), "digest"
    ).drop("digest")


def audit_files(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each file's lines that are missing, found once or found multiple times in the log.

    Both sides are pre-aggregated by digest, so even a heavily duplicated line contributes only one
    row per file to the join.
    """
    line_counts = lines.groupBy("file_name", digest("line").alias("digest")).agg(
        count("*").alias("copies")
    )
    matches = col("matches")
    copies = col("copies")
    return (
        line_counts.join(_count_messages_by_digest(messages), "digest", "left")
        .groupBy("file_name")
        .agg(
            F.sum(copies).alias("lines"),
            sum_or_zero(when(matches.isNull(), copies)).alias("missing"),
            sum_or_zero(when(matches == 1, copies)).alias("found_once"),
            sum_or_zero(when(matches > 1, copies)).alias("found_repeatedly"),
        )
    )


def _count_messages_by_digest(messages: DataFrame) -> DataFrame:
    """Count messages per ``digest`` as ``matches``, ignoring a trailing newline in the value."""
    value = col("value")
    content = when(
        substring(value, -1, 1) == lit(b"\n"),
        substring(value, 1, octet_length(value) - 1),
    ).otherwise(value)
    return (
        messages.filter(value.isNotNull())
        .groupBy(digest(content).alias("digest"))
        .agg(count("*").alias("matches"))
    )
