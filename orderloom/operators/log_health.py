"""Message log health: partition load, key distribution, offset gaps, late data and consumer lag.

These reports never parse message values or sort an entire log partition in a single task. Where
ordering matters, a partition is split into blocks of consecutive offsets. Blocks are processed
independently and exchange one summary row each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    octet_length,
    struct,
    unix_micros,
    when,
)

from orderloom.functions.amounts import sum_or_zero
from orderloom.functions.messages import decode_utf8
from orderloom.functions.timestamps import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from orderloom.operators.ordering import block_id, with_previous_value
from orderloom.scratch import materialize

_PARTITION_KEY = ["topic", "partition"]
_CONSUMER_PARTITION_KEY = ["query_name", *_PARTITION_KEY]


def partition_load(messages: DataFrame) -> DataFrame:
    """Return message count, offset range, bytes, key statistics and topic share per partition."""
    key_stats = messages.groupBy(*_PARTITION_KEY, "key").agg(
        count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(octet_length("value")).alias("value_bytes"),
    )
    has_key = col("key").isNotNull()
    top_key_entry = F.min(
        when(has_key, struct((-col("messages")).alias("negated"), "key"))
    )
    topic_messages = F.sum("messages").over(Window.partitionBy("topic"))
    return (
        key_stats.groupBy(*_PARTITION_KEY)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            sum_or_zero("value_bytes").alias("value_bytes"),
            sum_or_zero(when(~has_key, col("messages"))).alias("null_keys"),
            count("key").alias("distinct_keys"),
            top_key_entry["key"].alias("top_key"),
            coalesce(-top_key_entry["negated"], lit(0)).alias("top_key_messages"),
        )
        .withColumn("top_key", decode_utf8("top_key"))
        .withColumn("topic_share", col("messages") / topic_messages)
    )


def scattered_keys(messages: DataFrame) -> DataFrame:
    """Return keys that span multiple partitions of a topic and so have no ordering guarantee.

    ``stray_messages`` counts the key's messages outside its most frequent partition.
    """
    return (
        messages.dropna(subset="key")
        .groupBy(*_PARTITION_KEY, "key")
        .count()
        .groupBy("topic", "key")
        .agg(
            count("*").alias("partitions"),
            F.sum("count").alias("messages"),
            (F.sum("count") - F.max("count")).alias("stray_messages"),
        )
        .filter(col("partitions") > 1)
        .withColumn("key", decode_utf8("key"))
    )


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return one row per offset gap between consecutive messages in a partition."""
    gap_start = col("previous") + 1
    offset = col("offset")
    return (
        with_previous_value(
            messages.select(*_PARTITION_KEY, "offset"),
            _PARTITION_KEY,
            "offset",
            "offset",
        )
        .filter(gap_start < offset)
        .select(
            *_PARTITION_KEY,
            gap_start.alias("gap_start"),
            (offset - 1).alias("gap_end"),
            (offset - gap_start).alias("missing"),
        )
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Return late message counts and the maximum lateness for each partition.

    A message is late if its timestamp is older than that of a message with a lower offset.
    A watermark delay shorter than ``max_late_us`` would have dropped messages.
    """
    event_times = messages.select(
        *_PARTITION_KEY,
        "offset",
        block_id("offset").alias("block"),
        unix_micros("timestamp").alias("micros"),
    )
    partition_window = Window.partitionBy(*_PARTITION_KEY).orderBy("block")
    block_window = Window.partitionBy(*_PARTITION_KEY, "block").orderBy("offset")
    prior_blocks_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_max_times = (
        event_times.groupBy(*_PARTITION_KEY, "block")
        .agg(F.max("micros").alias("newest"))
        .select(
            *_PARTITION_KEY,
            "block",
            F.max("newest").over(prior_blocks_window).alias("carried"),
        )
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    delay = col("delay")
    return (
        event_times.join(prior_max_times, [*_PARTITION_KEY, "block"])
        .withColumn(
            "delay",
            greatest("carried", F.max("micros").over(running_window)) - col("micros"),
        )
        .groupBy(*_PARTITION_KEY)
        .agg(
            count("*").alias("messages"),
            count_if(delay > 0).alias("late"),
            count_if(delay > MINUTE * MICROS_PER_SECOND).alias("over_minute"),
            count_if(delay > HOUR * MICROS_PER_SECOND).alias("over_hour"),
            count_if(delay > DAY * MICROS_PER_SECOND).alias("over_day"),
            F.max(delay).alias("max_late_us"),
        )
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest batch's ``next_offset`` per consumer and partition, even after a rewind."""
    return commits.groupBy(_CONSUMER_PARTITION_KEY).agg(
        max_by("next_offset", "batch_id").alias("next_offset")
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count pending messages and offsets that expired unread, per consumer and partition.

    Includes partitions of a consumed topic for which the consumer has never committed an offset.
    """
    earliest_offsets = messages.groupBy(*_PARTITION_KEY).agg(
        F.min("offset").alias("lowest")
    )
    subscriptions = commits.select("query_name", "topic").distinct()
    consumer_offsets = materialize(
        subscriptions.join(earliest_offsets, "topic").join(
            get_committed_offsets(commits), _CONSUMER_PARTITION_KEY, "full"
        )
    )
    next_offset = col("next_offset")
    # Safe to broadcast: one row per consumer and partition, regardless of log size.
    backlog = (
        messages.join(broadcast(consumer_offsets), _PARTITION_KEY)
        .filter(next_offset.isNull() | (col("offset") >= next_offset))
        .groupBy(_CONSUMER_PARTITION_KEY)
        .agg(count("*").alias("pending"), F.min("timestamp").alias("oldest_pending"))
    )
    return consumer_offsets.join(backlog, _CONSUMER_PARTITION_KEY, "left").select(
        *_CONSUMER_PARTITION_KEY,
        next_offset,
        coalesce("pending", lit(0)).alias("pending"),
        "oldest_pending",
        greatest(col("lowest") - next_offset, lit(0)).alias("expired_offsets"),
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return commits that rewound a consumer's partition offset, a source of duplicate rows."""
    consumer_offsets = commits.select(
        *_CONSUMER_PARTITION_KEY, "batch_id", "committed_at", "next_offset"
    )
    offsets_reread = col("previous") - col("next_offset")
    return (
        with_previous_value(
            consumer_offsets, _CONSUMER_PARTITION_KEY, "batch_id", "next_offset"
        )
        .filter(offsets_reread > 0)
        .select(*consumer_offsets.columns, offsets_reread.alias("offsets_reread"))
    )
