"""Detect a topic's hot keys with fixed-size frequent-items sketches.

Keys are never shuffled. Each task sketches its own messages, and the sketches are merged in two
stages so that no single task receives them all. Only the first stage is kept as streaming state.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.messages import decode_utf8
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.results import ResultTable
from orderloom.streaming.settings import StreamSettings, with_state_partitions

_NUM_SKETCHES = 32


def start_hot_keys(
    topic: Topic, table: Table, settings: StreamSettings, min_share: float = 0.002
) -> StreamingQuery:
    """Maintain a table of the keys that account for at least ``min_share`` of keyed messages.

    The estimation error is under a fifth of that share. The threshold is lowered by the same
    amount, so no hot key is missed and no key below half the share is reported.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    max_items_tracked = math.ceil(20 / min_share)
    sketches = (
        topic.stream()
        .dropna(subset="key")
        .select(
            F.hex("key").alias("key"),
            pmod(spark_partition_id(), _NUM_SKETCHES).alias("part"),
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(key, {max_items_tracked})").alias("sketch"),
            count("*").alias("messages"),
        )
    )

    def estimate_hot_keys(partial_sketches: DataFrame) -> DataFrame:
        combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
        top_k = expr(
            f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / min_share)})"
        )
        # Without a grouping key, Spark 4.1 fails to combine sketches if a partition is empty.
        return (
            partial_sketches.groupBy(lit(True))
            .agg(top_k.alias("top"), F.sum("messages").alias("total_messages"))
            .select(inline("top").alias("key", "estimated_messages"), "total_messages")
            .filter(
                col("estimated_messages") / col("total_messages") >= 0.8 * min_share
            )
            .withColumn("key", unhex("key"))
            .withColumn("key", decode_utf8("key"))
        )

    results = ResultTable(table, settings, estimate_hot_keys(sketches).schema, key=[])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        results.store(estimate_hot_keys(batch), batch_id)

    return results.start(with_state_partitions(sketches), write_batch, "complete")
