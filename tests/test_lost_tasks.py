"""Results are unaffected by tasks that fail partway and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, nullifzero, struct, to_json, udf

from orderloom.operators.publishing import PublishCounts, publish_lines
from orderloom.streaming.sinks import append_stream
from tests.builders import message
from tests.comparing import collect_order_ids, collect_sorted_rows

ROWS_PER_TASK = 1000


def fail_first_task_attempt(df, index_column: str):
    """Return the same rows, but make each task's first attempt fail on its last row."""

    @udf("boolean")
    def inject_failure(is_last_row):
        if is_last_row and TaskContext.get().attemptNumber() == 0:
            raise OSError("planted failure")
        return True

    return df.filter(inject_failure((col(index_column) + 1) % ROWS_PER_TASK == 0))


def test_published_messages_and_counts_are_exact_after_task_retry(spark, log):
    numbers_df = fail_first_task_attempt(
        spark.range(2 * ROWS_PER_TASK, numPartitions=2), "id"
    )
    payload = to_json(struct(nullifzero("id").alias("customer_id")))

    counts = publish_lines(numbers_df.select(payload.alias("line")), log.topic)
    assert counts == PublishCounts(published=2 * ROWS_PER_TASK - 1, rejected=1)
    expected_keys = [(str(n).encode(),) for n in range(1, 2 * ROWS_PER_TASK)]
    assert collect_sorted_rows(log.topic.read().select("key")) == collect_sorted_rows(
        expected_keys
    )
    log.topic.check_retained({0: 0, 1: 0})


@pytest.mark.parametrize("stored", [[], [-1]], ids=["new table", "table with rows"])
def test_stream_writes_exactly_once_after_task_retry(
    spark, log, table, settings, stored
):
    if stored:
        table.create(spark.range(-1, 0).toDF("order_id"))
    for _ in range(2):
        log.send(*[message(None)] * ROWS_PER_TASK)

    stream_df = fail_first_task_attempt(log.topic.stream(), "offset").select(
        col("offset").alias("order_id")
    )
    append_stream(stream_df, table, settings).awaitTermination()
    assert collect_order_ids(table) == [*stored, *range(2 * ROWS_PER_TASK)]
