"""Publishing order files to a topic. The malformed lines are synthetic test data."""

import os
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from orderloom import folders
from orderloom.operators import log_health, publishing
from orderloom.operators.publishing import PublishCounts, RejectedLinesError
from orderloom.schemas import SchemaMismatchError
from orderloom.sources.order_files import (
    sort_by_file_position,
    read_order_files,
    write_order_files,
)
from orderloom.sources.topics import FolderTopic
from orderloom.streaming.publisher import start_publisher
from orderloom.streaming.upserts import start_order_upserts
from tests.builders import (
    add_parquet_file,
    make_file_lines,
    make_df,
    order,
    session_setting,
)
from tests.comparing import collect_sorted_rows

EXPECTED_MESSAGE_KEYS = {
    order(1, 256): "256",
    f" {order(2, -3, items=[])}\t": "-3",
    order(3, 10**30): str(10**30),
    order(4, 'Zoë "7"'): 'Zoë "7"',
    order(5, ""): "",
    order(6, "2.0"): "2.0",
}
REJECTED_ORDERS = [
    order(7, None),
    order(8, 2.0),
    order(9, True),
    order(10, [1]),
    "{}",
    "",
    order()[:-1],
]


@pytest.fixture
def drop(tmp_path):
    """Provide a function that writes an order file to the input folder and returns that folder."""
    folder = tmp_path / "files"
    folder.mkdir()

    def write_file(name, lines):
        (folder / name).write_text(
            "".join(f"{text}\r\n" for text in lines), encoding="utf-8"
        )
        return str(folder)

    return write_file


def test_lines_are_published_unchanged_and_keyed_by_customer(spark, log, drop):
    lines_df = read_order_files(
        spark, drop("a.json", [*EXPECTED_MESSAGE_KEYS, *REJECTED_ORDERS])
    )

    assert publishing.publish_lines(lines_df, log.topic) == PublishCounts(
        len(EXPECTED_MESSAGE_KEYS), len(REJECTED_ORDERS)
    )
    published_df = log.topic.read().select("value", "key")
    assert collect_sorted_rows(published_df) == collect_sorted_rows(
        [(text.encode(), key.encode()) for text, key in EXPECTED_MESSAGE_KEYS.items()]
    )


def test_strict_publish_sends_nothing_if_any_line_is_rejected(spark, log, drop):
    lines_df = read_order_files(spark, drop("a.json", [order(), "{}"]))
    with pytest.raises(RejectedLinesError, match="1 lines"):
        publishing.publish_lines(lines_df, log.topic, strict=True)
    assert log.topic.read().isEmpty()


def test_publish_report_lists_counts_by_file_name(spark, log, drop):
    drop("first drop.json", [order(), "{}"])
    lines_df = read_order_files(spark, drop("second+100%.json", ["", "x"]))

    assert collect_sorted_rows(publishing.publish_with_report(lines_df, log.topic)) == [
        ("first drop.json", 2, 1, 1, 0, len(order())),
        ("second+100%.json", 2, 0, 0, 2, 0),
    ]


def test_failed_publish_raises_original_error_and_writes_no_messages(spark, log):
    line = when(col("id") < 3, order()).otherwise(raise_error("connection reset"))
    with pytest.raises(PySparkException, match="connection reset"):
        publishing.publish_lines(spark.range(4).select(line.alias("line")), log.topic)
    assert log.topic.read().isEmpty()


def test_offsets_are_contiguous_across_publishes(spark, log, drop):
    lines_df = read_order_files(spark, drop("a.json", [order(1), "x", order(2)]))
    for _ in range(2):
        publishing.publish_lines(lines_df, replace(log.topic, partitions=1))

    assert collect_sorted_rows(log.topic.read().select("partition", "offset")) == [
        (0, n) for n in range(4)
    ]
    log.topic.check_retained({0: 0})


def test_key_spanning_tasks_stays_in_one_partition_in_file_order(
    spark, log, table, drop, as_if_large
):
    payloads = [
        order(n, 7 if n % 2 else n) if n % 50 else "broken" for n in range(3000)
    ]
    drop("b.json", payloads[1000:])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "50000"):
        lines_df = read_order_files(spark, drop("a.json", payloads[:1000]))
        publishing.publish_with_outcomes(lines_df, log.topic, table)
        publishing.publish_lines(lines_df, replace(log.topic, partitions=3))

    assert log_health.scattered_keys(log.topic.read()).isEmpty()
    hot_key_rows = (
        log.topic.read().filter("key = binary('7')").select("*", "_metadata.file_name")
    )
    hot_key_rows = hot_key_rows.orderBy("offset").collect()
    assert [row.value.decode() for row in hot_key_rows] == payloads[1::2] * 2
    assert len({row.file_name for row in hot_key_rows[:1500]}) >= 4
    outcomes = table.read().orderBy("file_name", "line_no").collect()
    assert [row.line for row in outcomes] == payloads
    assert [row.line_no for row in outcomes] == [*range(1, 1001), *range(1, 2001)]


def test_upsert_keeps_version_from_later_file(spark, log, table, settings, drop):
    drop("2.json", [order(1, city="Oak"), order(2), order(3)])
    publishing.publish_lines(
        read_order_files(spark, drop("1.json", [order(1)])), log.topic
    )
    start_order_upserts(log.topic, table, settings).awaitTermination()
    assert table.read().filter("order_id = 1").first().city == "Oak"


def test_publish_scans_topic_only_after_crash(spark, log, drop, monkeypatch, fail_at):
    lines_df = read_order_files(spark, drop("a.json", [order()]))
    with monkeypatch.context() as patch:
        patch.setattr(FolderTopic, "read", pytest.fail)
        for _ in range(2):
            publishing.publish_lines(lines_df, log.topic)
        with fail_at(folders, "write_text", call=2):
            publishing.publish_lines(lines_df, log.topic)
    publishing.publish_lines(lines_df, log.topic)
    assert collect_sorted_rows(log.topic.read().select("offset")) == [
        (n,) for n in range(4)
    ]


def test_order_file_round_trip_preserves_lines_and_byte_order_marks(spark, tmp_path):
    bom_line = "\ufeff" + order()
    lines = make_file_lines("007", 1, [bom_line, "", bom_line]) + make_file_lines(
        "a b/c.json", 1, ["x", " y "]
    )
    lines[2]["line_no"] = 1 << 20
    write_order_files(
        make_df(spark, "order_file_lines", lines[::-1]), str(tmp_path / "restored")
    )

    restored = sort_by_file_position(
        read_order_files(spark, str(tmp_path / "restored"))
    ).collect()
    assert [tuple(row) for row in restored] == [
        (line["file_name"], line["line"]) for line in lines
    ]


def test_streaming_publisher_sends_each_file_once_regardless_of_age(
    log, settings, drop
):
    for order_id in (1, 2):
        folder = drop(f"{order_id}.json", [order(order_id), "x"])
        os.utime(f"{folder}/{order_id}.json", (0, 10**9 / order_id))
        start_publisher(folder, log.topic, settings).awaitTermination()

    assert collect_sorted_rows(log.topic.read().select("value")) == [
        (order(n).encode(),) for n in (1, 2)
    ]


def test_folder_topic_rejects_mismatched_schema(log):
    add_parquet_file(log.topic.folder, pa.table({"key": ["7"]}))
    with pytest.raises(SchemaMismatchError, match="key should be binary but is string"):
        log.topic.stream()
