"""Tests that micro-batch I/O scales with batch size rather than table size."""

import json
from dataclasses import replace

import pytest

from orderloom.plans.workspace import Dataset
from orderloom.sources.keyed_tables import get_backing_table
from orderloom.streaming import bursts, confirmations, enrichment, sessions, upserts
from tests.builders import (
    add_parquet_file,
    make_arrow_table,
    at,
    line,
    make_lines_df,
    local_path,
    message,
    order,
    make_report,
)
from tests.comparing import collect_sorted_rows

DAY, NOON = 86400, 43200
DAYS, LATE_DAY = 10, 5


def count_appended_rows(run_job, table) -> int:
    """Count the rows appended by ``run_job``, asserting that no existing file is replaced."""
    backing_table = get_backing_table(table)
    files_before = set(backing_table.read().inputFiles())
    run_job()
    files_after = set(backing_table.read().inputFiles())
    assert files_before <= files_after
    return table.spark.read.parquet(*files_after - files_before).count()


def corrupt_partitions(base_dir, pattern, days) -> None:
    """Corrupt the partitions for the given days so that any job reading them fails."""
    partition_dirs = sorted(local_path(base_dir).glob(pattern))
    assert len(partition_dirs) == DAYS
    for day in days:
        for file in partition_dirs[day].rglob("*.parquet"):
            file.write_bytes(b"spoiled")


def corrupt_other_partitions(settings, table, result_days=None) -> None:
    other_days = [day for day in range(DAYS) if day != LATE_DAY]
    corrupt_partitions(settings.checkpoint, "history_*/span=*", other_days)
    corrupt_partitions(table.folder, "*=*", result_days or other_days)


def read_late_batch_changes(table):
    changes_df = (
        get_backing_table(table)
        .read()
        .filter(f"change_day = '{at(LATE_DAY * DAY).date()}'")
    )
    return changes_df.filter("change_version = 1").selectExpr("inline(change_rows)")


@pytest.mark.parametrize(
    "job", [upserts.start_customer_upserts, upserts.start_order_upserts]
)
def test_small_upsert_into_large_table_writes_only_batch_keys(
    log, table, settings, job
):
    log.send(*[message(order(n << 20, n << 20)) for n in range(5000)])
    job(log.topic, table, settings).awaitTermination()

    log.send(
        *[message(order(n << 20, n << 20, city="Oak"), 1) for n in range(0, 5000, 100)]
    )
    assert (
        count_appended_rows(
            lambda: job(log.topic, table, settings).awaitTermination(), table
        )
        == 50
    )
    assert collect_sorted_rows(table.read().groupBy("city").count()) == [
        ("Elm", 4950),
        ("Oak", 50),
    ]


@pytest.mark.parametrize(
    ("job", "unread_results", "written", "new_rows"),
    [
        # The session containing the late message could end on any later day.
        (sessions.start_sessions, range(LATE_DAY), 2, [(4, 4)]),
        (bursts.start_burst_alerts, None, 4, [(4,)] * 4),
    ],
    ids=["sessions", "bursts"],
)
def test_late_message_skips_unaffected_partitions(
    log, table, settings, job, unread_results, written, new_rows
):
    timestamps = [
        day * DAY + NOON + second for day in range(DAYS) for second in range(3)
    ]
    log.send(
        *[
            message(order(ts, customer_id), ts)
            for ts in timestamps
            for customer_id in range(20)
        ]
    )
    job(log.topic, table, settings).awaitTermination()

    corrupt_other_partitions(settings, table, unread_results)
    log.send(message(order(1, 7), LATE_DAY * DAY + NOON + 60))
    num_appended = count_appended_rows(
        lambda: job(log.topic, table, settings).awaitTermination(), table
    )
    assert (
        num_appended == written
        and collect_sorted_rows(read_late_batch_changes(table)) == new_rows
    )


def test_late_confirmation_skips_unaffected_partitions(
    spark, tmp_path, log, table, settings
):
    def run_job():
        reports_df = Dataset(spark, str(tmp_path)).stream("delivery_reports")
        confirmations.start_confirmations(
            reports_df, log.topic, table, settings
        ).awaitTermination()

    reports = [
        make_report(day, day * DAY + NOON + 9, offset=day) for day in range(DAYS)
    ]
    add_parquet_file(
        tmp_path / "delivery_reports.parquet",
        make_arrow_table("delivery_reports", reports),
    )
    log.send(
        *[message(None, day * DAY + NOON, offset=100 + day) for day in range(DAYS)]
    )
    run_job()

    corrupt_other_partitions(settings, table)
    log.send(message(None, LATE_DAY * DAY + NOON, offset=LATE_DAY))
    assert count_appended_rows(run_job, table) == 1
    assert collect_sorted_rows(read_late_batch_changes(table)) == [
        (at(LATE_DAY * DAY + NOON), True)
    ]


def test_enrichment_batch_skips_history_and_other_customers_facts(
    spark, tmp_path, log, work, table, settings, monkeypatch
):
    customer_ids = [n << 12 for n in range(DAYS)]
    table.create(
        make_lines_df(
            spark,
            [line(n, customer_id) for customer_id in customer_ids for n in range(3)],
        )
    )
    monkeypatch.setattr(enrichment, "fresh_folder", lambda _: str(tmp_path / "facts"))
    enriched_topic = work.empty_topic()
    live_settings = replace(settings, until_caught_up=False)
    query = enrichment.start_enrichment(log.topic, enriched_topic, table, live_settings)

    corrupt_partitions(str(tmp_path / "facts"), "span=*", range(1, DAYS))
    for file in local_path(table.folder).glob("*.parquet"):
        file.write_bytes(b"spoiled")
    log.send(message(order(9, customer_ids[0])))
    query.processAllAvailable()
    assert json.loads(enriched_topic.read().first().value)["past_orders"] == 3
