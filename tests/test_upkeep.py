"""Tests for maintenance rewrites with concurrent streams and on partitioned and keyed tables."""

import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from orderloom.operators import loading, maintenance
from orderloom.sources import leases
from orderloom.sources.keyed_tables import get_backing_table
from orderloom.sources.tables import TableInUseError
from orderloom.streaming import ingest, totals, upserts
from orderloom.streaming.following import SourceRewrittenError
from tests.builders import (
    unregister_table,
    make_item,
    line,
    make_lines_df,
    local_path,
    message,
    make_messages_df,
    order,
)
from tests.comparing import collect_order_ids, collect_sorted_rows

SECONDS_PER_DAY = 86400


def erase_8(table):
    return maintenance.erase_customers(
        table, table.spark.range(8, 9).toDF("customer_id")
    )


REWRITE_OPERATIONS = [maintenance.compact, maintenance.remove_repeats, erase_8]


def get_active_files(table, path_substring="") -> set[str]:
    return {file for file in table.read().inputFiles() if path_substring in file}


def read_retained_text(table) -> str:
    """Return, as text, all table data that would remain on disk after outdated files expire."""
    outdated_files = {
        local_path(row.path)
        for row in get_backing_table(table).outdated_files().collect()
    }
    retained_files = set(local_path(table.folder).rglob("part*")) - outdated_files
    return "".join(
        str(table.spark.read.parquet(str(file)).collect()) for file in retained_files
    )


def test_rewrites_are_rejected_while_ingest_is_running(log, table, settings):
    query = ingest.start_ingest(
        log.topic, table, replace(settings, until_caught_up=False)
    )
    log.send(message(order(1)), message(order(1)), message(order(2, 8)))
    query.processAllAvailable()
    for rewrite in REWRITE_OPERATIONS:
        with pytest.raises(TableInUseError, match=settings.name):
            rewrite(table)
    query.stop()

    for rewrite in REWRITE_OPERATIONS:
        rewrite(table)
    log.send(message(order(3)))
    ingest.start_ingest(log.topic, table, settings).awaitTermination()
    assert collect_order_ids(table) == [1, 3]


def test_lease_from_another_process_blocks_rewrite_until_expired(spark, table):
    table.create(make_lines_df(spark, [line(1, 8)]))
    lease_file = local_path(table.folder) / "_leases" / "elsewhere"
    lease_file.parent.mkdir()
    lease_file.write_text("nightly ingest")
    with pytest.raises(TableInUseError, match="nightly ingest"):
        erase_8(table)
    os.utime(lease_file, (0, 0))
    assert erase_8(table) == 1


@pytest.mark.parametrize(
    ("rewrite", "left"),
    list(zip(REWRITE_OPERATIONS, [[1, 1, 2], [1, 2], [1, 1]], strict=True)),
)
def test_rewrite_during_undetected_ingest_loses_no_data(
    log, table, settings, monkeypatch, rewrite, left
):
    monkeypatch.setattr(leases, "holders", lambda *_: [])
    query = ingest.start_ingest(
        log.topic, table, replace(settings, until_caught_up=False)
    )
    log.send(message(order(1)), message(order(1)), message(order(2, 8)))
    query.processAllAvailable()
    rewrite(table)
    log.send(message(order(3, city="Late")))
    query.processAllAvailable()
    query.stop()
    assert "Late" in read_retained_text(table)

    log.send(message(order(4)))
    for _ in range(2):
        ingest.start_ingest(log.topic, table, settings).awaitTermination()
        assert collect_order_ids(table) == [*left, 3, 4]


def test_rewrite_aborts_on_concurrent_append(spark, table):
    def append_during_rewrite(df):
        table.append(make_lines_df(spark, [line(2)]))
        return df

    table.create(make_lines_df(spark, [line(1)]))
    with pytest.raises(TableInUseError, match="given up"):
        table.rewrite(append_during_rewrite)
    assert collect_order_ids(table) == [1, 2]


def test_product_totals_require_rebuild_after_source_compaction(
    spark, work, table, settings
):
    source_table = work.table("lines")
    source_table.create(
        make_lines_df(spark, [line(n) for n in range(8)]).repartition(4)
    )
    query = totals.start_product_totals(
        source_table, table, replace(settings, until_caught_up=False)
    )
    query.processAllAvailable()
    with pytest.raises(TableInUseError):
        maintenance.compact(source_table)
    query.stop()
    maintenance.compact(source_table)

    with pytest.raises(SourceRewrittenError, match="new checkpoint"):
        totals.start_product_totals(source_table, table, settings)
    with pytest.raises(ValueError, match="new checkpoint"):
        totals.rebuild_product_totals(source_table, table, settings)
    new_settings = work.stream_settings("renewed")
    totals.rebuild_product_totals(source_table, table, new_settings).awaitTermination()
    source_table.append(make_lines_df(spark, [line(9)]))
    totals.start_product_totals(source_table, table, new_settings).awaitTermination()
    assert collect_sorted_rows(table.read().select("product_id", "lines")) == [(10, 9)]


def test_maintenance_rewrites_only_affected_partitions(spark, table):
    orders = [(0, 1, 7), (1, 2, 8), (2, 3, 7), (2, 3, 7), (3, 4, 8), (3, 5, 7)]
    messages = [
        message(order(n, customer_id), day * SECONDS_PER_DAY, offset=n)
        for day, n, customer_id in orders
    ]
    loading.load_days(make_messages_df(spark, messages).coalesce(1), table)
    for offset in range(10, 13):
        table.append(
            table.read().filter("offset = 5").withColumn("offset", lit(offset))
        )
    first_day_files = get_active_files(table, "2025-03-03")

    for rewrite, day in zip(
        REWRITE_OPERATIONS, ["03-06", "03-05", "03-04"], strict=True
    ):
        files_before = get_active_files(table, day)
        rewrite(table)
        assert files_before and not files_before & get_active_files(table, day)
    assert first_day_files and get_active_files(table, "2025-03-03") == first_day_files

    unregister_table(table)
    table.attach(table.folder)
    assert collect_order_ids(table) == [1, 3, 5, 5, 5, 5]


def test_rewrite_handles_nulls_and_special_characters_in_partition_values(spark, table):
    cities = [None, "a/b", "it's 100%", "x=y", "Zoë"]
    lines = [
        line(customer_id, customer_id, city=city)
        for city in cities
        for customer_id in (7, 8)
    ]
    lines_df = make_lines_df(spark, [*lines, line(1, 8, city="gone")])
    table.ensure(lines_df.schema, ["city", "pincode"])
    table.append(lines_df)

    assert erase_8(table) == len(cities) + 1
    for _ in range(2):
        assert collect_sorted_rows(
            table.read().select("city", "order_id")
        ) == collect_sorted_rows((city, 7) for city in cities)
        unregister_table(table)
        table.ensure(lines_df.schema, ["city", "pincode"])


@pytest.mark.parametrize(
    "job", [upserts.start_customer_upserts, upserts.start_order_upserts]
)
def test_erasure_removes_customer_from_keyed_table_and_retained_files(
    log, table, settings, job
):
    versions = [
        order(1, 7),
        order(1, 8, city="Private"),
        order(2, 8, city="Private"),
        order(2, 7),
    ]
    for seconds, version in enumerate(versions):
        log.send(message(version, seconds))
    job(log.topic.limited(1), table, settings).awaitTermination()

    maintenance.remove_repeats(table)
    assert erase_8(table) == 1
    assert collect_sorted_rows(table.read().select("customer_id")) == [(7,)]
    assert "Private" not in read_retained_text(table)


def test_deduplicates_seeded_and_streamed_orders(spark, log, table, settings):
    upserts.seed_current_orders(
        table, make_lines_df(spark, [line(1), line(1), line(2), line(3)])
    )
    log.send(
        message(order(2, items=[make_item(), make_item(), make_item(2)]), 5),
        message(order(3, items=[]), 5),
    )
    upserts.start_order_upserts(log.topic, table, settings).awaitTermination()
    assert collect_order_ids(table) == [1, 1, 2, 2, 2]

    maintenance.remove_repeats(table)
    maintenance.compact(table)
    log.send(message(order(3), 0))
    upserts.start_order_upserts(log.topic, table, settings).awaitTermination()
    assert collect_order_ids(table) == [1, 2, 2]
