"""Tests for catalog table writes, metadata, loading and maintenance."""

import datetime
import os

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, xxhash64

from orderloom.operators import loading, maintenance
from orderloom.schemas import SchemaMismatchError
from orderloom.sources.keyed_tables import KeyedTable, get_backing_table
from orderloom.sources.tables import Table
from orderloom.streaming.results import ResultTable
from tests.builders import (
    add_parquet_file,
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
INITIAL_ROWS = [(1, "A"), (2, "B")]


@pytest.fixture
def labels(spark, table):
    table.create(spark.sql("VALUES (1L, 'A'), (2L, 'B') AS labels(id, value)"))
    return table


def get_active_files(table) -> set[str]:
    return set(table.read().inputFiles())


def get_outdated_files(table) -> set[str]:
    return {
        row.path.replace("file:", "file://") for row in table.outdated_files().collect()
    }


def test_creates_managed_table_from_local_rows_with_qualified_name(spark):
    spark.sql("CREATE SCHEMA shop")
    table = Table(spark, "spark_catalog.shop.labels", format="orc")

    table.create(INITIAL_ROWS, ["id", "value"])
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    table.append([("A", 3), ("B", 4)], ["value", "id"])
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (3, "A"), (4, "B")]
    assert table.detail().first()[:2] == ("orc", "spark_catalog.shop.labels")


def test_single_partition_write_adds_one_file(spark, table):
    table.create(spark.range(2, numPartitions=1))
    after_create = table.detail().first()
    table.append(spark.range(2, numPartitions=1))
    after_append = table.detail().first()

    assert (after_create.numFiles, after_append.numFiles) == (1, 2)
    assert after_append.sizeInBytes == 2 * after_create.sizeInBytes


def test_create_fails_and_preserves_data_if_table_exists(spark, labels):
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        labels.create(spark.range(3))
    assert collect_sorted_rows(labels.read()) == INITIAL_ROWS


@pytest.mark.parametrize(
    "columns",
    [
        "3 id",
        "3 id, '' value, 0 more",
        "3 id, 'C' label",
        "3.5d id, 'C' value",
        "'3' id, '' value",
    ],
)
def test_append_rejects_schema_mismatch(spark, labels, columns):
    with pytest.raises(SchemaMismatchError):
        labels.append(spark.sql(f"SELECT {columns}"))
    assert collect_sorted_rows(labels.read()) == INITIAL_ROWS


def test_append_widens_narrower_types(spark, labels):
    labels.append(spark.sql("SELECT 3 id, NULL value"))
    assert collect_sorted_rows(labels.read()) == [*INITIAL_ROWS, (3, None)]


def test_add_columns_rejects_existing_column_with_different_type(labels):
    with pytest.raises(SchemaMismatchError):
        labels.add_columns("value int")


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_detail_describes_empty_and_populated_table(spark, table, partition_by):
    df = spark.range(4, numPartitions=1).withColumn("day", col("id") % 2)
    table.ensure(df.schema, partition_by)
    assert table.detail().first()[3:6] == (partition_by, 0, 0)

    table.append(df)
    file_sizes = [
        file.stat().st_size for file in local_path(table.folder).rglob("part*")
    ]
    assert table.detail().first()[3:6] == (
        partition_by,
        len(file_sizes),
        sum(file_sizes),
    )


def test_failed_rewrite_leaves_table_unchanged(labels):
    detail = labels.detail().first()
    with pytest.raises(PySparkException, match="disk full"):
        labels.replace(labels.read().withColumn("value", raise_error("disk full")))
    assert (
        collect_sorted_rows(labels.read()) == INITIAL_ROWS
        and labels.detail().first() == detail
    )


def test_reregistered_table_reads_last_committed_rewrite(spark, labels):
    schema = labels.read().schema
    for _ in range(2):
        labels.replace(labels.read().withColumn("id", col("id") * 10))
    labels.read().limit(1).write.parquet(labels.spare_folder())

    for register in (
        lambda: labels.ensure(schema),
        lambda: labels.attach(labels.folder),
    ):
        unregister_table(labels)
        register()
        assert collect_sorted_rows(labels.read()) == [(100, "A"), (200, "B")]


def test_reregistered_table_includes_added_columns(spark, table):
    table.create(spark.range(40))
    table.add_columns("note string")
    add_parquet_file(table.folder, pa.table({"id": [40], "note": ["new"]}), name="z")

    unregister_table(table)
    table.attach(table.folder)
    assert collect_sorted_rows(table.read().filter("id = 40")) == [(40, "new")]


def test_table_supports_relative_path_with_spaces(spark, work, tmp_path):
    table = Table(spark, work.unique("nearby"), os.path.relpath(tmp_path / "my table"))
    table.create(spark.range(2))
    assert list((tmp_path / "my table").glob("part*"))
    table.replace(table.read().filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(1,)]

    for register in (
        lambda: table.ensure(spark.range(0).schema),
        lambda: table.attach(table.folder),
    ):
        unregister_table(table)
        register()
        assert (
            collect_sorted_rows(table.read()) == [(1,)]
            and table.detail().first().numFiles > 0
        )
        assert table.outdated_files().count() == len(
            list((tmp_path / "my table").glob("part*"))
        )


def test_keyed_table_supports_relative_path(spark, work, settings, tmp_path):
    table = Table(spark, work.unique("nearby"), os.path.relpath(tmp_path / "my table"))
    for batch_id in range(2):
        batch_df = spark.range(batch_id, batch_id + 1).withColumn("value", lit("a"))
        ResultTable(table, settings, batch_df.schema, ["id"]).store(batch_df, batch_id)
        assert collect_sorted_rows(table.read()) == [
            (n, "a") for n in range(batch_id + 1)
        ]
        unregister_table(table)


def test_compaction_uses_target_file_size_and_is_idempotent(spark, table):
    df = spark.range(40_000, numPartitions=40).select(xxhash64("id").alias("id"))
    table.create(df)

    maintenance.compact(table, file_bytes=100_000)
    compacted_files = get_active_files(table)
    maintenance.compact(table, file_bytes=100_000)
    assert len(compacted_files) == 4 and get_active_files(table) == compacted_files
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_deduplication_is_idempotent(spark, table):
    table.create(make_lines_df(spark, [line(1), line(1), line(1, city="elm"), line(2)]))

    assert sorted(
        row.copies for row in maintenance.remove_repeats(table).collect()
    ) == [1, 1, 2]
    deduplicated_files = get_active_files(table)
    assert sorted(
        row.copies for row in maintenance.remove_repeats(table).collect()
    ) == [1, 1, 1]
    assert (
        collect_order_ids(table) == [1, 1, 2] and "copies" not in table.read().columns
    )
    assert get_active_files(table) == deduplicated_files


def test_repeated_customer_erasure_rewrites_no_files(spark, table):
    table.create(
        make_lines_df(spark, [line(1, 7), line(1, 7), line(2, 8), line(3, None)])
    )
    tombstoned_df = maintenance.find_tombstoned_customers(
        make_messages_df(spark, [message(None, key=b"7")])
    )

    files_before_erasure = get_active_files(table)
    assert not get_outdated_files(table)
    assert maintenance.erase_customers(table, tombstoned_df) == 2
    assert get_outdated_files(table) == files_before_erasure
    files_after_erasure = get_active_files(table)
    assert maintenance.erase_customers(table, tombstoned_df) == 0
    assert (
        collect_order_ids(table) == [2, 3]
        and get_active_files(table) == files_after_erasure
    )


def test_offset_range_backfill_preserves_existing_files(spark, log, table):
    table.create(make_lines_df(spark, [line(1)]))
    initial_files = get_active_files(table)
    log.send(*[message(order(n)) for n in range(4)], message(order(4), partition=1))

    loading.backfill(log.topic, table, start={0: 1}, end={0: 3})
    assert collect_order_ids(table) == [
        1,
        1,
        2,
        4,
    ] and initial_files < get_active_files(table)


def test_insert_new_lines_is_idempotent(spark, table):
    table.create(make_lines_df(spark, [line(1, item_id=1)]))
    messages_df = make_messages_df(
        spark, [message(order(1, items=[make_item(1), make_item(2), make_item(None)]))]
    )

    assert [
        row.item_id for row in loading.insert_new_lines(messages_df, table).collect()
    ] == [2]
    assert loading.insert_new_lines(messages_df, table).isEmpty()
    assert collect_order_ids(table) == [1, 1]


def test_reloading_one_day_preserves_other_partitions(spark, table):
    loading.load_days(
        make_messages_df(spark, [message(order(1), -1), message(order(2), 0)]), table
    )
    previous_day_files = {
        file for file in get_active_files(table) if "order_day=2025-03-02" in file
    }

    corrections = [
        message(order(3), -1),
        message(order(4), SECONDS_PER_DAY - 1),
        message(order(5), SECONDS_PER_DAY),
    ]
    loading.load_days(
        make_messages_df(spark, corrections), table, datetime.date(2025, 3, 3)
    )
    assert (
        collect_order_ids(table) == [1, 4]
        and previous_day_files
        and previous_day_files < get_active_files(table)
    )

    unregister_table(table)
    table.attach(table.folder)
    assert collect_order_ids(table) == [1, 4]


def test_upsert_preserves_existing_files_and_compaction_merges_them(
    spark, work, table, settings
):
    def make_df(values):
        return spark.sql(
            f"SELECT bigint(id) id, value FROM VALUES {values} AS rows(id, value)"
        )

    initial_df = make_df("(NULL, 'a'), (1, 'a'), (2, 'a'), (3, 'a')")
    ResultTable(table, settings, initial_df.schema, ["id"]).store(
        initial_df, batch_id=9
    )
    backing_table = get_backing_table(table)
    initial_files = get_active_files(backing_table)

    restarted_sink = ResultTable(
        table, work.stream_settings("new"), initial_df.schema, ["id"]
    )
    restarted_sink.store(
        make_df("(NULL, 'b'), (3, 'b')"), 0, outdated_keys=make_df("(1, ''), (3, '')")
    )
    restarted_sink.store(make_df("(6, 'b')"), 1)
    expected = collect_sorted_rows([(None, "b"), (2, "a"), (3, "b"), (6, "b")])
    assert collect_sorted_rows(
        table.read()
    ) == expected and initial_files < get_active_files(backing_table)

    uncompacted_files = get_active_files(backing_table)
    maintenance.compact(table)
    assert (
        backing_table.read().count() == 4
        and get_outdated_files(backing_table) == uncompacted_files
    )
    unregister_table(table)
    KeyedTable.reopen(table)
    assert collect_sorted_rows(table.read()) == expected


def test_result_table_rejects_existing_non_keyed_table(labels, settings):
    with pytest.raises(ValueError, match="not a keyed table"):
        ResultTable(labels, settings, labels.read().schema, ["id"])


def test_detail_reports_timestamps_description_and_properties(spark, labels):
    labels.annotate("it's a \\ test", layer="raw")
    before = labels.detail().first()
    labels.append(spark.sql("SELECT 3 id, 'C' value"))
    after = labels.detail().first()

    assert (
        before.createdAt == after.createdAt <= before.lastModified < after.lastModified
    )
    assert datetime.datetime.now() - before.createdAt < datetime.timedelta(minutes=5)
    assert (after.description, after.properties) == ("it's a \\ test", {"layer": "raw"})
