"""Tests for the Delta code paths, run without the Delta JAR.

Tables are stored as Parquet but report their format as Delta. Spark must resolve each MERGE against
the real schema before rejecting it as unsupported, and DuckDB then executes the statement.
"""

from dataclasses import replace

import duckdb
import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from orderloom.operators import maintenance
from orderloom.sources.tables import Table
from orderloom.streaming import ingest, upserts
from orderloom.streaming.sinks import batch_appender
from tests.builders import line, make_lines_df, message, order

DESCRIBE_DETAIL_STUB_SQL = """
SELECT 2L numFiles, 6196L sizeInBytes, timestamp_seconds(1) createdAt, now() lastModified,
       'orders' description, map('delta.appendOnly', 'true') properties, 3 minReaderVersion
"""


class FakeDelta:
    """DuckDB-backed Delta fake that records ``commands`` and exposes the merged ``rows``."""

    def __init__(self):
        self.commands = []
        self._database = duckdb.connect()
        self._database.execute("CREATE MACRO get(items, place) AS items[place + 1]")
        self._database.execute(
            "CREATE MACRO slice(items, place, n) AS items[place:place + n - 1]"
        )

    def run(self, real_command, table, statement, dfs):
        self.commands.append(statement.split("{table}")[0].strip())
        if self.commands[-1] == "MERGE INTO":
            with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
                real_command(table, statement, **dfs)
            self._merge(table, statement, dfs)
        elif self.commands[-1] == "INSERT OVERWRITE":
            self._database.from_arrow(dfs["rows"].toArrow()).create("stored")
        return table.spark.sql(DESCRIBE_DETAIL_STUB_SQL)

    def rows(self, columns):
        return self._database.sql(
            f"SELECT {columns} FROM stored ORDER BY ALL"
        ).fetchall()

    def _merge(self, table, statement, dfs):
        for name, df in {"initial": table.read(), **dfs}.items():
            self._database.register(name, df.toArrow())
        self._database.execute("CREATE TABLE IF NOT EXISTS stored AS FROM initial")
        view_names = {name: name for name in dfs}
        self._database.execute(
            statement.format(table="stored", **view_names).replace("`", '"')
        )


@pytest.fixture
def delta(monkeypatch):
    delta = FakeDelta()
    real_storage = Table.storage
    real_command = Table.command
    monkeypatch.setattr(
        Table, "storage", lambda table: replace(real_storage(table), format="delta")
    )
    monkeypatch.setattr(
        Table, "command", lambda *args, **dfs: delta.run(real_command, *args, dfs)
    )
    return delta


def spy_on_writer(monkeypatch, writer_class) -> dict:
    """Capture the format and options passed to writers, which continue to write Parquet."""
    captured = {}
    monkeypatch.setattr(
        writer_class, "format", lambda self, name: captured.update(format=name) or self
    )
    monkeypatch.setattr(
        writer_class,
        "options",
        lambda self, **options: captured.update(options) or self,
    )
    return captured


def test_ingest_uses_native_delta_sink(spark, delta, log, table, settings, monkeypatch):
    table.create(make_lines_df(spark, [line(0)]))
    captured = spy_on_writer(monkeypatch, DataStreamWriter)
    log.send(message(order(1)))
    query = ingest.start_ingest(log.topic, table, settings)
    query.awaitTermination()
    assert (
        captured == {"format": "delta"}
        and "Foreach" not in query.lastProgress.sink.description
    )


def test_batch_append_sets_idempotent_write_options(
    spark, delta, table, settings, monkeypatch
):
    df = make_lines_df(spark, [line(1)])
    captured = spy_on_writer(monkeypatch, DataFrameWriter)
    batch_appender(table, df.schema, settings)(df, 5)
    assert captured == {
        "format": "delta",
        "txnAppId": settings.identity(spark),
        "txnVersion": 5,
    }


def test_customer_upserts_use_merge(delta, log, table, settings):
    for city, second in [("Oak", 20), ("Ash", 10)]:
        log.send(
            message(order(1, 7, city=city), second), message(order(2, second), second)
        )
        upserts.start_customer_upserts(log.topic, table, settings).awaitTermination()

    assert delta.commands == ["MERGE INTO"] * 2
    columns = "customer_id, change_rows[1].city, epoch(change_least.first_seen) % 60"
    assert delta.rows(columns) == [(7, "Oak", 10), (10, "Elm", 10), (20, "Elm", 20)]


def test_order_upserts_and_erasure_use_merge(spark, delta, log, table, settings):
    for second, versions in [
        (5, [order(1), order(2, 8), order(3)]),
        (9, [order(1, items=[])]),
    ]:
        log.send(*[message(version, second) for version in versions])
        upserts.start_order_upserts(log.topic, table, settings).awaitTermination()
    maintenance.erase_customers(table, spark.range(8, 9).toDF("customer_id"))
    assert delta.rows("order_id, len(change_rows)") == [(1, 0), (2, 0), (3, 1)]


def test_maintenance_uses_delta_commands(spark, delta, table):
    table.create(
        make_lines_df(spark, [line(1, 7), line(1, 7), line(2, 8), line(3, None)])
    )
    maintenance.compact(table)
    maintenance.remove_repeats(table)
    maintenance.erase_customers(table, spark.range(8, 9).toDF("customer_id"))

    assert delta.commands == ["OPTIMIZE", "INSERT OVERWRITE", "MERGE INTO"]
    assert delta.rows("order_id") == [(1,), (3,)]


def test_table_detail_uses_describe_detail(spark, delta, table):
    table.create(spark.range(1))
    detail = table.detail().first()
    assert delta.commands == ["DESCRIBE DETAIL"] and "minReaderVersion" not in detail
    assert (detail.format, detail.numFiles, detail.description) == (
        "delta",
        2,
        "orders",
    )
