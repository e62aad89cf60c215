"""End-to-end CLI tests, from publishing order files to table maintenance."""

import json
import shlex

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom import cli
from orderloom.sources.tables import Table
from orderloom.sources.topics import KafkaTopic
from tests.builders import (
    add_parquet_file,
    make_arrow_table,
    at,
    make_commit,
    unregister_table,
    make_df,
    line,
    make_lines_df,
    message,
    order,
)
from tests.comparing import collect_order_ids, collect_sorted_rows

TOPIC_ARGS = "--topic shop_orders --messages {home}/topic"
TABLE_ARGS = "--table {table} --location {home}/table"
STREAM_ARGS = "--checkpoint {home}/checkpoint --until-caught-up"


@pytest.fixture
def run(spark, table, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(shlex.split(" ".join(args).format(home=tmp_path, table=table.name)))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "orders.json").write_text(f"{order(1)}\n{order(2)}\n")
    return str(tmp_path / "files")


def test_publish_ingest_and_maintenance_end_to_end(run, files, table):
    run("publish --strict --partitions 1", files, TOPIC_ARGS)
    run("watch", files, TOPIC_ARGS, "--checkpoint {home}/publisher --until-caught-up")
    run("ingest", TOPIC_ARGS, TABLE_ARGS, STREAM_ARGS)
    assert collect_order_ids(table) == [1, 1, 2, 2]
    assert "|4 " in run("show count --table {table}_elsewhere --location {home}/table")

    run("tidy compact --table {table}")
    run("backfill", TOPIC_ARGS, TABLE_ARGS, """--start '{{"0": 3}}'""")
    assert collect_order_ids(table) == [1, 1, 2, 2, 2]
    run("tidy dedupe --table {table}")
    assert run("show preview", TABLE_ARGS).count("Ida") == 2
    assert "|parquet|" in run("show detail", TABLE_ARGS)


@pytest.mark.parametrize(
    ("variant", "stored", "companion"),
    [
        ("--add-fields 'channel string'", [1, 1], ""),
        ("--drop-resent", [1], ""),
        ("--latest-only", [1], "_changes"),
        ("--ledger --max-messages 2", [1, 1], "_ledger"),
        ("--quarantine", [1, 1], "_quarantine"),
        ("--take-over saved order_ingest", [1], ""),
    ],
)
def test_ingest_variants(spark, run, log, table, variant, stored, companion):
    make_df(spark, "offset_commits", [make_commit(1, 0, 1)]).createOrReplaceTempView(
        "saved"
    )
    log.send(message(order(1)), message(order(1)))
    log.send(message(None))

    run("ingest", TOPIC_ARGS, TABLE_ARGS, STREAM_ARGS, variant)
    assert collect_order_ids(table) == stored
    assert not Table(spark, table.name + companion).read().isEmpty()


def test_split_topic_satisfies_rate_limit(spark, run, log, table):
    log.send(*[message(order(n)) for n in range(5)])
    run("split {home}/topic {home}/paced --per-file 2")
    run(
        "ingest --ledger --max-messages 2",
        TOPIC_ARGS.replace("/topic", "/paced"),
        TABLE_ARGS,
        STREAM_ARGS,
    )
    ledger_df = Table(spark, f"{table.name}_ledger").read()
    assert collect_sorted_rows(ledger_df.select("batch_no", "last_offset")) == [
        (0, 1),
        (1, 3),
        (2, 4),
    ]


def test_follow_maintains_derived_table(run, log, table):
    log.send(message(order(1), 0), message(order(2, city="Oak"), 1))
    run("follow customers", TOPIC_ARGS, TABLE_ARGS, STREAM_ARGS)
    assert [row.city for row in table.read().collect()] == ["Oak"]

    unregister_table(Table(table.spark, table.name))
    run("tidy compact", TABLE_ARGS)
    assert "Oak" in run("show preview", TABLE_ARGS) and "_changes" in run(
        "show detail", TABLE_ARGS
    )


def test_net_sales_retract_cancelled_order(run, log, table):
    log.send(message(order(1)), message(order(2)), message(order(1, items=[]), 1))
    run("net-sales", TOPIC_ARGS, TABLE_ARGS, STREAM_ARGS)
    assert collect_sorted_rows(
        table.read().select("product_id", "orders", "revenue_cents")
    ) == [(10, 1, 250)]


def test_product_totals_use_separate_table_and_can_be_rebuilt(
    spark, run, table, tmp_path
):
    add_parquet_file(
        tmp_path / "table", make_arrow_table("stored_order_lines", [line(1), line(2)])
    )
    run("product-totals", TABLE_ARGS, STREAM_ARGS)
    run(
        "product-totals --rebuild",
        TABLE_ARGS,
        "--checkpoint {home}/renewed --until-caught-up",
    )
    totals_df = Table(spark, f"{table.name}_products").read()
    assert collect_sorted_rows(totals_df.select("product_id", "lines")) == [(10, 2)]


def test_enrich_publishes_to_output_topic(spark, run, log, table, tmp_path):
    table.create(make_lines_df(spark, [line(1), line(2)]))
    log.send(message(order(3)))
    run(
        "enrich --table {table}",
        TOPIC_ARGS,
        "--to-topic rich --to-messages {home}/rich",
        STREAM_ARGS,
    )
    [published] = pq.read_table(tmp_path / "rich").to_pylist()
    assert (published["topic"], json.loads(published["value"])["past_orders"]) == (
        "rich",
        2,
    )


def test_load_star_is_idempotent(run, table, tmp_path):
    add_parquet_file(
        tmp_path / "input",
        make_arrow_table("stored_order_lines", [line(1), line(2, 8)]),
    )
    for _ in range(2):
        run("load-star {home}/input --load 1", TABLE_ARGS)
    assert collect_sorted_rows(table.read().select("order_id", "customer_key")) == [
        (1, 1),
        (2, 2),
    ]


def test_load_creates_and_appends(run, table, tmp_path):
    add_parquet_file(tmp_path / "input", pa.table({"order_id": [1]}))
    run("load create {home}/input", TABLE_ARGS)
    run("load append {home}/input", TABLE_ARGS)
    assert collect_order_ids(table) == [1, 1]


def test_backfill_skips_existing_lines_and_erase_deletes_requested_lines(
    spark, run, log, table
):
    table.create(make_lines_df(spark, [line(1)]))
    log.send(message(order(1)), message(order(2, 8), key=b"8"), message(None, 9))

    run("backfill --only-new --table {table}", TOPIC_ARGS)
    assert collect_order_ids(table) == [1, 2]
    assert run("erase --table {table}", TOPIC_ARGS) == "1 rows erased\n"
    assert collect_order_ids(table) == [2]


def test_load_days_loads_only_requested_day(run, log, table):
    log.send(message(order(1), -1), message(order(2), 0))
    run("load-days --day 2025-03-02", TOPIC_ARGS, TABLE_ARGS)
    assert collect_order_ids(table) == [1]


def test_reports_read_from_table_or_topic(spark, run, log, table, tmp_path):
    table.create(make_lines_df(spark, [line(product=4711)]))
    log.send(message(order(1, 815)))

    assert "|4711 " in run("report best-sellers --table {table}")
    assert "|815 " in run("analyze repeat-order-chances", TOPIC_ARGS)
    run("analyze demand-forecast", TOPIC_ARGS, "--output {home}/forecast")
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "forecast")
    ) == collect_sorted_rows(
        (10, at(days_ahead * 86400).date(), 1.0) for days_ahead in range(1, 8)
    )


def test_run_writes_plan_output(run, empty_dir, tmp_path):
    run("run count_order_lines", empty_dir, "--output {home}/result")
    assert pq.read_table(tmp_path / "result").to_pylist() == [{"row_count": 0}]


def test_loads_kafka_options_from_file(run, files, tmp_path, monkeypatch):
    # The broker address is a placeholder.
    options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    calls = []
    (tmp_path / "kafka.json").write_text(json.dumps(options))
    monkeypatch.setattr(
        KafkaTopic, "publish", lambda self, df: calls.append((self, df.collect()))
    )

    run("publish", files, "--topic orders --kafka {home}/kafka.json")
    [(topic, messages)] = calls
    assert (topic.name, topic.options, len(messages)) == ("orders", options, 2)


def test_ingest_requires_checkpoint(run):
    with pytest.raises(SystemExit):
        run("ingest", TOPIC_ARGS, TABLE_ARGS)
