"""Tests that stateful job output is independent of arrival order, batch boundaries and crashes.

The input is shuffled and delivered in batches. The job restarts for each batch, and every run
simulates a crash just before the checkpoint commit, so each micro-batch is also replayed. The table
is also unregistered from the catalog before the last run.
"""

import os
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from orderloom.operators import maintenance
from orderloom.plans import customers_sql, publishing_sql, sales_sql, tables_sql
from orderloom.plans.workspace import Dataset
from orderloom.sources.keyed_tables import ROWS, KeyedTable
from orderloom.streaming import (
    bursts,
    confirmations,
    hot_keys,
    layers,
    sessions,
    totals,
    upserts,
)
from tests import odd_data
from tests.builders import (
    add_parquet_file,
    make_arrow_table,
    at,
    delete_last_commit,
    unregister_table,
    make_df,
    message,
    order,
)
from tests.comparing import (
    assert_matches_sql,
    collect_order_ids,
    collect_sorted_rows,
    run_sql,
)

NUM_BATCHES = 3
MINUTE, DAY = 60, 86400


def sample(source: str) -> list[dict]:
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{source}.parquet")
    return pq.read_table(path).to_pylist()


def messages() -> list[dict]:
    edge_cases = [
        msg | {"partition": msg["partition"] + 100} for msg in odd_data.messages()
    ]
    return sample("order_messages") + edge_cases


def split_into_random_batches(rows: list[dict]) -> list[list[dict]]:
    rows = random.Random(len(rows)).sample(rows, len(rows))
    return [rows[batch_idx::NUM_BATCHES] for batch_idx in range(NUM_BATCHES)]


@pytest.fixture
def data(spark, tmp_path):
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def deliver(tmp_path, table, settings):
    def run_in_batches(start_query, **sources):
        for batch_idx in range(NUM_BATCHES):
            for source, rows in sources.items():
                add_parquet_file(
                    tmp_path / f"{source}.parquet",
                    make_arrow_table(
                        source, split_into_random_batches(rows)[batch_idx]
                    ),
                )
            if batch_idx == NUM_BATCHES - 1:
                unregister_table(table)
            start_query().awaitTermination()
            delete_last_commit(settings)

    return run_in_batches


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sessions.start_sessions, customers_sql.SESSIONS),
        (bursts.start_burst_alerts, customers_sql.ORDER_BURSTS),
        (upserts.start_customer_upserts, customers_sql.LATEST_CUSTOMERS),
        (totals.start_hourly_revenue, sales_sql.HOURLY_REVENUE),
    ],
    ids=["sessions", "bursts", "customers", "hourly revenue"],
)
def test_derived_tables_match_reference_sql(
    tmp_path, data, table, settings, deliver, job, sql
):
    deliver(lambda: job(data.order_topic(), table, settings), order_messages=messages())
    assert_matches_sql(
        table.read().select(run_sql(tmp_path, sql).column_names), tmp_path, sql
    )


def test_current_orders_match_reference_sql(tmp_path, data, table, settings, deliver):
    stored_lines = sample("stored_order_lines") + odd_data.stored_lines()
    add_parquet_file(
        tmp_path / "stored_order_lines.parquet",
        make_arrow_table("stored_order_lines", stored_lines),
    )
    upserts.seed_current_orders(table, data.stored_lines())

    deliver(
        lambda: upserts.start_order_upserts(data.order_topic(), table, settings),
        order_messages=messages(),
    )
    assert_matches_sql(table.read(), tmp_path, tables_sql.CURRENT_ORDER_LINES)


def test_confirmations_match_reference_sql(tmp_path, data, table, settings, deliver):
    def start_query():
        reports_df = data.stream("delivery_reports")
        return confirmations.start_confirmations(
            reports_df, data.log(), table, settings
        )

    deliver(
        start_query,
        order_messages=messages(),
        delivery_reports=sample("delivery_reports") * 2,
    )
    assert_matches_sql(table.read(), tmp_path, publishing_sql.CONFIRMATIONS)


def test_product_totals_update_on_source_table_appends(
    spark, tmp_path, work, table, settings
):
    lines_table = work.table("lines")
    lines_table.create(make_df(spark, "stored_order_lines", []))
    for batch in split_into_random_batches(
        sample("stored_order_lines") + odd_data.stored_lines()
    ):
        add_parquet_file(
            tmp_path / "stored_order_lines.parquet",
            make_arrow_table("stored_order_lines", batch),
        )
        lines_table.append(make_df(spark, "stored_order_lines", batch))
        totals.start_product_totals(lines_table, table, settings).awaitTermination()
        delete_last_commit(settings)

    assert_matches_sql(table.read(), tmp_path, sales_sql.PRODUCT_TOTALS)


def test_three_layer_net_sales_match_reference_sql(
    tmp_path, data, work, table, settings
):
    raw_table = work.table("raw")
    parsed_table = work.table("parsed")
    for batch in split_into_random_batches(messages()):
        add_parquet_file(
            tmp_path / "order_messages.parquet",
            make_arrow_table("order_messages", batch),
        )
        layers.start_sales_layers(
            data.order_topic(), raw_table, parsed_table, table, settings
        )
        for layer in ("raw", "parsed", "sales"):
            delete_last_commit(
                replace(settings, checkpoint=f"{settings.checkpoint}/{layer}")
            )

    assert collect_sorted_rows(raw_table.read()) == collect_sorted_rows(
        data.order_topic().read()
    )
    assert_matches_sql(table.read(), tmp_path, sales_sql.NET_SALES)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    log, table, settings
):
    hot_key_counts = {
        b"early": [400, 0, 0],
        b"steady": [110, 110, 110],
        b"late": [0, 0, 600],
    }
    topic = replace(log.topic, spread_over=2)
    for batch_idx in range(NUM_BATCHES):
        keys = [f"{batch_idx}-{n}".encode() for n in range(1500)]
        keys += [
            key
            for key, counts in hot_key_counts.items()
            for _ in range(counts[batch_idx])
        ]
        log.send(
            *[
                message(None, key=key)
                for key in random.Random(0).sample(keys, len(keys))
            ]
        )
        query = hot_keys.start_hot_keys(topic, table, settings, min_share=0.05)
        query.awaitTermination()
        delete_last_commit(settings)
        assert query.lastProgress.stateOperators[0].numRowsTotal == topic.spread_over

    total = NUM_BATCHES * 1500 + sum(map(sum, hot_key_counts.values()))
    assert collect_sorted_rows(table.read()) == [
        (key.decode(), pytest.approx(sum(counts), abs=0.01 * total), total)
        for key, counts in sorted(hot_key_counts.items())
    ]


@pytest.mark.parametrize("stored_half", [f"size({ROWS}) = 0", f"size({ROWS}) > 0"])
def test_merges_sessions_across_days_after_partial_write_and_compaction(
    log, table, settings, monkeypatch, stored_half
):
    midnight = 3 * DAY
    start = midnight - 50 * MINUTE
    end = midnight + 50 * MINUTE
    log.send(
        *[
            message(order(1), midnight + minutes * MINUTE)
            for minutes in (-50, -25, 25, 50)
        ]
    )
    sessions.start_sessions(log.topic, table, settings).awaitTermination()
    assert table.read().count() == 2

    log.send(message(order(2), midnight))
    with monkeypatch.context() as patch:
        real_apply = KeyedTable.apply
        patch.setattr(
            KeyedTable,
            "apply",
            lambda self, df: real_apply(self, df.filter(stored_half)),
        )
        sessions.start_sessions(log.topic, table, settings).awaitTermination()
    delete_last_commit(settings)
    maintenance.compact(table)
    log.send(message(None))
    sessions.start_sessions(log.topic, table, settings).awaitTermination()
    assert collect_sorted_rows(table.read()) == [(7, at(start), at(end), 5, 2)]


def test_cancellation_persists_after_crash_and_stale_update(
    log, table, settings, fail_at
):
    def run_upserts():
        upserts.start_order_upserts(log.topic, table, settings).awaitTermination()
        return collect_order_ids(table)

    log.send(message(order(1), 0))
    assert run_upserts() == [1]
    log.send(message(order(1, items=[]), 20))
    with fail_at(KeyedTable, "apply"):
        run_upserts()
    log.send(message(order(1), 10))
    assert run_upserts() == []
    log.send(message(order(1), 30))
    assert run_upserts() == [1]
