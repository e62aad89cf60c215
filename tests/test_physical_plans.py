"""Properties of Spark physical plans that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest

from orderloom.operators import change_feed, log_health, orders, payloads, sales
from orderloom.plans import ingest, tables
from orderloom.plans.workspace import Dataset
from orderloom.streaming import enrichment
from orderloom.streaming.ingest import start_ingest_from_commits
from tests.builders import (
    make_commit,
    make_df,
    line,
    make_lines_df,
    message,
    order,
    session_setting,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_setting(spark, "spark.sql.debug.maxToStringFields", "1000"):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def messages(spark, sample_dir):
    return Dataset(spark, sample_dir).order_topic().read()


def count_value_casts(plan: str) -> int:
    return len(re.findall(r"cast\(value#\d+ as string\)", plan))


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_flattening_is_one_pruned_scan_without_shuffle_or_python(
    spark, sample_dir, plan_of
):
    plan = plan_of(ingest.flatten_orders(spark, sample_dir))

    assert "ReadSchema: struct<value:binary,topic:string>" in plan
    assert "EqualTo(topic,shop_orders)" in plan
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        orders.order_lines,
        lambda messages: orders.order_lines(messages)
        .filter("state = 'AA'")
        .select("price"),
        payloads.ingest_accounts,
        payloads.miskeyed_messages,
        sales.revenue_by_day,
    ],
)
def test_filters_and_projections_do_not_reparse_payload(messages, plan_of, job):
    assert count_value_casts(plan_of(job(messages))) == 1


@pytest.mark.parametrize("report", [log_health.missing_offsets, log_health.lateness])
def test_offset_reports_prune_payload_column(messages, plan_of, report):
    assert "value:binary" not in plan_of(report(messages))


def test_count_prunes_all_columns(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<>" in plan_of(
        tables.count_order_lines(spark, sample_dir)
    )


def test_best_sellers_apply_partial_top_k_before_shuffle_by_state(
    spark, sample_dir, plan_of
):
    plan = plan_of(sales.best_sellers(Dataset(spark, sample_dir).stored_lines()))
    assert "row_number(), 10, Partial" in plan


def test_change_feed_scans_and_shuffles_materialized_versions_once(messages, plan_of):
    plan = plan_of(change_feed.line_changes(messages))
    assert [nodes(plan, name) for name in ("Scan parquet", "Exchange", "Window")] == [
        1,
        1,
        1,
    ]


def test_offset_range_is_pushed_down_to_scan(log, plan_of):
    log.send(message(order()))
    plan = plan_of(orders.order_lines(log.topic.read({0: 5, 3: 7}, {0: 9})))

    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert "And(EqualTo(partition,3),GreaterThanOrEqual(offset,7))" in pushed_filters
    assert "And(EqualTo(partition,0),LessThan(offset,9))" in pushed_filters


def test_ingest_from_commits_skips_files_before_committed_offsets(
    spark, log, table, settings
):
    for _ in range(3):
        log.send(*[message(order())] * 100)
    commits_df = make_df(spark, "offset_commits", [make_commit(1, 0, 250)])
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        query = start_ingest_from_commits(
            log.topic, table, settings, commits_df, "order_ingest"
        )
        query.awaitTermination()
        plan = query._jsq.explainInternal(False)

    assert "And(EqualTo(partition,0),GreaterThanOrEqual(offset,250))" in plan
    assert (query.lastProgress.numInputRows, table.read().count()) == (100, 50)


def test_enrichment_avoids_broadcasts_and_shuffles_full_orders_once(
    spark, log, table, settings, plan_of, monkeypatch
):
    table.create(make_lines_df(spark, [line(n, n % 5, product=n) for n in range(50)]))
    log.send(*[message(order(n, n % 7)) for n in range(50)])
    materialized_plans = []
    published_plans = []
    original_materialize = enrichment.materialize

    def explain_and_materialize(df, *args, **kwargs):
        materialized_plans.append(plan_of(df))
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(enrichment, "materialize", explain_and_materialize)
    destination = SimpleNamespace(
        publish=lambda df: published_plans.append(plan_of(df))
    )
    enrichment.start_enrichment(
        log.topic, destination, table, settings
    ).awaitTermination()

    plans = "".join(materialized_plans + published_plans)
    assert "Broadcast" not in plans and "SortMergeJoin" in plans
    assert len(re.findall(r"Exchange\nInput .*line_items", plans)) == 1


def test_order_counts_and_addresses_share_one_history_scan(spark, sample_dir, plan_of):
    plan = plan_of(
        enrichment._build_customer_facts(Dataset(spark, sample_dir).stored_lines())
    )

    assert nodes(plan, "Scan parquet") == 2
    assert re.search("ReadSchema: .*order_id.*city", plan)


def test_lookup_scans_each_fact_partition_once(
    spark, log, table, settings, plan_of, monkeypatch
):
    table.create(make_lines_df(spark, [line()]))
    log.send(message(order()))
    plans, original_lookup = [], enrichment._looked_up

    def lookup_and_explain(*dfs):
        plans.append(plan_of(result_df := original_lookup(*dfs)))
        return result_df

    monkeypatch.setattr(enrichment, "_looked_up", lookup_and_explain)
    destination = SimpleNamespace(publish=lambda df: None)
    enrichment.start_enrichment(
        log.topic, destination, table, settings
    ).awaitTermination()

    [plan] = plans
    partition_filters = re.findall(
        r"PartitionFilters: .*?, ((?:NOT )?is_address)#", plan
    )
    assert sorted(partition_filters) == ["NOT is_address", "is_address"]
    assert (nodes(plan, "Scan parquet"), nodes(plan, "SortMergeJoin")) == (4, 2)
