"""Check invariants of plans whose results can vary (batch boundaries, file counts, estimates)."""

import json
import math
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pytest

from orderloom.plans import customers, ingest, monitoring, publishing, sales, tables
from orderloom.plans.documents_sql import (
    DISTINCT_LINES,
    KEYED_FILE_LINES,
    PARSED_TOPIC,
    REVENUE,
)
from orderloom.schemas import ITEM_COLUMNS, LINE_COLUMNS, ORDER_COLUMNS
from tests.builders import make_arrow_table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def test_rate_limited_batches_are_bounded_ordered_and_complete(spark, data_dir):
    sql = (
        f'WITH {PARSED_TOPIC} SELECT "partition", "offset", len(line_items) FROM parsed'
    )
    messages = collect_sorted_rows(run_sql(data_dir, sql))
    batch_stats = sorted(ingest.ingest_rate_limited(spark, data_dir).collect())

    batch_sizes, last_offsets = Counter(), {}
    for batch, partition, first, last, message_count, line_count in batch_stats:
        line_counts = [
            n or 0
            for p, offset, n in messages
            if p == partition and first <= offset <= last
        ]
        assert (message_count, line_count) == (len(line_counts), sum(line_counts))
        assert first > last_offsets.get(partition, -1)
        last_offsets[partition] = last
        batch_sizes[batch] += message_count
    assert batch_sizes.total() == len(messages)
    assert all(
        size <= max(50, math.ceil(len(messages) / 10)) for size in batch_sizes.values()
    )


def test_table_grows_with_each_published_file_drop(spark, data_dir):
    sql = f"""WITH {KEYED_FILE_LINES}
        SELECT round_no, count(key), sum(coalesce(sum(json_array_length(doc, '$.line_items'))
            FILTER (key IS NOT NULL), 0)) OVER (ORDER BY round_no)::BIGINT
        FROM keyed_lines GROUP BY round_no"""
    table_stats = sorted(publishing.publish_and_ingest_drops(spark, data_dir).collect())

    assert_same_rows(
        [row[:3] for row in table_stats],
        [(0, 0, 0), *collect_sorted_rows(run_sql(data_dir, sql))],
    )
    for before, after in pairwise(table_stats):
        if after.table_rows > before.table_rows:
            assert (
                after.numFiles > before.numFiles
                and after.sizeInBytes > before.sizeInBytes
            )


def test_line_outcomes_match_report_and_preserve_per_key_order(spark, data_dir):
    sql = (
        f"WITH {KEYED_FILE_LINES} SELECT file_name, line_no, line, key FROM keyed_lines"
    )
    outcomes = sorted(publishing.publish_line_outcomes(spark, data_dir).collect())
    assert_same_rows([(*row[:3], row.key) for row in outcomes], run_sql(data_dir, sql))

    counts = Counter((row.file_name, row.outcome) for row in outcomes)
    for report in publishing.publish_report(spark, data_dir).collect():
        outcome_types = ("published", "null_key", "unreadable")
        assert (
            tuple(counts[report.file_name, outcome] for outcome in outcome_types)
            == report[2:5]
        )

    positions_by_key = defaultdict(list)
    for row in outcomes:
        assert (
            (row.outcome == "published")
            == (row.partition is not None)
            == (row.key is not None)
        )
        positions_by_key[row.key].append((row.partition, row.offset))
    positions_by_key.pop(None, None)
    assert all(
        positions == sorted(positions) and positions[0][0] == positions[-1][0]
        for positions in positions_by_key.values()
    )
    all_positions = [
        position for positions in positions_by_key.values() for position in positions
    ]
    assert len(set(all_positions)) == len(all_positions)
    assert len(positions_by_key) < 200 or {
        partition for partition, _ in all_positions
    } == set(range(8))


def test_republished_documents_round_trip_to_stored_lines(spark, data_dir):
    messages = publishing.republish_stored_orders(spark, data_dir).collect()

    lines = []
    for row in messages:
        document = json.loads(row.value)
        header = {name: document.get(name) for name in ORDER_COLUMNS}
        items = [
            {ITEM_COLUMNS[k]: v for k, v in item.items()}
            for item in document["line_items"]
        ]
        item_ids = [item.get("item_id", -math.inf) for item in items]
        key = None if row.customer_id is None else str(row.customer_id)
        assert tuple(row)[:-1] == (*header.values(), key, len(items))
        assert item_ids == sorted(item_ids) and "\n" not in row.value
        lines += [
            header | {k: math.nan if v == "NaN" else v for k, v in i.items()}
            for i in items
        ]
    sql = "SELECT DISTINCT * FROM stored_order_lines WHERE order_id IS NOT NULL"
    assert collect_sorted_rows(
        make_arrow_table("stored_order_lines", lines)
    ) == collect_sorted_rows(run_sql(data_dir, sql))
    assert len({tuple(row)[:7] for row in messages}) == len(messages)


def test_table_details_match_data_files(spark, data_dir):
    sql = "SELECT (SELECT count(*) FROM sample_first_load), (SELECT count(*) FROM sample_next_load)"
    [(initial_count, append_count)] = collect_sorted_rows(run_sql(data_dir, sql))
    created, appended = tables.table_detail_by_write(spark, data_dir).collect()

    assert (created.stage, appended.stage) == ("create", "append")
    assert created[1:5] == appended[1:5] and created.partitionColumns == []
    assert (created.table_rows, appended.table_rows) == (
        initial_count,
        initial_count + append_count,
    )
    sizes = [
        f.stat().st_size
        for f in Path(appended.location.removeprefix("file:")).glob("part*")
    ]
    assert (appended.numFiles, appended.sizeInBytes) == (len(sizes), sum(sizes))
    assert created.numFiles < appended.numFiles or not append_count


def test_preview_shows_five_stored_rows(spark, data_dir):
    stored_rows = Counter(
        collect_sorted_rows(run_sql(data_dir, "FROM stored_order_lines"))
    )
    preview_df = tables.preview_order_lines(spark, data_dir)

    assert preview_df.columns == LINE_COLUMNS
    preview_rows = Counter(collect_sorted_rows(preview_df))
    assert preview_rows <= stored_rows and preview_rows.total() == min(
        5, stored_rows.total()
    )


def test_compaction_preserves_rows_and_writes_one_file(spark, data_dir):
    sql = "SELECT count(*), coalesce(sum(quantity), 0)::BIGINT FROM stored_order_lines"
    [totals] = collect_sorted_rows(run_sql(data_dir, sql))
    before, after = tables.compact_order_table(spark, data_dir).collect()

    assert (before[:3], after[:3]) == (("before", *totals), ("after", *totals))
    assert before.numFiles >= min(8, before.table_rows) and after.numFiles == 1


def test_daily_customer_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {PARSED_TOPIC}, seen AS (FROM parsed WHERE customer_id IS NOT NULL)
        SELECT d.day, count(*) FILTER (s.day = d.day),
               count(DISTINCT customer_id) FILTER (s.day = d.day),
               count(DISTINCT customer_id) FILTER (s.day > d.day - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day <= d.day GROUP BY d.day"""
    estimates = collect_sorted_rows(customers.approx_daily_customers(spark, data_dir))

    for estimate, exact in zip(
        estimates, collect_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""WITH {DISTINCT_LINES} SELECT state, {REVENUE}
        FROM distinct_lines WHERE order_id IS NOT NULL GROUP BY state, order_id"""
    values_by_state = defaultdict(list)
    for state, value in collect_sorted_rows(run_sql(data_dir, sql)):
        values_by_state[state].append(value)
    result = sales.approx_order_value_quantiles(spark, data_dir).collect()

    assert {row.state: row.orders for row in result} == {
        s: len(v) for s, v in values_by_state.items()
    }
    for row in result:
        values = sorted(values_by_state[row.state])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert pytest.approx(estimate) in values[min_rank - 1 : max_rank]


def test_hot_keys_are_detected_within_error_bound(spark, data_dir):
    sql = """SELECT key, count(*) FROM order_messages
        WHERE topic = 'shop_orders' AND key IS NOT NULL GROUP BY key"""
    exact_counts = [
        (key.decode(errors="replace"), n)
        for key, n in collect_sorted_rows(run_sql(data_dir, sql))
    ]
    total = sum(count for _, count in exact_counts)
    hot_keys = monitoring.approx_hot_message_keys(spark, data_dir).collect()

    assert {key for key, count in exact_counts if count >= 0.002 * total} <= {
        row.key for row in hot_keys
    }
    for row in hot_keys:
        counts = [
            count
            for key, count in exact_counts
            if key == row.key and count >= 0.001 * total
        ]
        assert pytest.approx(row.estimated_messages, abs=0.001 * total) in counts
        assert row.total_messages == total
