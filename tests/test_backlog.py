"""Tests for rate-limited micro-batches over a file-backed topic."""

from collections import Counter

import pytest

from orderloom.plans import ingest as plans
from orderloom.sources.topics import LostOffsetsError
from orderloom.streaming import ingest
from tests.builders import (
    make_commit,
    delete_last_commit,
    make_df,
    line,
    make_lines_df,
    message,
    order,
)
from tests.comparing import collect_order_ids


@pytest.fixture
def batch_sizes(work, table, settings):
    """Return a function that ingests a topic and returns the size of every batch so far."""
    ledger = work.table("ledger")

    def run_ingest(topic):
        ingest.start_logged_ingest(topic, table, ledger, settings).awaitTermination()
        sizes = Counter()
        for entry in sorted(ledger.read().collect()):
            sizes[entry.batch_no] += entry.messages
        return list(sizes.values())

    return run_ingest


def send_orders_individually(log, order_ids):
    for order_id in order_ids:
        log.send(message(order(order_id)))


def test_default_batch_size_is_fifty_even_with_sparse_offsets(
    log, work, table, batch_sizes
):
    log.send(*[message(order(n), partition=n % 60, offset=n**5) for n in range(120)])

    assert batch_sizes(log.topic.copy_in_order(work.folder("copy"), 10).limited()) == [
        50,
        50,
        20,
    ]
    assert collect_order_ids(table) == list(range(120))


def test_rate_limit_set_on_empty_topic_applies_to_later_files(log, batch_sizes):
    limited_topic = log.topic.limited(3)
    for _ in range(2):
        log.send(*[message(None)] * 3)
    assert batch_sizes(limited_topic) == [3, 3]


def test_ingests_late_file_with_lower_offsets(log, table, batch_sizes):
    log.send(message(order(2), offset=11))
    assert batch_sizes(log.topic.limited(3)) == [1]
    log.send(message(order(1), offset=10))
    assert (
        batch_sizes(log.topic.limited(3)) == batch_sizes(log.topic.limited(3)) == [1, 1]
    )
    assert collect_order_ids(table) == [1, 2]


def test_replaying_uncommitted_batch_is_idempotent(log, table, settings, batch_sizes):
    send_orders_individually(log, range(3))
    batch_sizes(log.topic.limited(2))
    delete_last_commit(settings)
    send_orders_individually(log, range(3, 6))

    assert batch_sizes(log.topic.limited(2)) == [2, 1, 2, 1]
    assert collect_order_ids(table) == list(range(6))


@pytest.mark.parametrize("limited_first", [True, False])
def test_resumes_from_checkpoint_after_toggling_limit(
    spark, log, table, settings, limited_first
):
    table.create(make_lines_df(spark, [line(0)]))
    for first_id, is_limited in [(1, limited_first), (3, not limited_first)]:
        send_orders_individually(log, [first_id, first_id + 1])
        topic = log.topic.limited(1) if is_limited else log.topic
        ingest.start_ingest(topic, table, settings).awaitTermination()
    assert collect_order_ids(table) == list(range(5))


def test_rate_limited_ingest_raises_on_lost_offsets(spark, log, table, settings):
    log.send(message(order(1), offset=10))
    commits_df = make_df(spark, "offset_commits", [make_commit(1, 0, 4)])
    with pytest.raises(LostOffsetsError):
        ingest.start_ingest_from_commits(
            log.topic.limited(), table, settings, commits_df, "order_ingest"
        )


def test_restart_plan_stops_before_consuming_all_input(spark, sample_dir, monkeypatch):
    queries, start = [], ingest.start_ingest
    monkeypatch.setattr(
        ingest,
        "start_ingest",
        lambda *args: queries.append(start(*args)) or queries[-1],
    )
    plans.ingest_restart_after_stop(spark, sample_dir)

    input_counts = [
        sum(batch.numInputRows for batch in query.recentProgress) for query in queries
    ]
    assert [count > 0 for count in input_counts] == [True, True, False]


def test_rejects_unenforceable_rate_limits(log):
    with pytest.raises(ValueError, match="at least 1"):
        log.topic.limited(0)
    log.send(*[message(None)] * 3)
    with pytest.raises(ValueError, match="has 3 messages"):
        log.topic.limited(2)
