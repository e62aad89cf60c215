"""Tests for derived datasets: star schema, change feed, address repair, masking and enrichment."""

import datetime
import hmac
import json
import random
from dataclasses import replace

import pytest

from orderloom.operators import addresses, masking, orders
from orderloom.operators.star_schema import SalesStarSchema
from orderloom.plans import sales, sales_sql, tables
from orderloom.schemas import LINE_COLUMNS
from orderloom.sources.tables import Table
from orderloom.streaming.enrichment import start_enrichment
from tests import odd_data
from tests.builders import (
    unregister_table,
    make_item,
    line,
    make_lines_df,
    message,
    assign_offsets,
    order,
    write_dataset,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows

# Dummy secret used only in tests.
SECRET = b"not a real secret"


def test_star_schema_load_recovers_from_failure_and_is_idempotent(spark, work, fail_at):
    star = SalesStarSchema(*map(work.table, ("facts", "customers", "places")))
    first_df = make_lines_df(spark, [line(1, 9), line(1, 9), line(2, None, city=None)])
    second_df = make_lines_df(spark, [line(3, 9), line(4, 1, city="Ash")])
    star.load(first_df, 1)
    with fail_at(Table, "replace_partitions", call=2):
        star.load(second_df, 2)
    for _ in range(2):
        star.load(second_df, 2)
    unregister_table(star.facts)
    star.load(first_df, 2)

    customers_df, places_df = (
        table.read().drop("load_no") for table in (star.customers, star.places)
    )
    joined_df = (
        star.facts.read()
        .join(customers_df, "customer_key")
        .join(places_df, "place_key")
    )
    assert collect_sorted_rows(joined_df.select(LINE_COLUMNS)) == collect_sorted_rows(
        first_df.union(second_df)
    )
    assert collect_sorted_rows(customers_df.select("customer_key", "customer_id")) == [
        (1, None),
        (2, 9),
        (3, 1),
    ]


def test_change_feed_compares_hot_key_versions_across_tasks(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)

    def make_version():
        item_ids = rng.choices([None, 1, 2, 3], k=rng.randrange(5))
        items = [make_item(n, quantity=rng.choice([None, 1])) for n in item_ids]
        return message(
            order(rng.choice([1, rng.randrange(30)]), items=items), item_ids.count(1)
        )

    data_dir = write_dataset(
        tmp_path, order_messages=assign_offsets([make_version() for _ in range(400)])
    )
    assert_matches_sql(
        sales.order_change_feed(spark, data_dir), data_dir, sales_sql.LINE_CHANGES
    )


def test_change_feed_ignores_duplicate_and_invalid_versions(
    spark, tmp_path, as_if_large
):
    versions = [
        order(items=[make_item(1), make_item(None)]),
        order(items=None),
        order(None),
        None,
        order(items=[make_item(1), make_item(1, quantity=None)]),
        order(items=[]),
        order(items=[make_item(1)]),
    ]
    data_dir = write_dataset(
        tmp_path, order_messages=assign_offsets(map(message, versions)) * 2
    )

    changes_df = sales.order_change_feed(spark, data_dir).select("offset", "change")
    assert collect_sorted_rows(changes_df) == [
        (0, "insert"),
        (4, "update"),
        (5, "delete"),
        (6, "insert"),
    ]


def test_address_repair_preserves_all_lines_and_is_idempotent(spark):
    cities = ["Straße", "Straße", " STRASSE", None, "  ", "Oak"]
    lines_df = make_lines_df(
        spark, [line(n, city=city) for n, city in enumerate(cities)]
    )
    repaired_df = addresses.with_repaired_addresses(
        lines_df, addresses.address_repairs(lines_df)
    )

    assert collect_sorted_rows(repaired_df.drop("city")) == collect_sorted_rows(
        lines_df.drop("city")
    )
    assert collect_sorted_rows(
        addresses.address_repairs(repaired_df).select("city", "lines", "outcome")
    ) == [
        ("Oak", 1, "conflict"),
        ("Straße", 5, "standard"),
    ]


def test_masking_generalizes_remaining_locations_until_k_anonymous(spark):
    locations = [("A", "x", 1)] * 2 + [
        ("A", "x", 2),
        ("A", "y", 3),
        ("A", "y", None),
        ("A", None, 5),
    ]
    locations += [(None, None, None)] * 2 + [("B", "x", 1)]
    lines = [
        line(n, n, state=s, city=c, pincode=p) for n, (s, c, p) in enumerate(locations)
    ]
    lines += [line(9, None, state="B", city="x", pincode=1), lines[-1]]
    masked_df = masking.mask_lines(make_lines_df(spark, lines), SECRET, min_customers=2)

    assert [
        row[1:]
        for row in collect_sorted_rows(
            masked_df.select("order_id", *masked_df.columns[2:6])
        )
    ] == [
        *[("pincode", "A", "x", 1)] * 2,
        ("state", "A", None, None),
        *[("city", "A", "y", None)] * 2,
        ("state", "A", None, None),
        *[("pincode", None, None, None)] * 2,
        *[("none", None, None, None)] * 3,
    ]


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_customer_token_is_hmac_of_customer_id(spark, secret):
    masked_df = masking.mask_lines(
        make_lines_df(spark, [line(1, -7), line(2, None)]), secret
    )
    expected = [(1, hmac.new(secret, b"-7", "sha256").hexdigest()), (2, None)]
    assert (
        collect_sorted_rows(masked_df.select("order_id", "customer_token")) == expected
    )


def test_masked_sample_has_at_least_five_customers_per_disclosed_location(
    spark, sample_dir
):
    masked_df = tables.share_masked_order_lines(spark, sample_dir)
    assert masked_df.count() == tables.count_order_lines(spark, sample_dir).first()[0]
    disclosed_df = (
        masked_df.filter("level != 'none'").select(masked_df.columns[1:6]).distinct()
    )
    counts_df = (
        disclosed_df.dropna(subset="customer_token")
        .groupBy(masked_df.columns[2:6])
        .count()
    )
    assert min(row["count"] for row in counts_df.collect()) >= 5


def test_enrichment_preserves_lines_without_duplicates_after_restart(
    spark, log, work, table, settings
):
    table.create(make_lines_df(spark, odd_data.stored_lines()))
    enriched_topic = replace(work.empty_topic(), name="enriched")
    for messages in (odd_data.messages(), [message(order(77), partition=99)]):
        log.send(*messages)
        start_enrichment(log.topic, enriched_topic, table, settings).awaitTermination()

    expected_df = orders.order_lines(log.topic.read()).filter("customer_id IS NOT NULL")
    assert collect_sorted_rows(
        orders.order_lines(enriched_topic.read())
    ) == collect_sorted_rows(expected_df)


def test_enriches_each_message_and_preserves_source_offset_order(
    spark, log, work, table, settings, as_if_large
):
    table.create(make_lines_df(spark, [line(n, product=n) for n in range(0, 60, 2)]))
    offsets = [*range(60), 0, 1]
    random.Random(1).shuffle(offsets)
    for batch in (offsets[:30], offsets[30:]):
        log.send(
            *[message(order(n, items=[make_item(product=n)]), offset=n) for n in batch]
        )
    enriched_topic = work.empty_topic()
    start_enrichment(log.topic, enriched_topic, table, settings).awaitTermination()

    published = [
        json.loads(row.value)
        for row in enriched_topic.read().orderBy("offset").collect()
    ]
    actual = [
        (msg["source_offset"], msg["past_orders"], msg["new_products"])
        for msg in published
    ]
    assert actual == [(n, 30, [n] if n % 2 else []) for n in sorted(offsets)]


def test_enrichment_handles_nulls_and_duplicates(spark, log, work, table, settings):
    history = [
        *[line(1, 7, product=10)] * 2,
        line(2, 7, product=None, city=None),
        line(None, 7, product=0, city="", state=""),
        line(None, 8, product=None, pincode=None),
        line(3, None, product=11, city="Oak"),
    ]
    items = [make_item(product=n) for n in (12, None, 0, 10, 11, 12)]
    expected_by_order = {
        order(customer=7, items=[*items, None]): (2, [11, 12], True),
        order(customer=7, items=[], city="Oak"): (2, [], False),
        order(customer=7, items=None, city="", state=""): (2, [], True),
        order(None, customer=7, city=None): (2, [], None),
        order(customer=8, items=items): (0, [0, 10, 11, 12], False),
        order(customer=9, items=[make_item(product=None)], pincode=None): (0, [], None),
        order(customer=9): (0, [10], False),
    }
    table.create(make_lines_df(spark, history))
    log.send(
        *map(message, [order(customer=None), None, "", *list(expected_by_order) * 3])
    )
    enriched_topic = work.empty_topic()
    start_enrichment(log.topic, enriched_topic, table, settings).awaitTermination()

    published = [json.loads(row.value) for row in enriched_topic.read().collect()]
    published.sort(key=lambda msg: msg["source_offset"])
    actual = [
        (msg["past_orders"], msg["new_products"], msg.get("known_address"))
        for msg in published
    ]
    assert actual == [*expected_by_order.values()] * 3


def test_catalog_inventory_reflects_table_changes(spark, sample_dir):
    start_time = datetime.datetime.now().replace(microsecond=0)
    inventory = {
        row[:2]: row for row in tables.catalog_inventory(spark, sample_dir).collect()
    }

    assert len(inventory) == 6 and inventory["after", "unused"].table_rows == 0
    for name in ("order_lines", "unused"):
        assert inventory["before", name][1:] == inventory["after", name][1:]
    before = inventory["before", "sample"]
    after = inventory["after", "sample"]
    assert (
        before.table_rows < after.table_rows
        and before.lastModified < after.lastModified
    )
    for (_, name), row in inventory.items():
        expected_metadata = ("two loads", "raw") if name == "sample" else (None, None)
        assert (
            row.description,
            json.loads(row.properties).get("layer"),
        ) == expected_metadata
        assert (
            start_time <= row.createdAt <= row.lastModified <= datetime.datetime.now()
        )
