"""Tests for parsing message payloads into order lines. The malformed payloads are synthetic."""

import pytest

from orderloom.operators import orders, payloads
from orderloom.schemas import LINE_COLUMNS, MESSAGE_SCHEMA, SchemaMismatchError
from tests.builders import (
    INFINITY,
    NAN,
    make_arrow_table,
    make_item,
    line,
    make_lines_df,
    message,
    make_messages_df,
    order,
)
from tests.comparing import collect_sorted_rows
from tests.odd_data import MALFORMED_ORDERS, ORDERS_WITHOUT_ITEMS

NULL_ITEM = dict.fromkeys(["item_id", "product_id", "quantity", "price", "subtotal"])

PARSE_CASES = {
    "well-formed": (
        order(items=[make_item(1), make_item(2)]),
        [line(item_id=1), line(item_id=2)],
    ),
    "repeated item": (order(items=[make_item(), make_item()]), [line(), line()]),
    "null item": (order(items=[None, make_item()]), [line() | NULL_ITEM, line()]),
    "items as text": (order(items="none"), []),
    "quoted integer": (order("1"), [line(None)]),
    "decimal for an integer": (order(13.0), [line(None)]),
    "boolean for an integer": (order(True), [line(None)]),
    "beyond 64 bits": (order(2**63), [line(None)]),
    "largest integer": (order(2**63 - 1), [line(2**63 - 1)]),
    "quoted price": (
        order(items=[make_item(price="2.5")]),
        [line(price=None, subtotal=2.5)],
    ),
    "NaN": (order(items=[make_item(price=NAN, subtotal="NaN")]), [line(price=NAN)]),
    "huge price": (order().replace("2.5", "1e400"), [line(price=INFINITY)]),
    "integer price": (
        order(items=[make_item(price=50, subtotal=50)]),
        [line(price=50.0)],
    ),
    "32-bit price": (order().replace("2.5", "129.99"), [line(price=129.99)]),
    "flaw in one item": (
        order(items=[make_item(quantity="x"), make_item()]),
        [line(quantity=None), line()],
    ),
    "unknown fields": (order(items=[make_item(wrap=True)], note={"a": [1]}), [line()]),
    "field in upper case": (order().replace("order_id", "ORDER_ID"), [line(None)]),
    "repeated field": (order()[:-1] + ', "order_id": 2}', [line(2)]),
    "single quotes": (order().replace('"', "'"), [line()]),
    "two documents": (order(1) + order(2), [line(1)]),
    "white space around": (f"\t {order()}\n", [line()]),
    "escapes": (order().replace("Elm", r" \u00e9\n\""), [line(city=' é\n"')]),
}


@pytest.mark.parametrize(("text", "expected"), PARSE_CASES.values(), ids=PARSE_CASES)
def test_parses_payload_into_order_lines(spark, text, expected):
    lines_df = orders.order_lines(make_messages_df(spark, [message(text)]))

    assert lines_df.columns == LINE_COLUMNS
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        make_arrow_table("stored_order_lines", expected)
    )


def test_malformed_payloads_parse_to_null_without_dropping_rows(spark):
    values = [None, b"\xff\xfe", *MALFORMED_ORDERS]
    parsed_df = orders.parse_messages(make_messages_df(spark, map(message, values)))

    assert parsed_df.columns == MESSAGE_SCHEMA.names
    assert [row.value for row in parsed_df.collect()] == [None] * len(values)


def test_malformed_and_empty_orders_produce_no_lines(spark):
    messages_df = make_messages_df(
        spark, map(message, [None, *MALFORMED_ORDERS, *ORDERS_WITHOUT_ITEMS])
    )
    assert orders.order_lines(messages_df).isEmpty()


def test_accepts_schema_as_ddl_string(spark):
    messages_df = make_messages_df(
        spark, [message(order(5, items=[make_item(3, wrap=True)], channel="web"))]
    )
    schema = (
        "channel string, line_items array<struct<order_item_id: long, wrap: boolean>>"
    )

    [row] = orders.order_lines(messages_df, schema).collect()
    assert row.asDict() == {"channel": "web", "item_id": 3, "wrap": True}


def test_decoding_replaces_invalid_bytes_and_distinguishes_null_from_empty(spark):
    messages_df = make_messages_df(
        spark, [message(b"a\xffb\n", key=b""), message(None, key=None)]
    )
    decoded_df = orders.decode_messages(messages_df).select("key", "value")

    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        [("", "a�b\n"), (None, None)]
    )


def test_rejects_input_not_matching_message_schema(spark):
    messages_df = make_messages_df(spark, [])
    with pytest.raises(
        SchemaMismatchError, match="offset should be bigint but is missing"
    ):
        orders.parse_messages(messages_df.drop("offset"))
    with pytest.raises(SchemaMismatchError, match="key should be binary but is string"):
        orders.decode_messages(orders.decode_messages(messages_df))


def test_nest_orders_deduplicates_equal_floats_and_preserves_strings(spark):
    json_like_city = '"order_item_subtotal":"Infinity"'
    prices = [0.0, NAN, -INFINITY, None]
    stored_lines = [
        line(price=price, city=json_like_city) for price in [*prices, -0.0, -NAN]
    ]
    round_trip_df = orders.order_lines(
        orders.nest_orders(make_lines_df(spark, stored_lines))
    )

    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(
        make_arrow_table("stored_order_lines", stored_lines[: len(prices)])
    )


def test_recovers_integers_with_any_number_of_trailing_decimal_zeros(spark):
    zeros, max_long = "0" * 40, 2**63 - 1
    literals = [
        f"2.{zeros}",
        f"{max_long}.{zeros}",
        f"2.{zeros}1",
        f"2.{zeros}e0",
        f'"2.{zeros}"',
    ]
    messages = [message(order("?").replace('"?"', literal)) for literal in literals]
    recovered_df = payloads.recovered_lines(make_messages_df(spark, messages))

    assert collect_sorted_rows(recovered_df.select("offset", "order_id")) == [
        (0, 2),
        (1, max_long),
    ]
