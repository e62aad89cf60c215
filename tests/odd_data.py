"""A small edge-case dataset. The malformed strings and bytes are synthetic test data."""

from tests.builders import (
    INFINITY,
    NAN,
    make_commit,
    make_file_lines,
    make_item,
    line,
    message,
    assign_offsets,
    order,
    make_report,
    write_dataset,
)

HOUR, DAY = 3600, 86400

MALFORMED_ORDERS = [
    "",
    "  ",
    "null",
    "order 17; two chairs",
    f"[{order()}]",
    order()[:-1],
    '{"order_id":1,"customer_id":7,"line_items":[{"order_item_id":1},{"order_item_id":',
    '{"order_id":1,"customer_id":7,"line_items":[{"order_item_id":01}]}',
]
ORDERS_WITHOUT_ITEMS = [
    "{}",
    order(20, items=None),
    order(21, items=[]),
    order(22, items=make_item()),
]
TYPE_MISMATCH_ORDERS = [
    order(
        "30",
        "8",
        [make_item(quantity="-02", price="1.50", subtotal="x")],
        pincode="00123",
    ),
    order(
        31,
        8.0,
        [
            None,
            make_item(2, quantity=2.0),
            make_item(3, quantity=2.5),
            make_item(4, quantity=True),
        ],
    ),
    order(
        32,
        None,
        [make_item(price=NAN, subtotal="NaN"), make_item(None, None, None, None, None)],
    ),
    order(
        2**63,
        True,
        [
            make_item(quantity="+1", price=" 2"),
            make_item(quantity="9" * 20, price="1e3"),
        ],
    ),
    order(
        33,
        'guest "7"',
        [make_item(gift_wrap=True)],
        channel="web",
        coupon_code="",
        ORDER_ID=5,
    ),
]


def messages() -> list[dict]:
    payloads = [*MALFORMED_ORDERS, *ORDERS_WITHOUT_ITEMS, *TYPE_MISMATCH_ORDERS]
    return assign_offsets(
        [
            # Original, duplicate, same-timestamp update on another partition, then late duplicate.
            message(order(1), 0),
            message(order(1) + "\n", 1800),
            message(
                order(
                    1, items=[make_item(), make_item(), make_item(2, 11)], city="elm"
                ),
                1800,
                partition=1,
            ),
            message(order(1), -3 * DAY),
            # Gaps of exactly 30 minutes, and of 30 minutes plus one microsecond.
            message(order(2), 3600),
            message(order(3, city="Oak"), 5400.000001),
            message(order(4), 5401),
            # A stored order is cancelled, then an older version arrives out of order.
            message(order(100, 9, []), 9 * DAY, key=b"9"),
            message(order(100, 9, state=None), 8 * DAY, key=b"09"),
            # Tombstones: one in effect, one superseded, and some whose keys match no customer.
            message(None, 5, key=b"-5"),
            message(None, 5, key=b"11"),
            message("", 5, key=b"11", partition=1),
            message(None, 5, key=b"012"),
            message(None, 5, key=b" 13"),
            message(None, 5, key=None),
            message(b"\xff\xfe\xe2\x82", 6, key=b"\xf0\x9f"),
            message(
                order(5, 12, customer_fname="Zoë 😀", city="a\nb"),
                -DAY * 21000,
                key=b"",
            ),
            *[
                message(payload, DAY + 61 * i, key=None)
                for i, payload in enumerate(payloads)
            ],
            # Offsets on both sides of a block boundary, and beyond the 32-bit range.
            message(order(6, 13), 2 * HOUR, partition=2, offset=65535, key=b"\xff"),
            message(order(7, 13), HOUR, partition=2, offset=65536, key=b"\x01"),
            message(order(8, 13), -DAY, partition=2, offset=2**40, key=None),
            message(order(9), topic="shop_orders_test", key=None),
            message(order(9), topic="a/b=c %20"),
        ]
    )


def stored_lines() -> list[dict]:
    repeat_purchases = [
        line(n, 20 + n % 2, p, p, pincode=n) for n in range(200, 206) for p in (1, 2, 3)
    ]
    return [
        line(1, item_id=1),
        line(100, 9),
        line(100, 9),
        line(100, 9, price=0.125),
        line(101, -5, price=NAN, state=None),
        line(101, -5, price=NAN, state=None),
        line(102, 11, quantity=-2, price=-0.125, city=None, customer_fname=""),
        line(103, 12, quantity=0, price=INFINITY, state="aa", customer_fname=""),
        line(103, 13, None, None, None, None, city='"q" \\ \n', pincode=200),
        line(104, None, price=-INFINITY, city="é"),
        line(None, 14, city="é", customer_lname=None),
        dict.fromkeys(line()),
        *repeat_purchases,
    ]


def write_edge_case_dataset(data_dir) -> str:
    return write_dataset(
        data_dir,
        order_messages=messages(),
        stored_order_lines=stored_lines(),
        order_file_lines=[
            *make_file_lines(
                "a.json",
                1,
                [
                    order(1),
                    order(1),
                    order(2),
                    f" {order(50)}\t",
                    *TYPE_MISMATCH_ORDERS,
                ],
            ),
            *make_file_lines("b c/d.json", 3, MALFORMED_ORDERS),
            *make_file_lines("", 12, ORDERS_WITHOUT_ITEMS),
            *make_file_lines("reversed.json", 12, ORDERS_WITHOUT_ITEMS[::-1]),
            *make_file_lines("x twice.json", 12, ["x", "x"]),
            *make_file_lines("y twice.json", 12, ["y", "y"]),
        ],
        delivery_reports=[
            make_report(1, 0, offset=0),
            make_report(1, 0, offset=0),
            make_report(1, HOUR, offset=0),
            make_report(1, HOUR + 0.000001, offset=0),
            make_report(1, -1, offset=0),
            make_report(1, 7, error="timed out"),
            make_report(2, 7),
            make_report(2, 7, offset=999),
            make_report(3, 7, error="timed out"),
            make_report(3, 8, error="b"),
            make_report(3, 8, error="b"),
            make_report(3, 8, error=""),
            make_report(3, 9, offset=4, topic="shop_orders_test"),
            make_report(7, 9, error="timed out"),
            make_report(99, 9, error="timed out"),
        ],
        offset_commits=[
            make_commit(1, 0, 9),
            make_commit(2, 0, 4),
            make_commit(1, 2, 12),
            make_commit(2**20, 2, 10),
            make_commit(2, 5, 10),
            make_commit(9, 0, 10**6, query_name="weekly_export"),
            make_commit(1, 0, 0, query_name="weekly_export", topic="gone"),
        ],
        sample_first_load=[{"id": 1, "value": "A"}, {"id": 1, "value": "A"}, {}],
        sample_next_load=[{"id": 1, "value": ""}, {"value": ' "x"\n'}],
    )
