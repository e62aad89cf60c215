"""SQL equivalents of the plans in ``ingest``."""

from orderloom.plans.documents_sql import (
    LINE,
    OLDEST_FIRST,
    ORDER,
    PARSED_TOPIC,
    utf8_text,
)

DECODED_MESSAGES = f"""
SELECT * REPLACE ({utf8_text("key")} AS key, {utf8_text("value")} AS value)
FROM order_messages
"""

PARSED_ORDERS = f"""
WITH {PARSED_TOPIC}
SELECT "partition", "offset", "timestamp", {utf8_text("key")} AS key, {ORDER}, line_items
FROM parsed
"""

KEYED_ITEMS = f"""
WITH {PARSED_TOPIC}
SELECT {utf8_text("key")} AS key, {ORDER}, item AS lines FROM parsed_items
"""

ORDER_LINES = f"WITH {PARSED_TOPIC} SELECT {LINE} FROM parsed_lines"

DATED_ORDER_LINES = f"""
WITH {PARSED_TOPIC}
SELECT day AS order_day, "partition", "offset", "position", {LINE} FROM parsed_lines
"""

STORED_AND_NEW_LINES = f"{ORDER_LINES} UNION ALL SELECT {LINE} FROM stored_order_lines"

WIDENED_LINES = f"""
WITH {PARSED_TOPIC}
SELECT {LINE}, doc ->> 'channel' AS channel, doc ->> 'coupon_code' AS coupon_code FROM parsed_lines
UNION ALL
SELECT {LINE}, NULL, NULL FROM stored_order_lines
"""

LINES_AFTER_SAVED_OFFSETS = f"""
WITH {PARSED_TOPIC}, starts AS (
    SELECT "partition", arg_max(next_offset, batch_id) AS next_offset
    FROM offset_commits WHERE query_name = 'order_ingest' AND topic = 'shop_orders' GROUP BY ALL
)
SELECT {LINE} FROM parsed_lines LEFT JOIN starts USING ("partition")
WHERE next_offset IS NULL OR "offset" >= next_offset
"""

DEDUPLICATED_MESSAGE_LINES = f"""
WITH {PARSED_TOPIC}, first_copies AS (
    SELECT "partition", "offset" FROM texts
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY {OLDEST_FIRST}) = 1
)
SELECT {LINE} FROM parsed_lines JOIN first_copies USING ("partition", "offset")
"""

LINES_NOT_YET_STORED = f"""
WITH {PARSED_TOPIC}
SELECT {LINE} FROM parsed_lines ANTI JOIN stored_order_lines USING (order_id, item_id)
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY {OLDEST_FIRST}, "position") = 1
"""

QUARANTINED_MESSAGES = f"""
WITH {PARSED_TOPIC}
SELECT "partition", "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN line_items IS NULL THEN 'no_item_list'
            ELSE 'empty_item_list' END AS reason,
       octet_length(value) AS value_bytes
FROM parsed WHERE coalesce(len(line_items), 0) = 0
"""
