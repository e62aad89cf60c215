"""SQL equivalents of the plans in ``monitoring``."""

from orderloom.plans.documents_sql import PARSED_TOPIC, utf8_text
from orderloom.schemas import ITEM_SCHEMA, ORDER_SCHEMA

PARTITION_LOAD = f"""
WITH loads AS (
    SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
           max("offset") AS last_offset,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
           count(*) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys
    FROM order_messages GROUP BY ALL
), heaviest AS (
    SELECT topic, "partition", key, count(*) AS key_messages
    FROM order_messages WHERE key IS NOT NULL GROUP BY topic, "partition", key
    QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY count(*) DESC, key) = 1
)
SELECT loads.*, {utf8_text("key")} AS top_key, coalesce(key_messages, 0) AS top_key_messages,
       messages / sum(messages) OVER (PARTITION BY topic) AS topic_share
FROM loads LEFT JOIN heaviest USING (topic, "partition")
"""

MULTI_PARTITION_KEYS = f"""
WITH placed AS (
    SELECT topic, key AS key_bytes, "partition", count(*) AS n
    FROM order_messages WHERE key IS NOT NULL GROUP BY ALL
)
SELECT topic, {utf8_text("key_bytes")} AS key, count(*) AS partitions,
       sum(n)::BIGINT AS messages, (sum(n) - max(n))::BIGINT AS stray_messages
FROM placed GROUP BY topic, key_bytes HAVING count(*) > 1
"""

MISSING_OFFSETS = """
WITH neighbours AS (
    SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS previous
    FROM order_messages
)
SELECT topic, "partition", previous + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - previous - 1 AS missing
FROM neighbours WHERE "offset" - previous > 1
"""

LATENESS = """
WITH delays AS (
    SELECT topic, "partition",
           max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset")
               - epoch_us("timestamp") AS delay
    FROM order_messages
)
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (delay > 0) AS late,
       count(*) FILTER (delay > 60e6) AS over_minute, count(*) FILTER (delay > 3600e6) AS over_hour,
       count(*) FILTER (delay > 86400e6) AS over_day, max(delay) AS max_late_us
FROM delays GROUP BY ALL
"""

CONSUMER_LAG = """
WITH saved AS (
    SELECT query_name, topic, "partition", arg_max(next_offset, batch_id) AS next_offset
    FROM offset_commits GROUP BY ALL
), assignments AS (
    SELECT query_name, topic, "partition" FROM saved
    UNION
    SELECT query_name, topic, logged."partition"
    FROM saved JOIN (SELECT DISTINCT topic, "partition" FROM order_messages) logged USING (topic)
)
SELECT query_name, topic, "partition", next_offset,
       count("offset") FILTER (next_offset IS NULL OR "offset" >= next_offset) AS pending,
       min("timestamp") FILTER (next_offset IS NULL OR "offset" >= next_offset) AS oldest_pending,
       greatest(min("offset") - next_offset, 0) AS expired_offsets
FROM assignments
LEFT JOIN saved USING (query_name, topic, "partition")
LEFT JOIN order_messages USING (topic, "partition")
GROUP BY query_name, topic, "partition", next_offset
"""

OFFSET_REWINDS = """
SELECT query_name, topic, "partition", batch_id, committed_at, next_offset,
       lag(next_offset) OVER (PARTITION BY query_name, topic, "partition" ORDER BY batch_id)
           - next_offset AS offsets_reread
FROM offset_commits QUALIFY offsets_reread > 0
"""

INGEST_RECONCILIATION = f"""
WITH {PARSED_TOPIC}
SELECT "partition", day, count(*) AS messages, count(*) - count(value) AS tombstones,
       count(value) - count(doc) AS unreadable,
       count(doc) FILTER (coalesce(len(line_items), 0) = 0) AS without_items,
       count(*) FILTER (len(line_items) > 0) AS with_items,
       coalesce(sum(len(line_items)), 0)::BIGINT AS order_lines
FROM parsed GROUP BY ALL
"""

MISKEYED_MESSAGES = f"""
WITH {PARSED_TOPIC}
SELECT "partition", "offset", {utf8_text("key")} AS key, customer_id
FROM parsed
WHERE customer_id IS NOT NULL AND parsed.key IS DISTINCT FROM encode(customer_id::VARCHAR)
"""

DUPLICATE_ORDERS = f"""
WITH {PARSED_TOPIC}
SELECT order_id, count(*) AS messages, count(DISTINCT value) AS variants,
       count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM parsed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

FIELD_PROFILE = f"""
WITH {PARSED_TOPIC}, fields AS (
    SELECT 'order' AS level, unnest(list_distinct(json_keys(doc))) AS field, "timestamp" FROM parsed
    UNION ALL
    SELECT 'item', unnest(list_distinct(json_keys(raw_item))), "timestamp" FROM parsed_items
)
SELECT level, field,
       if(level = 'order', field IN {ORDER_SCHEMA.names}, field IN {ITEM_SCHEMA.names}) AS declared,
       count(*) AS occurrences, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM fields GROUP BY ALL
"""


def _coerce_bigint(parent: str, field: str) -> str:
    json_type = f"json_type({parent}, '$.{field}')"
    text = f"({parent} ->> '{field}')"
    return f"""CASE
        WHEN {json_type} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+')
          OR {json_type} = 'DOUBLE' AND regexp_full_match({text}, '-?[0-9]+[.]0+')
        THEN TRY_CAST(split_part({text}, '.', 1) AS BIGINT) END"""


def _coerce_float(parent: str, field: str) -> str:
    json_type = f"json_type({parent}, '$.{field}')"
    text = f"({parent} ->> '{field}')"
    return f"""CASE WHEN {json_type} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?')
        THEN TRY_CAST({text} AS FLOAT) END"""


_COERCED_FIELDS = {
    "order_id": _coerce_bigint("doc", "order_id"),
    "customer_id": _coerce_bigint("doc", "customer_id"),
    "pincode": _coerce_bigint("doc", "pincode"),
    "item_id": _coerce_bigint("raw_item", "order_item_id"),
    "product_id": _coerce_bigint("raw_item", "order_item_product_id"),
    "quantity": _coerce_bigint("raw_item", "order_item_quantity"),
    "price": _coerce_float("raw_item", "order_item_product_price"),
    "subtotal": _coerce_float("raw_item", "order_item_subtotal"),
}

RECOVERED_LINES = f"""
WITH {PARSED_TOPIC}
SELECT "partition", "offset", "position",
       {", ".join(f"coalesce({name}, {coerced}) AS {name}" for name, coerced in _COERCED_FIELDS.items())}
FROM parsed_lines
WHERE {" OR ".join(f"{coerced} IS NOT NULL" for coerced in _COERCED_FIELDS.values())}
"""
