"""SQL equivalents of the plans in ``publishing``."""

from orderloom.plans.documents_sql import (
    KEYED_FILE_LINES,
    PARSED_TOPIC,
    utc_period_start,
)

PUBLISHED_MESSAGES = f"""
WITH {KEYED_FILE_LINES}
SELECT 'shop_orders' AS topic, key, line AS value FROM keyed_lines WHERE key IS NOT NULL
"""

OUTCOMES_BY_FILE = f"""
WITH {KEYED_FILE_LINES}
SELECT file_name, count(*) AS lines, count(key) AS published,
       count(doc) - count(key) AS null_keys, count(*) - count(doc) AS unreadable,
       coalesce(sum(strlen(line)) FILTER (key IS NOT NULL), 0)::BIGINT AS published_bytes
FROM keyed_lines GROUP BY file_name
"""

_FAILED_LINES = """
failed AS (
    SELECT file_name, line_no, count(*) AS failures,
           first(error ORDER BY reported_at DESC, error) AS last_error
    FROM (SELECT DISTINCT * FROM delivery_reports WHERE topic = 'shop_orders')
    GROUP BY file_name, line_no HAVING count(error) = count(*)
)"""

RETRIED_LINES = f"""
WITH {KEYED_FILE_LINES}, {_FAILED_LINES}
SELECT file_name, line_no, failures, last_error, key, line AS value
FROM failed JOIN keyed_lines USING (file_name, line_no) WHERE key IS NOT NULL
"""

FAILED_LINES_IN_LOG = f"""
WITH {_FAILED_LINES}, sent AS (
    SELECT failed.*, encode(line || unnest(['', chr(10)])) AS value
    FROM failed JOIN order_file_lines USING (file_name, line_no)
)
SELECT file_name, line_no, failures, last_error, count(*) AS matches
FROM sent JOIN order_messages USING (value) WHERE topic = 'shop_orders' GROUP BY ALL
"""

DUPLICATE_FILES = """
SELECT file_name, count(*) AS lines,
       min(file_name) OVER (PARTITION BY list(line ORDER BY line)) AS copy_of
FROM order_file_lines GROUP BY file_name QUALIFY file_name <> copy_of
"""

FILE_AUDIT = """
WITH in_log AS (
    SELECT value, count(*) AS copies FROM order_messages WHERE topic = 'shop_orders' GROUP BY value
), matched AS (
    SELECT file_name, coalesce(bare.copies, 0) + coalesce(ended.copies, 0) AS matches
    FROM order_file_lines
    LEFT JOIN in_log bare ON bare.value = encode(line)
    LEFT JOIN in_log ended ON ended.value = encode(line || chr(10))
)
SELECT file_name, count(*) AS lines, count(*) FILTER (matches = 0) AS missing,
       count(*) FILTER (matches = 1) AS found_once,
       count(*) FILTER (matches > 1) AS found_repeatedly
FROM matched GROUP BY file_name
"""

HOURLY_OUTCOMES = f"""
WITH outcomes AS (
    SELECT topic, {utc_period_start("reported_at", 3600)} AS hour_start, error,
           count(*) AS attempts, count(DISTINCT (file_name, line_no)) AS lines
    FROM (SELECT DISTINCT * FROM delivery_reports) GROUP BY ALL
)
SELECT *, attempts / sum(attempts) OVER (PARTITION BY topic, hour_start) AS share FROM outcomes
"""

CONFIRMATIONS = """
SELECT r.file_name, r.line_no, r.topic, r."partition", r."offset", r.reported_at,
       m."timestamp" AS message_time, m."timestamp" IS NOT NULL AS confirmed
FROM (SELECT DISTINCT * FROM delivery_reports WHERE error IS NULL) r
LEFT JOIN order_messages m
       ON m.topic = r.topic AND m."partition" = r."partition" AND m."offset" = r."offset"
      AND epoch_us(r.reported_at) - epoch_us(m."timestamp") BETWEEN 0 AND 3600000000
"""

ENRICHED_ORDERS = f"""
WITH {PARSED_TOPIC}, history AS (
    SELECT customer_id, count(DISTINCT order_id) AS past_orders, list(product_id) AS products
    FROM stored_order_lines GROUP BY customer_id
)
SELECT "partition" AS source_partition, "offset" AS source_offset, customer_id::VARCHAR AS key,
       order_id, customer_id, coalesce(past_orders, 0) AS past_orders,
       list_sort(list_filter(
           list_distinct([item.order_item_product_id FOR item IN coalesce(line_items, [])]),
           lambda product: NOT list_contains(coalesce(products, []), product)
       )) AS new_products,
       CASE WHEN city IS NOT NULL AND state IS NOT NULL AND pincode IS NOT NULL THEN EXISTS (
           SELECT 1 FROM stored_order_lines s
           WHERE s.customer_id = p.customer_id
             AND s.city = p.city AND s.state = p.state AND s.pincode = p.pincode
       ) END AS known_address
FROM parsed p LEFT JOIN history USING (customer_id) WHERE customer_id IS NOT NULL
"""
