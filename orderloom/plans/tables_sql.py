"""SQL equivalents of the plans in ``tables``."""

from orderloom.plans.documents_sql import LINE, NEWEST_FIRST, PARSED_TOPIC

BOTH_SAMPLE_LOADS = (
    "SELECT * FROM sample_first_load UNION ALL SELECT * FROM sample_next_load"
)

LINE_COUNT = "SELECT count(*) AS row_count FROM stored_order_lines"

LINE_DUPLICATE_COUNTS = (
    f"SELECT {LINE}, count(*) AS copies FROM stored_order_lines GROUP BY ALL"
)

RULE_VIOLATIONS = """
WITH checked AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, item_id) AS item_rows,
           coalesce(quantity IS NOT NULL AND isfinite(price) AND isfinite(subtotal), false)
               AS priced
    FROM stored_order_lines
), totals AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR item_id IS NULL
                            OR product_id IS NULL) AS missing_id,
           count(*) FILTER (city IS NULL OR state IS NULL OR pincode IS NULL) AS missing_address,
           count(*) FILTER (NOT priced) AS missing_amount,
           count(*) FILTER (quantity <= 0) AS quantity_not_positive,
           count(*) FILTER (priced AND abs(quantity * price::DOUBLE - subtotal::DOUBLE) > 0.01)
               AS subtotal_mismatch,
           count(*) FILTER (order_id IS NOT NULL AND item_id IS NOT NULL AND item_rows > 1)
               AS repeated_item
    FROM checked
)
SELECT rule, failed_rows, checked_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule VALUE failed_rows)
"""

LINES_AFTER_ERASURE = f"""
WITH latest AS (
    SELECT key, value FROM order_messages WHERE topic = 'shop_orders'
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY {NEWEST_FIRST}) = 1
)
SELECT {LINE} FROM stored_order_lines
WHERE NOT EXISTS (SELECT 1 FROM latest WHERE value IS NULL AND key = encode(customer_id::VARCHAR))
"""

CURRENT_ORDER_LINES = f"""
WITH {PARSED_TOPIC}, latest AS (
    SELECT order_id, "partition", "offset" FROM parsed
    WHERE order_id IS NOT NULL AND line_items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) = 1
)
SELECT {LINE} FROM stored_order_lines ANTI JOIN latest USING (order_id)
UNION ALL
SELECT {LINE} FROM parsed_lines SEMI JOIN latest USING ("partition", "offset")
"""

ADDRESS_REPAIRS = """
WITH places AS (
    SELECT pincode, city, state, count(*) AS lines, count(DISTINCT order_id) AS orders,
           upper(trim(coalesce(city, ''), ' ')) AS city_key,
           upper(trim(coalesce(state, ''), ' ')) AS state_key
    FROM stored_order_lines GROUP BY pincode, city, state
), standards AS (
    SELECT * FROM places WHERE city_key <> '' AND state_key <> ''
    QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY orders DESC, city DESC, state) = 1
)
SELECT pincode, p.city, p.state, p.lines,
       CASE WHEN s.city IS NULL THEN 'no_standard'
            WHEN p.city = s.city AND p.state = s.state THEN 'standard'
            WHEN p.city_key IN ('', s.city_key) AND p.state_key IN ('', s.state_key) THEN 'repaired'
            ELSE 'conflict' END AS outcome,
       if(outcome = 'repaired', s.city, p.city) AS clean_city,
       if(outcome = 'repaired', s.state, p.state) AS clean_state
FROM places p LEFT JOIN standards s USING (pincode)
"""
