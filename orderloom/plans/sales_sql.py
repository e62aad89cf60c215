"""SQL equivalents of the plans in ``sales``."""

from orderloom.plans.documents_sql import (
    DISTINCT_LINES,
    LINE,
    NEWEST_FIRST,
    OLDEST_FIRST,
    PARSED_TOPIC,
    REVENUE,
    UNITS,
    utc_period_start,
)

TOTALS_PER_ORDER = f"""
WITH {DISTINCT_LINES}
SELECT order_id, min(customer_id) AS customer_id, count(*) AS lines,
       count(DISTINCT product_id) AS products, {UNITS} AS units, {REVENUE} AS total
FROM distinct_lines WHERE order_id IS NOT NULL GROUP BY order_id
"""

REVENUE_BY_LOCATION = f"""
WITH {DISTINCT_LINES}
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, {REVENUE} AS revenue
FROM distinct_lines GROUP BY ROLLUP (state, city)
"""

BEST_SELLERS = f"""
WITH {DISTINCT_LINES}, sold AS (
    SELECT state, product_id, {UNITS} AS units, {REVENUE} AS revenue
    FROM distinct_lines WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY units DESC, product_id))::INT AS rank,
       product_id, units, revenue
FROM sold QUALIFY rank <= 10
"""

REVENUE_BY_DAY = f"""
WITH {PARSED_TOPIC}, amounts AS (
    SELECT "partition", "offset", {REVENUE} AS amount FROM parsed_lines GROUP BY ALL
), latest AS (
    SELECT min(day) AS day, first(coalesce(amount, 0) ORDER BY {NEWEST_FIRST}) AS amount
    FROM parsed LEFT JOIN amounts USING ("partition", "offset")
    WHERE order_id IS NOT NULL AND line_items IS NOT NULL GROUP BY order_id
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM latest
), daily AS (
    SELECT day, count(amount) AS orders, coalesce(sum(amount), 0) AS revenue
    FROM calendar LEFT JOIN latest USING (day) GROUP BY day
)
SELECT *, sum(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d FROM daily
"""

_BASKETS = """
members AS (
    SELECT DISTINCT order_id, product_id FROM stored_order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), basket_count AS (SELECT count(DISTINCT order_id) AS n FROM members)"""

PRODUCT_PAIRS = f"""
WITH {_BASKETS}, supported AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) * (SELECT n FROM basket_count) / (a.baskets * b.baskets) AS lift
FROM supported a JOIN supported b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) > 1
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKETS}, holdings AS (
    SELECT DISTINCT order_id, []::BIGINT[] AS products FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM holdings JOIN members USING (order_id)
    WHERE len(products) = 0 OR product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= greatest(5, (SELECT n / 1000 FROM basket_count))
)
SELECT products, len(products)::INT AS set_size, count(*) AS orders
FROM holdings WHERE len(products) > 0 GROUP BY products
"""

HOURLY_REVENUE = f"""
WITH {PARSED_TOPIC}
SELECT {utc_period_start('"timestamp"', 3600)} AS hour_start, state, count(*) AS lines,
       {UNITS} AS units, {REVENUE} AS revenue
FROM parsed_lines GROUP BY ALL
"""

PRODUCT_TOTALS = f"""
SELECT product_id, count(*) AS lines, {UNITS} AS units, {REVENUE} AS revenue,
       min(price) FILTER (isfinite(price)) AS min_price,
       max(price) FILTER (isfinite(price)) AS max_price
FROM stored_order_lines GROUP BY product_id
"""

NET_SALES = f"""
WITH {PARSED_TOPIC}, latest AS (
    SELECT "partition", "offset", min(day) OVER (PARTITION BY order_id) AS first_day
    FROM parsed WHERE order_id IS NOT NULL AND line_items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) = 1
)
SELECT first_day AS day, product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       {UNITS} AS units,
       coalesce(sum(TRY_CAST(round(subtotal::DOUBLE * 100) AS BIGINT)), 0)::BIGINT AS revenue_cents
FROM parsed_lines JOIN latest USING ("partition", "offset") GROUP BY first_day, product_id
"""

_OLD_NEW_COLUMNS = ", ".join(
    f"{side}.sold.{name} AS {side}_{name}"
    for side in ("old", "new")
    for name in ("product_id", "quantity", "price", "subtotal")
)
LINE_CHANGES = f"""
WITH {PARSED_TOPIC}, versions AS (
    SELECT "partition", "offset", "timestamp", order_id,
           row_number() OVER (PARTITION BY order_id ORDER BY {OLDEST_FIRST}) AS version
    FROM parsed WHERE order_id IS NOT NULL AND line_items IS NOT NULL
), items AS (
    SELECT order_id, version, item_id, struct_pack(product_id, quantity, price, subtotal) AS sold
    FROM parsed_lines JOIN versions USING ("partition", "offset", order_id)
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, version, item_id ORDER BY "position" DESC) = 1
)
SELECT "partition", "offset", "timestamp", order_id, item_id,
       CASE WHEN old.sold IS NULL THEN 'insert' WHEN new.sold IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       {_OLD_NEW_COLUMNS}
FROM (SELECT * REPLACE (version + 1 AS version) FROM items) AS old
FULL JOIN items AS new USING (order_id, version, item_id)
JOIN versions USING (order_id, version)
WHERE old.sold IS DISTINCT FROM new.sold
"""

SALES_FACTS = f"""
WITH {PARSED_TOPIC}, loaded AS (
    SELECT 1 AS load_no, {LINE} FROM stored_order_lines UNION ALL SELECT 2, {LINE} FROM parsed_lines
), introduced AS (
    SELECT *,
           min(load_no) OVER (PARTITION BY customer_id, customer_fname, customer_lname) AS c_load,
           min(load_no) OVER (PARTITION BY state, city, pincode) AS p_load
    FROM loaded
)
SELECT load_no,
       dense_rank() OVER (ORDER BY c_load, customer_id NULLS FIRST, customer_fname NULLS FIRST,
                                   customer_lname NULLS FIRST) AS customer_key,
       dense_rank() OVER (ORDER BY p_load, state NULLS FIRST, city NULLS FIRST,
                                   pincode NULLS FIRST) AS place_key,
       order_id, item_id, product_id, quantity, price, subtotal
FROM introduced
"""
