"""Reference SQL for the plans in ``customers``."""

from orderloom.plans.documents_sql import (
    DISTINCT_LINES,
    NEWEST_FIRST,
    OLDEST_FIRST,
    PARSED_TOPIC,
)

RANKS_BY_SPEND = f"""
WITH {DISTINCT_LINES}, profiles AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
           coalesce(sum(round(subtotal::DOUBLE * 100)) FILTER (isfinite(subtotal)), 0)::BIGINT
               AS spend_cents
    FROM distinct_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, row_number() OVER (ORDER BY spend_cents DESC, customer_id) AS rank,
       (1 + 10 * (rank - 1) // count(*) OVER ())::INT AS decile
FROM profiles
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, customer_fname, customer_lname, pincode
    FROM stored_order_lines WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS reached, b.customer_id AS neighbour
    FROM accounts a JOIN accounts b USING (customer_fname, customer_lname, pincode)
    WHERE customer_fname <> '' AND customer_lname <> ''
), reach AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""

ADDRESS_HISTORY = f"""
WITH {PARSED_TOPIC}, sightings AS (
    SELECT *, (city, state, pincode) IS DISTINCT FROM lag((city, state, pincode))
                  OVER (PARTITION BY customer_id ORDER BY {OLDEST_FIRST}) AS moved
    FROM parsed
    WHERE customer_id IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND pincode IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_id ORDER BY {OLDEST_FIRST})
                  AS version
    FROM sightings
)
SELECT customer_id, version, city, state, pincode, min("timestamp") AS valid_from,
       lead(min("timestamp")) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       count(*) AS messages
FROM numbered GROUP BY customer_id, version, city, state, pincode
"""

LATEST_CUSTOMERS = f"""
WITH {PARSED_TOPIC}
SELECT customer_id, customer_fname, customer_lname, city, state, pincode,
       min("timestamp") OVER (PARTITION BY customer_id) AS first_seen, "timestamp" AS last_seen
FROM parsed WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_FIRST}) = 1
"""

SESSIONS = f"""
WITH {PARSED_TOPIC}, pauses AS (
    SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp"))
                  OVER (PARTITION BY customer_id ORDER BY {OLDEST_FIRST}) AS pause
    FROM parsed WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6)
                  OVER (PARTITION BY customer_id ORDER BY {OLDEST_FIRST}) AS session_no
    FROM pauses
)
SELECT customer_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS messages, count(DISTINCT order_id) AS orders
FROM numbered GROUP BY customer_id, session_no
"""

ORDER_BURSTS = f"""
WITH {PARSED_TOPIC}, windowed AS (
    SELECT customer_id, order_id,
           to_timestamp((floor(epoch("timestamp") / 900) - unnest(range(4))) * 900) AS window_start
    FROM parsed WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT customer_id, window_start, count(DISTINCT order_id) AS orders
FROM windowed GROUP BY ALL HAVING orders >= 3
"""
