"""DuckDB SQL fragments for parsing order documents, shared by the other ``*_sql`` modules."""

from orderloom.schemas import LINE_COLUMNS, ORDER_COLUMNS

ORDER = ", ".join(ORDER_COLUMNS)
LINE = ", ".join(LINE_COLUMNS)

NEWEST_FIRST = '"timestamp" DESC, "partition" DESC, "offset" DESC'
OLDEST_FIRST = '"timestamp", "partition", "offset"'
UNITS = "coalesce(sum(quantity), 0)::BIGINT"
REVENUE = "coalesce(sum(subtotal::DOUBLE) FILTER (isfinite(subtotal)), 0)"

# Regex over hex-encoded bytes: a full UTF-8 sequence, its longest valid prefix, or any single byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?{_UTF8_CONTINUATION_BYTE}?"
    "|.."
)


def utf8_text(blob: str) -> str:
    """Build SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    decoded_chars = f"""list_transform(regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE}'),
        lambda part: coalesce(try(decode(unhex(part))), chr(65533)))"""
    return f"coalesce(try(decode({blob})), array_to_string({decoded_chars}, ''))"


def json_object(text: str) -> str:
    """Build SQL that casts text to JSON if it is a well-formed object, otherwise null."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def json_bigint(parent: str, field: str) -> str:
    """Build SQL that extracts a field if it is a JSON integer within 64 bits, otherwise null."""
    return f"""CASE WHEN json_type({parent}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({parent} ->> '{field}' AS BIGINT) END"""


def json_float(parent: str, field: str) -> str:
    """Build SQL that extracts a field as a float if it is a JSON number or NaN, otherwise null."""
    return f"""CASE WHEN json_type({parent}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR ({parent} ->> '{field}') = 'NaN' THEN TRY_CAST({parent} ->> '{field}' AS FLOAT) END"""


def utc_period_start(timestamp: str, period_seconds: int) -> str:
    """Build SQL that truncates a timestamp to the start of its fixed-length UTC period."""
    return (
        f"to_timestamp(floor(epoch({timestamp}) / {period_seconds}) * {period_seconds})"
    )


# CTEs: `parsed` is the order topic with typed fields; `parsed_lines` has one row per item.
PARSED_TOPIC = f"""
texts AS (
    SELECT *, {json_object(utf8_text("value"))} AS doc,
           make_timestamp(epoch_us("timestamp"))::DATE AS day
    FROM order_messages WHERE topic = 'shop_orders'
), headers AS (
    SELECT *,
           {json_bigint("doc", "order_id")} AS order_id,
           {json_bigint("doc", "customer_id")} AS customer_id,
           doc ->> 'customer_fname' AS customer_fname,
           doc ->> 'customer_lname' AS customer_lname,
           doc ->> 'city' AS city,
           doc ->> 'state' AS state,
           {json_bigint("doc", "pincode")} AS pincode,
           CASE WHEN json_type(doc, '$.line_items') = 'ARRAY'
                THEN json_extract(doc, '$.line_items[*]') END AS raw_items
    FROM texts
), parsed AS (
    SELECT *, list_transform(raw_items, lambda raw: CASE WHEN json_type(raw) = 'OBJECT' THEN
        struct_pack(
            order_item_id := {json_bigint("raw", "order_item_id")},
            order_item_product_id := {json_bigint("raw", "order_item_product_id")},
            order_item_quantity := {json_bigint("raw", "order_item_quantity")},
            order_item_product_price := {json_float("raw", "order_item_product_price")},
            order_item_subtotal := {json_float("raw", "order_item_subtotal")}
        ) END) AS line_items
    FROM headers
), parsed_items AS (
    SELECT * EXCLUDE (raw_items, line_items), unnest(raw_items) AS raw_item,
           unnest(line_items) AS item, unnest(range(len(line_items)))::INT AS "position"
    FROM parsed
), parsed_lines AS (
    SELECT *, item.order_item_id AS item_id, item.order_item_product_id AS product_id,
           item.order_item_quantity AS quantity, item.order_item_product_price AS price,
           item.order_item_subtotal AS subtotal
    FROM parsed_items
)"""

# CTE `keyed_lines`: file lines with their parsed document and message key (null if unpublishable).
KEYED_FILE_LINES = f"""
keyed_lines AS (
    SELECT *, {json_object("line")} AS doc,
           CASE WHEN json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                THEN doc ->> 'customer_id' END AS key
    FROM order_file_lines
)"""

# CTE `distinct_lines`: the stored order lines, deduplicated.
DISTINCT_LINES = "distinct_lines AS (SELECT DISTINCT * FROM stored_order_lines)"
