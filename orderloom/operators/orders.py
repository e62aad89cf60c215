"""Convert between raw messages and flat order lines.

Ingestion is map-only and works on both batch and streaming DataFrames:
decode -> parse the document -> explode items -> flatten columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from orderloom.functions.amounts import canonical_float
from orderloom.functions.documents import (
    CORRUPT_RECORD_FIELD,
    parse_json_if_well_formed,
)
from orderloom.functions.messages import decode_utf8
from orderloom.schemas import (
    ITEM_COLUMNS,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    as_struct,
    check_message_schema,
    prune_order_schema,
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the key and value as UTF-8, leaving the other five columns unchanged."""
    check_message_schema(messages.schema)
    return messages.withColumns(
        {"key": decode_utf8("key"), "value": decode_utf8("value")}
    )


def with_document(
    messages: DataFrame, schema: StructType | str = ORDER_SCHEMA
) -> DataFrame:
    """Add ``document``: the value parsed with ``schema``, or null if it isn't a JSON object.

    Missing or mistyped fields become null without affecting others; undeclared fields are ignored.
    """
    parsed = parse_json_if_well_formed(col("value").cast("string"), as_struct(schema))
    return messages.withColumn("document", explode_outer(parsed)).withColumn(
        "document", col("document").dropFields(CORRUPT_RECORD_FIELD)
    )


def with_order_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the given document fields as columns; item fields stay nested in ``line_items``."""
    return (
        with_document(messages, prune_order_schema(*fields))
        .select("*", "document.*")
        .drop("document")
    )


def extract_order_versions(messages: DataFrame) -> DataFrame:
    """Return documents with an order id and item list, plus timestamp, partition and offset."""
    versions = with_document(messages).select(
        "timestamp", "partition", "offset", "document.*"
    )
    return versions.dropna(subset=["order_id", "line_items"])


def parse_messages(
    messages: DataFrame, schema: StructType | str = ORDER_SCHEMA
) -> DataFrame:
    """Return the seven message columns, with the key decoded and the value as an order struct."""
    check_message_schema(messages.schema)
    return (
        with_document(messages, schema)
        .withColumns({"key": decode_utf8("key"), "value": col("document")})
        .drop("document")
    )


def explode_items(parsed_messages: DataFrame) -> DataFrame:
    """Explode ``parse_messages`` output to a row per item (``lines``) with key and order fields."""
    orders = parsed_messages.select("key", "value.*")
    return orders.withColumn("lines", explode("line_items")).drop("line_items")


def flatten_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten ``document`` to one row per item, dropping documents without items.

    ``keep`` lists input columns to select first, and may include ``position``, the item's index.
    Fields outside the standard schema become columns under their original names.
    """
    items = documents.select(
        "*", posexplode("document.line_items").alias("position", "item")
    )
    flat_df = items.select(*keep, "document.*", "item.*").drop("line_items")
    return flat_df.withColumnsRenamed(ITEM_COLUMNS)


def order_lines(
    messages: DataFrame,
    schema: StructType | str = ORDER_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract order lines from messages, skipping unparseable values and empty orders."""
    return flatten_documents(with_document(messages, schema), keep)


def nest_orders(lines: DataFrame) -> DataFrame:
    """Serialize flat lines back into messages (``key``, ``value``), one per order and address.

    Duplicates and rows without an order id are dropped. Each group collects only the items of a
    single message, which must fit in one value anyway.
    """
    item = struct(*[col(column).alias(field) for field, column in ITEM_COLUMNS.items()])
    orders = (
        lines.dropna(subset="order_id")
        .withColumns(
            {name: canonical_float(col(name)) for name in ("price", "subtotal")}
        )
        .groupBy(ORDER_COLUMNS)
        .agg(sort_array(collect_set(item)).alias("line_items"))
        .withColumn("text", to_json(struct(*ORDER_SCHEMA.names)))
    )
    value = unquote_infinities(col("text")).alias("value")
    return orders.select(col("customer_id").cast("string").alias("key"), value)


def unquote_infinities(json_text: Column) -> Column:
    """Rewrite infinite amounts as 1e999; ``to_json`` quotes them, so consumers would see strings."""
    infinity_pattern = (
        '(?<field>"order_item_(?:product_price|subtotal)":)"(?<sign>-?)Infinity"'
    )
    unquoted = regexp_replace(json_text, infinity_pattern, "${field}${sign}1e999")
    return when(json_text.contains("Infinity"), unquoted).otherwise(json_text)
