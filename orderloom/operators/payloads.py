"""Profile producer payloads and report how ingestion handles them."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    map_keys,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from orderloom.functions.amounts import sum_or_zero
from orderloom.functions.documents import (
    CORRUPT_RECORD_FIELD,
    with_pushdown_barrier,
    lenient_bigint,
    lenient_float,
    object_keys,
    parse_json_permissive,
    normalize_zero_fractions,
)
from orderloom.functions.messages import digest, decode_utf8
from orderloom.functions.timestamps import utc_day
from orderloom.operators.orders import with_document, with_order_fields
from orderloom.schemas import (
    ITEM_COLUMNS,
    ITEM_SCHEMA,
    ORDER_SCHEMA,
    prune_order_schema,
)

_NUMERIC_ORDER_FIELDS = [
    field for field in ORDER_SCHEMA if isinstance(field.dataType, NumericType)
]


def drop_reason() -> Column:
    """Return why a message from ``with_document`` yields no order lines, or null if it has any."""
    items = col("document.line_items")
    return (
        when(col("value").isNull(), "tombstone")
        .when(col("document").isNull(), "unreadable")
        .when(items.isNull(), "no_item_list")
        .when(array_size(items) == 0, "empty_item_list")
    )


def ingest_accounts(messages: DataFrame) -> DataFrame:
    """Count messages by outcome, and the resulting order lines, per partition and UTC day."""
    reason = col("reason")
    return (
        with_document(messages, prune_order_schema("order_item_id"))
        .withColumn("reason", drop_reason())
        .groupBy("partition", utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("messages"),
            count_if(reason == "tombstone").alias("tombstones"),
            count_if(reason == "unreadable").alias("unreadable"),
            count_if(reason.isin("no_item_list", "empty_item_list")).alias(
                "without_items"
            ),
            count_if(reason.isNull()).alias("with_items"),
            sum_or_zero(array_size("document.line_items")).alias("order_lines"),
        )
    )


def miskeyed_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose key doesn't exactly match their non-null ``customer_id`` as a string."""
    customer_id = col("customer_id")
    expected_key = customer_id.cast("string").cast("binary")
    return (
        with_order_fields(messages, "customer_id")
        .filter(customer_id.isNotNull() & ~col("key").eqNullSafe(expected_key))
        .select("partition", "offset", decode_utf8("key"), customer_id)
    )


def repeated_orders(messages: DataFrame) -> DataFrame:
    """Return orders with multiple messages. One variant means duplicates; more mean updates."""
    return (
        with_order_fields(messages, "order_id")
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("messages"),
            count_distinct(digest("value")).alias("variants"),
            count_distinct("partition").alias("partitions"),
            F.min("timestamp").alias("first_sent"),
            F.max("timestamp").alias("last_sent"),
        )
        .filter(col("messages") > 1)
    )


def field_census(messages: DataFrame) -> DataFrame:
    """List each observed order and item field with its count and first and last seen times."""
    documents = with_document(messages, "line_items array<map<string,string>>").filter(
        col("document").isNotNull()
    )
    item_keys = coalesce(transform("document.line_items", map_keys), array())
    keys_per_object = array_prepend(item_keys, object_keys(col("value").cast("string")))
    level = when(col("place") == 0, "order").otherwise("item").alias("level")
    # Producers use few distinct field lists, so aggregate by list before exploding into fields.
    field_list_counts = (
        documents.select(
            "timestamp", posexplode(keys_per_object).alias("place", "fields")
        )
        .groupBy(level, "fields")
        .agg(
            count("*").alias("objects"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    field = col("field")
    is_declared = when(
        col("level") == "order", field.isin(ORDER_SCHEMA.names)
    ).otherwise(field.isin(ITEM_SCHEMA.names))
    return (
        field_list_counts.withColumn("field", explode(array_distinct("fields")))
        .groupBy("level", "field", is_declared.alias("declared"))
        .agg(
            F.sum("objects").alias("occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def recovered_lines(messages: DataFrame) -> DataFrame:
    """Return all numeric fields of lines with a recoverable quoted or decimal-formatted number.

    Only documents that strict parsing flags as corrupt are reparsed, with numbers as variants.
    """
    strict_schema = prune_order_schema(
        *[field.name for field in _NUMERIC_ORDER_FIELDS], *ITEM_COLUMNS
    )
    variant_schema = _variant_schema(_NUMERIC_ORDER_FIELDS).add(
        "line_items", ArrayType(_variant_schema(ITEM_SCHEMA.fields))
    )
    strict_doc = col("strict")
    variant_doc = col("document")
    corrupt_df = messages.withColumn(
        "strict",
        with_pushdown_barrier(
            parse_json_permissive(col("value").cast("string"), strict_schema)
        ),
    ).filter(strict_doc[CORRUPT_RECORD_FIELD].isNotNull())
    corrupt_df = corrupt_df.withColumn(
        "value", normalize_zero_fractions(strict_doc[CORRUPT_RECORD_FIELD])
    )
    items = with_document(corrupt_df, variant_schema).select(
        "*", posexplode(variant_doc["line_items"]).alias("position", "item")
    )
    strict_item = get(strict_doc["line_items"], col("position"))
    value_pairs = {
        **{
            f.name: (strict_doc[f.name], _coerce_field(variant_doc, f))
            for f in _NUMERIC_ORDER_FIELDS
        },
        **{
            ITEM_COLUMNS[f.name]: (strict_item[f.name], _coerce_field(col("item"), f))
            for f in ITEM_SCHEMA
        },
    }
    is_recovered = reduce(
        or_,
        [
            strict.isNull() & coerced.isNotNull()
            for strict, coerced in value_pairs.values()
        ],
    )
    return items.filter(is_recovered).select(
        "partition",
        "offset",
        "position",
        *[
            coalesce(strict, coerced).alias(name)
            for name, (strict, coerced) in value_pairs.items()
        ],
    )


def _variant_schema(fields: list[StructField]) -> StructType:
    return StructType([StructField(field.name, VariantType()) for field in fields])


def _coerce_field(variant_struct: Column, field: StructField) -> Column:
    coerce = lenient_float if field.dataType == FloatType() else lenient_bigint
    return coerce(variant_struct[field.name])
