"""Schemas for each representation of an order: message, nested document and flattened line."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# The message schema produced by Spark's Kafka connector.
MESSAGE_SCHEMA = (
    StructType()
    .add("key", BinaryType())
    .add("value", BinaryType())
    .add("topic", StringType())
    .add("partition", IntegerType())
    .add("offset", LongType())
    .add("timestamp", TimestampType())
    .add("timestampType", IntegerType())
)

# The wire format of an order: the line item schema, followed by the full document schema.
ITEM_SCHEMA = (
    StructType()
    .add("order_item_id", LongType())
    .add("order_item_product_id", LongType())
    .add("order_item_quantity", LongType())
    .add("order_item_product_price", FloatType())
    .add("order_item_subtotal", FloatType())
)
ORDER_SCHEMA = (
    StructType()
    .add("order_id", LongType())
    .add("customer_id", LongType())
    .add("customer_fname", StringType())
    .add("customer_lname", StringType())
    .add("city", StringType())
    .add("state", StringType())
    .add("pincode", LongType())
    .add("line_items", ArrayType(ITEM_SCHEMA))
)

# Maps each item field to its column name in the flattened table.
ITEM_COLUMNS = {
    "order_item_id": "item_id",
    "order_item_product_id": "product_id",
    "order_item_quantity": "quantity",
    "order_item_product_price": "price",
    "order_item_subtotal": "subtotal",
}

ORDER_COLUMNS = [name for name in ORDER_SCHEMA.names if name != "line_items"]
LINE_COLUMNS = [*ORDER_COLUMNS, *ITEM_COLUMNS.values()]

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaMismatchError(ValueError):
    """Raised when a schema doesn't match the columns and types that a job or table requires."""


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing DDL such as ``"id long, name string"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def prune_order_schema(*fields: str) -> StructType:
    """Return the order schema pruned to the given order and item fields.

    The JSON parser skips fields that aren't in the schema, so jobs request only those they use.
    """
    item_schema = StructType(
        [ITEM_SCHEMA[name] for name in fields if name in ITEM_COLUMNS]
    )
    order_schema = StructType(
        [ORDER_SCHEMA[name] for name in fields if name not in ITEM_COLUMNS]
    )
    return (
        order_schema.add("line_items", ArrayType(item_schema))
        if item_schema.fields
        else order_schema
    )


def check_message_schema(schema: StructType) -> None:
    """Raise unless the schema has the seven message columns with their exact types."""
    actual_types = _type_names(schema)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in _type_names(MESSAGE_SCHEMA).items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatchError(f"not a message log: {'; '.join(errors)}")


def check_write_compatibility(schema: StructType, table_schema: StructType) -> None:
    """Raise unless the columns match the table's by name and can be cast without loss.

    This is stricter than Spark's own check, which would truncate 1.5 to 1 for a bigint column.
    """
    source_types = _type_names(schema)
    target_types = _type_names(table_schema)
    if sorted(schema.names) != sorted(target_types):
        raise SchemaMismatchError(
            f"the rows have columns {schema.names}, the table has {list(target_types)}"
        )
    errors = [
        f"{name} is {dtype} but the table holds {target_types[name]}"
        for name, dtype in source_types.items()
        if dtype not in (target_types[name], "void")
        and target_types[name] not in _WIDER_TYPES.get(dtype, ())
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def _type_names(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
