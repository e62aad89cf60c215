"""Build a change feed of line inserts, updates and deletes from successive order versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    transform,
    when,
)

from orderloom.operators.ordering import with_lag
from orderloom.operators.orders import extract_order_versions
from orderloom.schemas import ITEM_COLUMNS
from orderloom.scratch import cached

_MESSAGE_ORDER_COLUMNS = ["timestamp", "partition", "offset"]
_VALUE_COLUMNS = {
    field: column for field, column in ITEM_COLUMNS.items() if column != "item_id"
}


def line_changes(messages: DataFrame) -> DataFrame:
    """Return one row per order version and item that changed since the previous version.

    Items are matched by id. Null ids are ignored, and duplicate ids keep the last occurrence.
    The ``old_`` columns are null for inserts and the ``new_`` columns are null for deletes.
    """
    versions = extract_order_versions(messages).select(
        *_MESSAGE_ORDER_COLUMNS, "order_id", _items_by_id().alias("items")
    )
    with cached(versions):
        lagged_versions = with_lag(
            versions, "order_id", _MESSAGE_ORDER_COLUMNS, "items"
        )
    previous_items = coalesce(
        "previous", map_filter("items", lambda _id, _values: lit(False))
    )
    item_pairs = map_zip_with(
        previous_items,
        "items",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    old, new = col("sides.old"), col("sides.new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        lagged_versions.select(
            *_MESSAGE_ORDER_COLUMNS,
            "order_id",
            explode(item_pairs).alias("item_id", "sides"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *(
                "partition",
                "offset",
                "timestamp",
                "order_id",
                "item_id",
                change_type.alias("change"),
            ),
            *(old[name].alias(f"old_{name}") for name in _VALUE_COLUMNS.values()),
            *(new[name].alias(f"new_{name}") for name in _VALUE_COLUMNS.values()),
        )
    )


def _items_by_id() -> Column:
    """Build a map of items by id, sorting by (id, position) to keep each id's last occurrence."""

    def to_entry(item: Column, position: Column) -> Column:
        values = struct(
            *(item[field].alias(column) for field, column in _VALUE_COLUMNS.items())
        )
        return struct(
            item["order_item_id"].alias("id"), position, values.alias("values")
        )

    def to_deduplicated_map(entries: Column) -> Column:
        def is_last_for_id(entry: Column, i: Column) -> Column:
            return entry["id"].isNotNull() & ~entry["id"].eqNullSafe(
                get(entries, i + 1)["id"]
            )

        last_entries = F.filter(entries, is_last_for_id)
        return map_from_entries(
            transform(last_entries, lambda entry: struct(entry["id"], entry["values"]))
        )

    # Wrap in a single-element array so the sort is evaluated once instead of once per item.
    return transform(
        array(sort_array(transform("line_items", to_entry))), to_deduplicated_map
    )[0]
