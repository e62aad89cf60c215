"""Maintenance operations for plain, partitioned and keyed order-line tables.

File-based tables are rewritten to a new directory, so a failed run leaves the table unchanged, and
only affected partitions are rewritten. A rewrite is rejected while a stream is using the table; the
stream can resume from its checkpoint afterwards. Delta tables use native Delta commands instead.
"""

import math
from functools import reduce
from operator import methodcaller, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    when,
)

from orderloom.functions.amounts import finite_or_null, sum_or_zero
from orderloom.functions.messages import message_sort_key
from orderloom.scratch import materialize, temporary_folder
from orderloom.session import with_session_conf
from orderloom.sources import partitions
from orderloom.sources.keyed_tables import ROWS, KeyedTable, is_keyed, get_backing_table
from orderloom.sources.tables import FILE_FORMATS, Table

MEGABYTE = 1 << 20


def compact(table: Table, file_bytes: int = 128 * MEGABYTE) -> None:
    """Compact small files to about ``file_bytes`` each, and merge a keyed table's change records.

    Partitions whose files average at least half that size are skipped. Unpartitioned tables need no
    shuffle, but may take a second pass because merged files compress better than small ones.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    if is_keyed(table):
        KeyedTable(table).fold()
    table = get_backing_table(table)
    storage = table.storage()
    if storage.format not in FILE_FORMATS:
        table.command("OPTIMIZE {table}")
        return

    def get_target_file_count(size_bytes: int) -> int:
        return max(1, math.ceil(size_bytes / file_bytes))

    table.settle()
    if partition_columns := storage.partition_columns:
        partition_sizes = table.partition_sizes()
        partitions_to_compact = [
            partition
            for partition, (file_count, size_bytes) in partition_sizes.items()
            if file_count > 2 * get_target_file_count(size_bytes)
        ]
        aqe_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)}
        table.rewrite(
            lambda df: with_session_conf(df, aqe_conf).hint(
                "rebalance", *partition_columns
            ),
            partitions_to_compact,
        )
        return
    while True:
        file_count, size_bytes = table.partition_sizes().get((), (0, 0))
        if (
            file_count <= 2 * get_target_file_count(size_bytes)
            and not table.has_stream_log()
        ):
            return
        table.rewrite(methodcaller("coalesce", get_target_file_count(size_bytes)))


def remove_repeats(table: Table) -> DataFrame:
    """Deduplicate the table and return its distinct rows with their original counts in ``copies``.

    The result is materialized next to the table, where ``outdated_files`` can find it.
    """
    backing_table = get_backing_table(table)
    backing_table.settle()
    table_df = table.read()
    row_counts = table_df.groupBy(table_df.columns).agg(count("*").alias("copies"))
    row_counts = materialize(row_counts, backing_table.spare_folder())
    duplicates = row_counts.filter(col("copies") > 1)
    if not is_keyed(table):
        affected_partitions = partitions.from_rows(
            duplicates, table.storage().partition_columns
        )
        table.rewrite(lambda df: df.distinct(), affected_partitions)
    elif not duplicates.isEmpty():
        backing_table.rewrite(
            lambda changes: changes.withColumn(ROWS, array_distinct(ROWS)).distinct()
        )
    return row_counts


def find_tombstoned_customers(messages: DataFrame) -> DataFrame:
    """Return customer ids whose latest message is a tombstone (null value).

    Only keys that exactly match the decimal representation of an id are considered.
    """
    key = col("key").cast("string")
    customer_id = key.try_cast("bigint")
    return (
        messages.filter(customer_id.cast("string") == key)
        .groupBy(customer_id.alias("customer_id"))
        .agg(max_by(col("value").isNull(), message_sort_key()).alias("erased"))
        .filter("erased")
        .select("customer_id")
    )


def erase_customers(table: Table, customers: DataFrame) -> int:
    """Delete all rows for the given ``customer_id`` values and return the deleted row count.

    Only partitions with matching rows are rewritten, including superseded changes in a keyed table.
    Deletion is permanent once the ``outdated_files`` are expired or the Delta table is vacuumed.
    """
    backing_table = get_backing_table(table)
    backing_table.settle()
    storage = backing_table.storage()
    # If not keyed by customer, keep the emptied change record so it still supersedes older ones.
    is_nested = "customer_id" not in backing_table.read().columns
    customer_id_expr = (
        f"get(kept.{ROWS}, 0).customer_id" if is_nested else "kept.customer_id"
    )
    match_condition = f"{customer_id_expr} = erased_id"

    with temporary_folder(table.spark) as temp_dir:
        ids = materialize(
            customers.selectExpr("customer_id AS erased_id").distinct(), temp_dir
        )

        def drop_customer_rows(df: DataFrame) -> DataFrame:
            if not is_nested:
                return df.alias("kept").join(ids, expr(match_condition), "left_anti")
            joined = df.alias("kept").join(ids, expr(match_condition), "left")
            remaining_rows = when(isnull("erased_id"), col(ROWS)).otherwise(array())
            return joined.withColumn(ROWS, remaining_rows).drop("erased_id")

        deleted_count = (
            table.read().join(ids, expr("customer_id = erased_id"), "left_semi").count()
        )
        if storage.format in FILE_FORMATS:
            matched_rows = (
                backing_table.read()
                .alias("kept")
                .join(ids, expr(match_condition), "left_semi")
            )
            backing_table.rewrite(
                drop_customer_rows,
                partitions.from_rows(matched_rows, storage.partition_columns),
            )
        else:
            action = (
                f"UPDATE SET {ROWS} = slice({ROWS}, 1, 0)" if is_nested else "DELETE"
            )
            merge_clause = (
                f"MERGE INTO {{table}} AS kept USING {{ids}} ON {match_condition}"
            )
            backing_table.command(f"{merge_clause} WHEN MATCHED THEN {action}", ids=ids)
    return deleted_count


def rule_violations(lines: DataFrame) -> DataFrame:
    """Count the lines that violate each of six data quality rules in a single scan."""
    quantity = col("quantity")
    price = finite_or_null(col("price"))
    subtotal = finite_or_null(col("subtotal"))
    discrepancy = quantity * price.cast("double") - subtotal.cast("double")
    row_rules = {
        "missing_id": _any_null("order_id", "customer_id", "item_id", "product_id"),
        "missing_address": _any_null("city", "state", "pincode"),
        "missing_amount": _any_null(quantity, price, subtotal),
        "quantity_not_positive": quantity <= 0,
        "subtotal_mismatch": F.abs(discrepancy) > 0.01,
    }
    item_counts = lines.groupBy("order_id", "item_id").agg(
        count("*").alias("rows"),
        *[count_if(is_violated).alias(rule) for rule, is_violated in row_rules.items()],
    )
    is_duplicate = ~_any_null("order_id", "item_id") & (col("rows") > 1)
    totals = item_counts.agg(
        sum_or_zero("rows").alias("checked_rows"),
        *[sum_or_zero(rule).alias(rule) for rule in row_rules],
        sum_or_zero(when(is_duplicate, col("rows"))).alias("repeated_item"),
    )
    return totals.unpivot("checked_rows", None, "rule", "failed_rows").select(
        "rule", "failed_rows", "checked_rows"
    )


def _any_null(*columns: Column | str) -> Column:
    return reduce(or_, map(isnull, columns))
