"""Mask PII in order lines for analysts: drop names, tokenize customer ids, generalize locations."""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from orderloom.schemas import ITEM_COLUMNS
from orderloom.scratch import materialize, temporary_folder

# Ordered from coarsest to finest. Each level retains its own column and all preceding ones.
_LOCATION_COLUMNS = ["state", "city", "pincode"]

# The SHA-256 block size and the HMAC inner and outer padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def mask_lines(lines: DataFrame, secret: bytes, min_customers: int = 5) -> DataFrame:
    """Tokenize each line's customer id and generalize its location to the finest safe ``level``.

    A level is safe if at least ``min_customers`` share the location at that level, excluding rows
    already assigned to a finer level. ``customer_token`` is the HMAC-SHA-256 of the id. The key is
    embedded in Spark's query plan, so treat this job's event logs as being as sensitive as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    levels = _compute_generalization_levels(lines, min_customers)
    generalized_columns = [
        when(col("parts") > i, col(name)).alias(name)
        for i, name in enumerate(_LOCATION_COLUMNS)
    ]
    return (
        lines.withColumn("place", struct(*_LOCATION_COLUMNS))
        .join(levels, "place")
        .select(
            "order_id",
            _keyed_hash(col("customer_id").cast("string"), secret).alias(
                "customer_token"
            ),
            lit(["none", *_LOCATION_COLUMNS])[col("parts")].alias("level"),
            *generalized_columns,
            *ITEM_COLUMNS.values(),
        )
    )


def _compute_generalization_levels(lines: DataFrame, min_customers: int) -> DataFrame:
    """Return the number of location columns to retain (``parts``) for each ``place``."""
    with temporary_folder(lines.sparkSession) as temp_dir:
        customer_locations = lines.select(
            struct(*_LOCATION_COLUMNS).alias("place"), "customer_id"
        ).distinct()
        level_assignments = []
        for depth in range(len(_LOCATION_COLUMNS), 0, -1):
            area = struct(*(f"place.{name}" for name in _LOCATION_COLUMNS[:depth]))
            customer_locations = materialize(
                customer_locations.withColumn("area", area), temp_dir
            )
            customer_counts = customer_locations.groupBy("area").agg(
                count_distinct("customer_id").alias("size")
            )
            safe_areas = materialize(
                customer_counts.filter(col("size") >= min_customers), temp_dir
            )
            assigned_locations = customer_locations.join(
                safe_areas, "area", "left_semi"
            )
            level_assignments.append(
                assigned_locations.select("place", lit(depth).alias("parts"))
            )
            customer_locations = customer_locations.join(
                safe_areas, "area", "left_anti"
            )
        level_assignments.append(customer_locations.select("place", lit(0)))
        return materialize(reduce(DataFrame.union, level_assignments).distinct())


def _keyed_hash(text: Column, secret: bytes) -> Column:
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret

    def hash_with_pad(pad: int, content: Column) -> Column:
        key_block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return sha2(concat(lit(key_block), content), 256)

    return hash_with_pad(
        _OUTER_PAD, unhex(hash_with_pad(_INNER_PAD, text.cast("binary")))
    )
