"""Impute and standardize cities and states using other orders with the same postal code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from orderloom.scratch import materialize, temporary_folder

_ADDRESS_COLUMNS = ["pincode", "city", "state"]
_TEXT_COLUMNS = ["city", "state"]


def address_repairs(lines: DataFrame) -> DataFrame:
    """Return each distinct address with its line count, ``outcome`` and cleaned city and state.

    A postal code's standard is the complete (city, state) pair with the most orders, with ties
    broken by city descending, then state ascending. An address is ``repaired`` if its city and
    state are each blank or match the standard ignoring case and surrounding spaces. All others are
    left unchanged and labeled ``standard`` (exact match), ``conflict`` or ``no_standard``.
    """
    city, state = col("city"), col("state")
    with temporary_folder(lines.sparkSession) as temp_dir:
        counts = [count("*").alias("lines"), count_distinct("order_id").alias("orders")]
        addresses = materialize(lines.groupBy(_ADDRESS_COLUMNS).agg(*counts), temp_dir)
        most_common_state = min_by(state, struct(-col("orders"), state)).alias("state")
        standard_addresses = (
            addresses.filter((trim(city) != "") & (trim(state) != ""))
            .groupBy("pincode", city)
            .agg(F.max("orders").alias("orders"), most_common_state)
            .groupBy("pincode")
            .agg(F.max(struct("orders", city, state)).alias("standard"))
        )
        standard = col("standard")
        outcome = (
            when(standard.isNull(), "no_standard")
            .when((city == standard["city"]) & (state == standard["state"]), "standard")
            .when(
                _is_blank_or_matches(city, standard["city"])
                & _is_blank_or_matches(state, standard["state"]),
                "repaired",
            )
            .otherwise("conflict")
        )
        is_repaired = outcome == "repaired"
        clean_columns = [
            when(is_repaired, standard[name])
            .otherwise(col(name))
            .alias(f"clean_{name}")
            for name in _TEXT_COLUMNS
        ]
        joined = addresses.join(
            materialize(standard_addresses, temp_dir), "pincode", "left"
        )
        return materialize(
            joined.select(
                *_ADDRESS_COLUMNS, "lines", outcome.alias("outcome"), *clean_columns
            )
        )


def with_repaired_addresses(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return all lines with the city and state corrections from ``address_repairs`` applied."""
    address_key = struct(*_ADDRESS_COLUMNS).alias("_place")
    repaired = repairs.filter(col("outcome") == "repaired")
    repaired = repaired.select(address_key, "clean_city", "clean_state")
    joined = lines.select("*", address_key).join(repaired, "_place", "left")
    clean_columns = {name: coalesce(f"clean_{name}", name) for name in _TEXT_COLUMNS}
    return joined.withColumns(clean_columns).select(lines.columns)


def _is_blank_or_matches(text: Column, standard: Column) -> Column:
    normalized = upper(trim(coalesce(text, lit(""))))
    return (normalized == "") | (normalized == upper(trim(standard)))
