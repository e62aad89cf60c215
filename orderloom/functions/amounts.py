"""Quantity and money aggregations that are robust to null, NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, nanvl, when


def finite_or_null(amount: Column) -> Column:
    """Return the amount if it is finite, otherwise null. (Spark orders NaN above infinity.)"""
    return when(F.abs(amount) < float("inf"), amount)


def canonical_float(amount: Column) -> Column:
    """Normalize zero and NaN to one bit pattern each, because sets compare floats bitwise."""
    return nanvl(amount + lit(0).cast("float"), lit(float("nan")).cast("float"))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def sum_units() -> Column:
    """Sum the quantities in a group of order lines."""
    return sum_or_zero("quantity").alias("units")


def sum_revenue() -> Column:
    """Sum the finite subtotals in a group of order lines, in double precision."""
    return sum_or_zero(finite_or_null(col("subtotal")).cast("double")).alias("revenue")


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null if not finite."""
    return F.round(finite_or_null(amount).cast("double") * 100).try_cast("bigint")


def sum_finite_array(amounts: Column) -> Column:
    """Sum the finite amounts in an array, in double precision."""
    return aggregate(
        amounts,
        lit(0.0),
        lambda total, amount: total + coalesce(finite_or_null(amount), lit(0.0)),
    )
