"""Skew-tolerant ranking of rows within each group, in a seeded order.

Rows have a non-null ``group`` and a ``lot``, a 64-bit hash used as the sort key. The key's top bits
range-partition each group into stripes. Only the per-stripe counts of a group go to a single task,
and each stripe is ranked independently. Ranks don't depend on the number of stripes or on the
partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright


def count_stripes(df: DataFrame) -> DataFrame:
    """Count rows per ``group`` and ``stripe``. ``before`` is the stripe's offset in its group."""
    group_window = Window.partitionBy("group").orderBy("stripe")
    counts = _with_stripe(df).groupBy("group", "stripe").count()
    return counts.withColumn("before", F.sum("count").over(group_window) - col("count"))


def with_ranks(df: DataFrame, stripe_counts: DataFrame) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, plus the columns of ``stripe_counts``.

    The join and the window function share a single shuffle of ``df``.
    """
    stripe_window = Window.partitionBy("group", "stripe").orderBy("lot")
    rank = col("before") + row_number().over(stripe_window) - 1
    return (
        _with_stripe(df)
        .join(stripe_counts.hint("merge"), ["group", "stripe"])
        .withColumn("rank", rank)
    )


def _with_stripe(df: DataFrame) -> DataFrame:
    stripe_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    return df.withColumn("stripe", shiftright("lot", 64 - stripe_bits))
