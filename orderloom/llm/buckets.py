"""Helpers for splitting arbitrarily large candidate buckets into shards of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from orderloom.scratch import materialize


def in_shared_buckets(
    entries: DataFrame,
    keys: Sequence[str],
    shard_size: int,
    folder: str,
    occurrences: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Drop entries in singleton buckets and add each bucket's required shard count as ``shards``.

    ``occurrences`` and ``size`` both default to 1 per entry. Bucket counts are partially aggregated
    before the shuffle, and adaptive query execution splits skewed join partitions for hot buckets.
    ``entries`` is read twice.
    """

    def sum_or_count(weight: Column | None) -> Column:
        return count("*") if weight is None else F.sum(weight)

    shared_buckets = (
        entries.groupBy(*keys)
        .agg(
            sum_or_count(occurrences).alias("occurrences"),
            sum_or_count(size).alias("size"),
        )
        .filter(col("occurrences") > 1)
        .select(*keys, ceil(col("size") / shard_size).cast("int").alias("shards"))
    )
    return entries.join(
        materialize(shared_buckets, folder, drop_shuffle_files=True), list(keys)
    )


def assign_shard(*id_columns: Column | str) -> Column:
    """Hash an entry to one of its bucket's ``shards``, deterministically across task retries."""
    return pmod(xxhash64(*id_columns), "shards").cast("int").alias("shard")
