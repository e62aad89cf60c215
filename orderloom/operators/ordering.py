"""Order-dependent operators that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from orderloom.scratch import materialize

CHUNK_COLUMN = "_chunk"

_BLOCK_BITS = 16


def block_id(order_col: str) -> Column:
    """Return the id of the block of 65,536 consecutive values that contains ``order_col``.

    Block size is bounded when the values are unique within a group, as offsets are.
    """
    return shiftright(order_col, _BLOCK_BITS)


def with_previous_value(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the preceding row's ``value_col`` as ``previous``, dropping each group's first row.

    ``order_col`` must be unique within a group and ``value_col`` must be non-null. The lag is
    computed within each block, then across block boundaries.
    """
    blocked_df = df.withColumn("_block", block_id(order_col))
    within_block = Window.partitionBy(*group_cols, "_block").orderBy(order_col)
    across_blocks = Window.partitionBy(*group_cols).orderBy("_block")
    inner_rows = blocked_df.select(
        *df.columns, lag(value_col).over(within_block).alias("previous")
    )
    first_row_aggs = [
        min_by(name, order_col).alias(name)
        for name in df.columns
        if name not in group_cols
    ]
    boundary_rows = (
        blocked_df.groupBy(*group_cols, "_block")
        .agg(*first_row_aggs, max_by(value_col, order_col).alias("_last"))
        .select(*df.columns, lag("_last").over(across_blocks).alias("previous"))
    )
    return inner_rows.unionByName(boundary_rows).dropna(subset="previous")


def with_chunk_id(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition into chunks of roughly equal size and add their id as ``CHUNK_COLUMN``.

    There are at most as many chunks as shuffle partitions, and a hot key can span several.
    Spark resamples range boundaries for each query, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        CHUNK_COLUMN, spark_partition_id()
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_cols: Sequence[Column | str],
    scratch_dir: str | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount``. ``order_cols`` must order the rows without ties.

    Each chunk is summed independently; only the per-chunk totals are exchanged.
    """
    chunked_df = materialize(with_chunk_id(df, order_cols), scratch_dir)
    preceding_chunks = Window.orderBy(CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(CHUNK_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        chunked_df.groupBy(CHUNK_COLUMN)
        .agg(F.sum(amount).alias("_total"))
        .select(CHUNK_COLUMN, F.sum("_total").over(preceding_chunks).alias("_carried"))
    )
    prefix_sum = zeroifnull("_carried") + zeroifnull(F.sum(amount).over(preceding_rows))
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    return (
        chunked_df.join(broadcast(chunk_offsets), CHUNK_COLUMN)
        .withColumn(output_col, prefix_sum)
        .drop(CHUNK_COLUMN, "_carried")
    )


def with_group_index(
    df: DataFrame, group_col: str, output_col: str, scratch_dir: str | None = None
) -> DataFrame:
    """Add a zero-based row index per group, in input order. ``group_col`` must be non-null.

    Numbering does not shuffle the rows, so a hot key stays distributed across tasks. Each task
    numbers its own rows, and only one count per task and group is exchanged.
    """
    sorted_df = df.withColumn("_row", monotonically_increasing_id())
    sorted_df = sorted_df.sortWithinPartitions(group_col, "_row")
    id_cols = {
        "_row": monotonically_increasing_id(),
        CHUNK_COLUMN: spark_partition_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(id_cols), scratch_dir)
    running_count = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy(CHUNK_COLUMN)
    )
    chunk_offsets = (
        numbered_df.groupBy(group_col, CHUNK_COLUMN)
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last"))
        .select(
            group_col, CHUNK_COLUMN, (running_count - 1 - col("_last")).alias("_shift")
        )
    )
    joined_df = numbered_df.join(
        materialize(chunk_offsets, scratch_dir), [group_col, CHUNK_COLUMN]
    )
    return joined_df.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def with_lag(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``: the preceding row's ``value_col`` in the group, or null for the first row.

    Rows that tie on ``order_cols`` within a group must be duplicates. A hot key spans several
    chunks, so each chunk's last row is replicated to the next. Range boundaries are sampled from
    the data, so there is never an empty chunk between two others.
    """
    sort_keys = [group_col, *order_cols]
    descending_df = materialize(
        with_chunk_id(df, sort_keys).sortWithinPartitions(*map(desc, sort_keys))
    )
    # A chunk that spans several files also replicates some earlier rows; the result is unaffected.
    chunk_id = col(CHUNK_COLUMN)
    is_first_in_file = col("_metadata.row_index") == 0
    target_chunks = when(is_first_in_file, array(chunk_id, chunk_id + 1)).otherwise(
        array(chunk_id)
    )
    within_chunk = Window.partitionBy(group_col, "_reader").orderBy(*order_cols)
    return (
        descending_df.withColumn("_reader", explode(target_chunks))
        .withColumn("previous", lag(value_col).over(within_chunk))
        .filter(col("_reader") == chunk_id)
        .select(*df.columns, "previous")
    )
