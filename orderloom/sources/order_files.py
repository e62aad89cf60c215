"""Read and write JSON Lines order files, with one order document per line.

Lines are kept as raw text, so they are published byte for byte as written. Large files are split
across tasks. A single byte order mark (BOM) at the start of a file is stripped; any other BOM is
preserved as part of its line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    struct,
    url_decode,
    when,
)

from orderloom import folders
from orderloom.operators.ordering import block_id, with_group_index
from orderloom.sources.file_streams import rate_limit_options, stream_files

_BYTE_ORDER_MARK = "\ufeff"
_PLAIN = "value string"
_IN_BLOCKS = "value string, file_name string, block bigint"


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines from a folder of plain files or of ``write_order_files`` output.

    The columns are ``file_name``, ``line`` (without its terminator) and ``split``, a sort key for
    the file's input splits.
    """
    return _to_file_lines(spark.read.schema(_detect_layout(spark, folder)).text(folder))


def stream_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_order_files``, but stream existing and new files in bounded micro-batches."""
    schema = _detect_layout(spark, folder)
    options = rate_limit_options(spark)
    return _to_file_lines(stream_files(spark, folder, "text", schema, **options))


def sort_by_file_position(lines_df: DataFrame) -> DataFrame:
    """Sort lines by file name and position. No-op without a ``line_no`` or ``split`` column."""
    if "line_no" in lines_df.columns:
        return lines_df.orderBy("file_name", "line_no")
    if "split" in lines_df.columns:
        indexed_df = lines_df.withColumn("_row", monotonically_increasing_id())
        return indexed_df.orderBy("file_name", "split", "_row").drop("split", "_row")
    return lines_df


def with_line_numbers(lines_df: DataFrame, folder: str | None = None) -> DataFrame:
    """Add a ``line_no`` column, starting at 1 in each file, to ``read_order_files`` output."""
    indexed_df = with_group_index(
        sort_by_file_position(lines_df), "file_name", "line_no", folder
    )
    return indexed_df.withColumn("line_no", col("line_no") + 1)


def write_order_files(
    lines_df: DataFrame, folder: str, *partition_columns: str
) -> None:
    """Write ``file_name``, ``line_no`` and ``line`` rows as text, partitioned by the given columns.

    Each file becomes a folder of that name with one part file per 65,536 lines, so that no task
    has to write a whole large file. ``read_order_files`` returns the same lines in the same order.
    """
    line = col("line")
    partition_by = [*partition_columns, "file_name", "block"]
    is_first_line = (
        row_number().over(Window.partitionBy(*partition_by).orderBy("line_no")) == 1
    )
    extra_bom = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    escaped_df = lines_df.withColumn("block", block_id("line_no")).withColumn(
        "line", concat_ws("", extra_bom, line)
    )
    sorted_df = escaped_df.sortWithinPartitions(*partition_by, "line_no").select(
        *partition_by, line
    )
    sorted_df.write.partitionBy(*partition_by).text(folder)


def _detect_layout(spark: SparkSession, folder: str) -> str:
    entry = folders.first_entry_name(spark, folder) or ""
    return _IN_BLOCKS if entry.startswith("file_name=") else _PLAIN


def _to_file_lines(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes the name as a URI path, where "+" is a literal plus and not a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    split_key = [col("_metadata.file_block_start")]
    if "block" in text_df.columns:
        file_name = col("file_name")
        split_key = [col("block"), *split_key]
    line = col("value").alias("line")
    return text_df.select(
        file_name.alias("file_name"), struct(*split_key).alias("split"), line
    )
