"""Partitions of file-based tables, as tuples of string values. An unpartitioned table has one."""

from collections.abc import Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, nullif

from orderloom import folders

Partition = tuple[str, ...]

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def from_rows(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Return the distinct table partitions that a DataFrame's rows belong to."""
    return {tuple(row[0]) for row in df.select(_values(columns)).distinct().collect()}


def from_folder(folder: str, columns: Sequence[str]) -> Partition:
    """Parse the partition values from a folder path."""
    segments = folder.rsplit("/", len(columns))[1:]
    return tuple(unquote(segment.partition("=")[2]) for segment in segments)


def build_predicate(
    partitions: Collection[Partition], columns: Sequence[str]
) -> Column:
    """Build a filter for the given partitions, so Spark skips listing and reading all others."""
    return _values(columns).isin(
        [lit(list(partition)).cast("array<string>") for partition in partitions]
    )


def discover(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> dict[Partition, str]:
    """Map each partition under a folder to its path."""
    paths = [folder]
    for _ in columns:
        paths = [
            folders.join(parent, name)
            for parent in paths
            for name in folders.names(spark, parent)
        ]
    return {from_folder(path, columns): path for path in paths}


def discover_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer the partition columns from a folder's layout."""
    name = folders.first_entry_name(spark, folder) or ""
    column, separator, _ = name.partition("=")
    return (
        [unquote(column), *discover_columns(spark, folders.join(folder, name))]
        if separator
        else []
    )


def build_path(parent: str, partition: Partition, columns: Sequence[str]) -> str:
    """Build the Hive-style path of a partition under ``parent``."""
    segments = (
        f"{name}={quote(value, safe='')}" for name, value in zip(columns, partition)
    )
    return folders.join(parent, *segments)


def to_sql_spec(partition: Partition, columns: Sequence[str]) -> str:
    """Format a partition as a SQL ``PARTITION (...)`` clause."""
    values = (
        "NULL" if value == _NULL_PARTITION_VALUE else sql_literal(value)
        for value in partition
    )
    return f"PARTITION ({', '.join(map('{} = {}'.format, map(sql_name, columns), values))})"


def sql_name(name: str) -> str:
    """Quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """Quote a string as a SQL literal, for clauses that don't support parameter markers."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _values(columns: Sequence[str]) -> Column:
    values = (nullif(col(name).cast("string"), lit("")) for name in columns)
    return array(
        *(coalesce(value, lit(_NULL_PARTITION_VALUE)) for value in values)
    ).cast("array<string>")
