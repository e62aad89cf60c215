"""Result tables that micro-batches upsert by key, with last-write-wins semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from orderloom import folders
from orderloom.functions.timestamps import utc_day
from orderloom.sources.keyed_tables import DAY_COLUMN, ROWS, VERSION, KeyedTable
from orderloom.sources.tables import Table
from orderloom.streaming.settings import BatchHandler, StreamSettings


class ResultTable:
    """A keyed table with the given schema, optionally partitioned by the UTC day of ``day_of``."""

    def __init__(
        self,
        table: Table,
        settings: StreamSettings,
        schema: StructType,
        key: Sequence[str],
        day_of: str | None = None,
    ):
        self._settings, self._key = settings, list(key)
        self._values = struct(*(name for name in schema.names if name not in key))
        self._day = [utc_day(day_of).alias(DAY_COLUMN)] if day_of else []
        empty_df = table.spark.createDataFrame([], schema).withColumn(
            ROWS, array(self._values)
        )
        self._table = KeyedTable.ensure(table, self._changes(empty_df, 0).schema)
        self._first_version = self._version_of_first_batch()

    def start(
        self, rows: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query in the given output mode, using ``handler`` to write each batch's results."""
        return self._table.changes.used_by(
            self._settings.for_each_batch(rows, handler, output_mode)
        )

    def store(
        self, rows: DataFrame, batch_id: int, outdated_keys: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in ``rows``, and delete any other ``outdated_keys``."""
        entries = rows.select(*self._key, self._values.alias("values"))
        if outdated_keys is not None:
            entries = entries.unionByName(
                outdated_keys.select(self._key), allowMissingColumns=True
            )
        rows_by_key = entries.groupBy(self._key).agg(collect_list("values").alias(ROWS))
        self._table.apply(self._changes(rows_by_key, self._first_version + batch_id))

    def rows(self, condition: Column) -> DataFrame:
        """Return the current rows that match a condition on the key columns and ``DAY_COLUMN``."""
        return self._table.latest(condition).select(*self._key, inline(ROWS))

    def keys(self, condition: Column, batch_id: int) -> DataFrame:
        """Return the matching live keys, plus those deleted by an interrupted run of this batch."""
        is_live_or_in_batch = (size(ROWS) > 0) | (
            col(VERSION) == self._first_version + batch_id
        )
        return (
            self._table.latest(condition).filter(is_live_or_in_batch).select(self._key)
        )

    def _changes(self, rows_by_key: DataFrame, version: int) -> DataFrame:
        version_column = lit(version).cast("long").alias(VERSION)
        return rows_by_key.select(*self._key, version_column, ROWS, *self._day)

    def _version_of_first_batch(self) -> int:
        """A new checkpoint counts its batches from 0 again, but must outrank what is stored."""
        changes = self._table.changes
        marker_folder = folders.join(self._settings.checkpoint, "first_version")
        if saved_version := folders.first_entry_name(changes.spark, marker_folder):
            return int(saved_version)
        first_version = changes.read().agg(zeroifnull(F.max(VERSION) + 1)).first()[0]
        return int(
            folders.get_or_create_marker(
                changes.spark, marker_folder, str(first_version)
            )
        )
