"""Append a stream to a table with exactly-once semantics across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from orderloom import folders
from orderloom.sources.tables import FILE_FORMATS, Table, stream_log_path
from orderloom.streaming.replays import StagingArea
from orderloom.streaming.settings import BatchHandler, StreamSettings

# Marks the checkpoint whose batch ids are recorded in a table's stream log.
_LOG_OWNER_MARKER = "_owns_log"


class CheckpointMismatchError(ValueError):
    """A table's stream log was written under another checkpoint."""


def append_stream(
    df: DataFrame,
    table: Table,
    settings: StreamSettings,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start appending a stream to a table, creating the table if it is missing.

    Spark's built-in table sink is used where safe. For file formats it has two pitfalls. It hides
    rows that it didn't write, so a table with such rows uses a ``batch_appender`` instead. It also
    silently skips batch ids that it has already committed, so a second checkpoint is rejected.
    """
    table.ensure(df.schema, partition_by)
    df = table.conform(df)
    storage = table.storage()
    if storage.format in FILE_FORMATS and not _claim_stream_log(
        table, storage.location, settings
    ):
        append_batch = batch_appender(table, df.schema, settings)
        return table.used_by(settings.for_each_batch(df, append_batch))
    writer = (
        settings.writer(df)
        .format(storage.format)
        .partitionBy(*storage.partition_columns)
    )
    return table.used_by(writer.toTable(table.name))


def batch_appender(
    table: Table, schema: StructType, settings: StreamSettings
) -> BatchHandler:
    """Return an idempotent handler that appends each micro-batch to a table exactly once.

    Use it for queries that write to several tables, or to a table that already has rows.
    """
    table.ensure(schema)
    storage = table.storage()
    if storage.format == "delta":
        return _delta_appender(table, settings)
    if storage.format not in FILE_FORMATS or storage.partition_columns:
        raise ValueError(
            f"{table.name} is neither Delta nor an unpartitioned table of plain files"
        )
    if table.has_stream_log():
        raise CheckpointMismatchError(
            f"{table.name} belongs to another stream; compact it first"
        )
    return _file_appender(table, settings)


def _delta_appender(table: Table, settings: StreamSettings) -> BatchHandler:
    """Return a handler that relies on Delta to skip a repeated ``txnAppId`` and ``txnVersion``."""
    app_id = settings.identity(table.spark)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        writer = table.conform(batch).write.format("delta").mode("append")
        writer.options(txnAppId=app_id, txnVersion=batch_id).saveAsTable(table.name)

    return append_batch


def _file_appender(table: Table, settings: StreamSettings) -> BatchHandler:
    spark = table.spark
    staging_folder = _staging_folder(table, settings)
    staging_area = StagingArea(spark, staging_folder)
    table.adopt_late_files()
    # Spark's built-in sink may have committed the first batches before the table was rewritten.
    last_logged_batch_id = -1
    if folders.exists(spark, folders.join(staging_folder, _LOG_OWNER_MARKER)):
        log_entries = folders.names(spark, stream_log_path(table.home()))
        last_logged_batch_id = max(
            (int(name.removesuffix(".compact")) for name in log_entries), default=-1
        )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > last_logged_batch_id:
            storage = table.storage()
            writer = table.conform(batch).write.format(storage.format)
            staging_area.deliver(batch_id, writer.save, storage.location)

    return append_batch


def _staging_folder(table: Table, settings: StreamSettings) -> str:
    return folders.join(table.home(), "_incoming", settings.identity(table.spark))


def _claim_stream_log(table: Table, location: str, settings: StreamSettings) -> bool:
    """Return whether this checkpoint owns the table's stream log, claiming it if both are unused."""
    spark = table.spark
    owner_marker = folders.join(_staging_folder(table, settings), _LOG_OWNER_MARKER)
    is_resuming = settings.has_progress(spark)
    if folders.exists(spark, stream_log_path(location)):
        reuses_batch_ids = not is_resuming and folders.first_entry_name(
            spark, stream_log_path(location)
        )
        if reuses_batch_ids or not folders.exists(spark, owner_marker):
            raise CheckpointMismatchError(
                f"{table.name} was written under another checkpoint and would skip input; "
                "resume that checkpoint, use a new table, or compact this one first"
            )
        return True
    if is_resuming or folders.first_entry_name(spark, location):
        return False
    folders.create(spark, owner_marker)
    return True
