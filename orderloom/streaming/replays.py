"""Idempotent file writes that are safe when Spark replays an interrupted micro-batch."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from orderloom import folders

WriteFunction = Callable[[str], None]
"""A callable that writes files to the given new folder, e.g. ``df.write.parquet``."""

_COMPLETION_MARKER = "_complete"


def write_once(spark: SparkSession, folder: str, write: WriteFunction) -> str:
    """Write to a new subfolder unless an earlier attempt completed; return the completed path."""
    attempt_path = find_completed_attempt(spark, folder)
    if attempt_path is None:
        attempt_path = folders.join(folder, uuid.uuid4().hex)
        write(attempt_path)
        folders.create(spark, folders.join(attempt_path, _COMPLETION_MARKER))
    return attempt_path


def find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the subfolder of a completed ``write_once`` attempt, or ``None``."""
    attempts = (folders.join(folder, name) for name in folders.names(spark, folder))
    return next(
        (
            path
            for path in attempts
            if folders.exists(spark, folders.join(path, _COMPLETION_MARKER))
        ),
        None,
    )


class StagingArea:
    """A hidden staging folder for one query's micro-batches.

    Each batch is fully written here before its files are moved to the destination. A replay finds
    the batch's folder and moves only the remaining files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._own_batch: str | None = None

    def deliver(self, batch_id: int, write: WriteFunction, destination: str) -> None:
        """Stage the batch's files and move them to the destination, unless already moved."""
        batch_folder = folders.join(self._folder, batch_id)
        is_replay = folders.exists(self._spark, batch_folder)
        folders.move_files(
            self._spark, write_once(self._spark, batch_folder, write), destination
        )
        # Spark has checkpointed the previous batch, so its emptied staging folder can be removed.
        if self._own_batch not in (None, batch_folder):
            folders.remove(self._spark, self._own_batch)
        self._own_batch = None if is_replay else batch_folder
