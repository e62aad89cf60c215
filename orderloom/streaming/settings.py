"""Streaming job settings: query name, checkpoint location and trigger."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom import folders
from orderloom.session import with_session_conf

BatchHandler = Callable[[DataFrame, int], None]
"""A ``foreachBatch`` callback that takes a micro-batch and its batch id."""

SMALL_STATE_PARTITIONS = 8

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamSettings:
    """A query's name and checkpoint folder; restarting with the same folder resumes the query.

    With ``until_caught_up`` the query stops after processing the data available at startup. Otherwise
    it keeps running, triggering a micro-batch every ``interval`` ("30 seconds") or back to back.
    """

    name: str
    checkpoint: str
    until_caught_up: bool = False
    interval: str | None = None

    def __post_init__(self) -> None:
        if not self.name:
            raise ValueError("a streaming job needs a name")
        if not self.checkpoint:
            raise ValueError(
                "a streaming job needs a checkpoint folder, or restarts repeat rows"
            )
        if self.until_caught_up and self.interval:
            raise ValueError("a job that stops when caught up takes no interval")

    def writer(self, df: DataFrame, output_mode: str = "append") -> DataStreamWriter:
        """Return a stream writer with everything configured except the sink."""
        writer = (
            df.writeStream.queryName(self.name)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
        )
        if self.until_caught_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval) if self.interval else writer

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch, replaying interrupted ones."""
        return self.writer(df, output_mode).foreachBatch(handler).start()

    def has_progress(self, spark: SparkSession) -> bool:
        """Return whether a query has ever started a micro-batch on this checkpoint."""
        return bool(folders.names(spark, folders.join(self.checkpoint, "offsets")))

    def identity(self, spark: SparkSession) -> str:
        """Return a unique id with the same lifetime as the checkpoint and its batch ids."""
        marker_folder = folders.join(self.checkpoint, "identity")
        return folders.get_or_create_marker(spark, marker_folder, uuid.uuid4().hex)


def with_rocksdb_state_store(df: DataFrame) -> DataFrame:
    """Configure the stream to keep its state in RocksDB instead of on the executor heap.

    A state store provider already set on the session takes precedence.
    """
    configured_provider = df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    return with_session_conf(
        df, {_STATE_STORE_PROVIDER_KEY: configured_provider or _ROCKSDB_PROVIDER}
    )


def with_state_partitions(
    df: DataFrame, num_partitions: int = SMALL_STATE_PARTITIONS
) -> DataFrame:
    """Configure a streaming aggregation to use a small number of state partitions.

    This suits low-cardinality keys on any cluster: tasks shuffle only partial aggregates, and each
    partition costs a commit per micro-batch. A checkpoint keeps its original partition count.
    """
    return with_session_conf(df, {"spark.sql.shuffle.partitions": str(num_partitions)})
