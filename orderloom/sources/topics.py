"""Keyed message topics backed by Kafka, or by Parquet files with the same seven-column schema."""

import json
import operator
import re
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from itertools import chain, pairwise
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    current_timestamp,
    lit,
    pmod,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from orderloom import folders
from orderloom.functions.conditions import any_of
from orderloom.operators.ordering import with_group_index
from orderloom.schemas import MESSAGE_SCHEMA, check_message_schema
from orderloom.scratch import temporary_folder
from orderloom.session import with_session_conf
from orderloom.sources.file_streams import stream_files

Offsets = Mapping[int, int]
"""Offsets by partition. Omitted partitions are read without that bound."""

DEFAULT_MAX_MESSAGES = 50
DEFAULT_PARTITIONS = 8

_CONNECTOR = "kafka"
_V1_SOURCES_KEY = "spark.sql.sources.useV1SourceList"
# Without this limit, the connector reads each partition in a single task, regardless of skew.
_MESSAGES_PER_TASK = 250_000
# The connector's sentinel values for the earliest and latest offsets.
_EARLIEST, _LATEST = -2, -1

# Stores the partition count and end offsets for each folder topic.
_PUBLISHER_METADATA_FOLDER = "_publisher"


class LostOffsetsError(RuntimeError):
    """Raised when requested offsets are no longer available in the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector: ``kafka.bootstrap.servers``, SASL and TLS
    settings, ``minPartitions`` and so on. They may contain secrets, so the repr excludes them.
    ``partitions`` is the topic's partition count, required when reading from specific offsets.
    """

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)
    fail_on_data_loss: bool = True
    max_messages_per_batch: int | None = None
    partitions: int | None = None

    def stream(self, start: Offsets | None = None) -> DataFrame:
        """Read messages as a stream. ``start`` is ignored once the query has a checkpoint."""
        options = self._read_options(start)
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return self.spark.readStream.format(_CONNECTOR).options(**options).load()

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read messages from ``start`` (inclusive) to ``end`` (exclusive) as a batch."""
        return (
            self.spark.read.format(_CONNECTOR)
            .options(**self._read_options(start, end))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish keys and values from the executors and wait for broker acknowledgement.

        Tasks publish in parallel, so per-key ordering is guaranteed only within a task.
        """
        options = {"kafka.acks": "all", **self.options, "topic": self.name}
        # The connector's V1 batch writer executes outside the DataFrame's query, so the
        # caller's observed metrics would never be reported.
        spark = messages.sparkSession
        v1_sources = [
            name
            for name in spark.conf.get(_V1_SOURCES_KEY).split(",")
            if name != _CONNECTOR
        ]
        output_df = with_session_conf(
            _as_bytes(messages), {_V1_SOURCES_KEY: ",".join(v1_sources)}
        )
        output_df.write.format(_CONNECTOR).options(**options).mode("append").save()

    def limited(self, max_messages: int = DEFAULT_MAX_MESSAGES) -> "KafkaTopic":
        """Return this topic with streams rate-limited to ``max_messages`` per micro-batch."""
        return replace(self, max_messages_per_batch=_validate_limit(max_messages))

    def check_retained(self, start: Offsets) -> None:
        """No-op: the connector raises on missing offsets at read time."""

    def _read_options(
        self, start: Offsets | None, end: Offsets | None = None
    ) -> dict[str, str]:
        options = {
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
            "subscribe": self.name,
        }
        if start:
            options["startingOffsets"] = self._all_partitions(start, _EARLIEST)
        if end:
            options["endingOffsets"] = self._all_partitions(end, _LATEST)
        return options

    def _all_partitions(self, offsets: Offsets, default: int) -> str:
        if self.partitions is None:
            raise ValueError(
                "give the topic's number of partitions to read it from given offsets"
            )
        return json.dumps(
            {self.name: {p: offsets.get(p, default) for p in range(self.partitions)}}
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for exports, archives or tests.

    If ``name`` is None, all topics in the folder are read. ``options`` are passed to Spark's file
    source, for example ``rate_limit_options``. ``spread_over`` repartitions messages across that
    many tasks, which helps only if the folder has fewer file splits than there are cores.
    ``partitions`` sets the partition count on the first publish; it cannot change afterwards.
    """

    spark: SparkSession
    name: str | None
    folder: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fail_on_data_loss: bool = True
    spread_over: int | None = None
    partitions: int = DEFAULT_PARTITIONS

    def stream(self, start: Offsets | None = None) -> DataFrame:
        """Stream messages from existing files, then from new files as they arrive."""
        self._check_files()
        options = self._read_options()
        messages = stream_files(
            self.spark, self.folder, "parquet", MESSAGE_SCHEMA, **options
        )
        return self._select(messages, start, None)

    def read(
        self, start: Offsets | None = None, end: Offsets | None = None
    ) -> DataFrame:
        """Read messages from ``start`` (inclusive) to ``end`` (exclusive) as a batch."""
        self._check_files()
        reader = self.spark.read.schema(MESSAGE_SCHEMA).options(**self._read_options())
        return self._select(reader.parquet(self.folder), start, end)

    def publish(self, messages: DataFrame) -> None:
        """Append keys and values as new messages. Only one job may publish to a folder at a time.

        Messages are hash-partitioned by key and assigned consecutive offsets in DataFrame order.
        They are not shuffled, so a hot key stays distributed across tasks.
        """
        with temporary_folder(self.spark) as scratch_folder:
            self.publish_and_locate(_as_bytes(messages), scratch_folder)

    def publish_and_locate(self, messages: DataFrame, scratch_folder: str) -> DataFrame:
        """Publish and return rows with ``partition`` and ``offset``, staged in ``scratch_folder``."""
        if self.name is None:
            raise ValueError("name the topic to publish to")
        metadata_prefix = folders.join(
            self.folder, _PUBLISHER_METADATA_FOLDER, quote(self.name, safe="")
        )
        num_partitions = folders.get_or_create_marker(
            self.spark, f"{metadata_prefix}.partitions", str(self.partitions)
        )
        key, value = (col(name).cast("binary") for name in ("key", "value"))
        partition = pmod(xxhash64(coalesce(key, value)), lit(int(num_partitions))).cast(
            "int"
        )

        partitioned_df = messages.withColumn("partition", partition)
        indexed_df = with_group_index(
            partitioned_df, "partition", "offset", scratch_folder
        )
        end_offsets = self._ends(f"{metadata_prefix}.ends")
        base_offset = (
            zeroifnull(_lookup_partition_offset(end_offsets)) if end_offsets else lit(0)
        )
        with_offsets_df = indexed_df.withColumn("offset", col("offset") + base_offset)
        end_offsets.update(dict(indexed_df.groupBy("partition").count().collect()))

        metadata_columns = [
            lit(self.name),
            "partition",
            "offset",
            current_timestamp(),
            lit(0),
        ]
        output_df = with_offsets_df.select(key, value, *metadata_columns).toDF(
            *MESSAGE_SCHEMA.names
        )
        folders.write_text(self.spark, f"{metadata_prefix}.ends", "")
        output_df.write.mode("append").parquet(self.folder)
        state = {
            "entries": folders.count_entries(self.spark, self.folder),
            "ends": [*end_offsets.items()],
        }
        folders.write_text(self.spark, f"{metadata_prefix}.ends", json.dumps(state))
        return with_offsets_df

    def limited(self, max_messages: int = DEFAULT_MAX_MESSAGES) -> "FolderTopic":
        """Return this topic with streams rate-limited to ``max_messages`` per micro-batch.

        Spark's file source reads whole files, oldest first, and tracks each one, so no messages
        are lost regardless of arrival order. The files-per-batch limit is based on the largest
        existing file, or is 1 if there are none. If a single file already exceeds ``max_messages``,
        split it with ``copy_in_order`` and limit the copy instead.
        """
        counts_df = (
            replace(self, spread_over=None)
            .read()
            .groupBy("_metadata.file_path")
            .count()
        )
        max_per_file = counts_df.agg(F.max("count")).first()[0] or max_messages
        if max_per_file > _validate_limit(max_messages):
            raise ValueError(
                f"a file of {self.folder} has {max_per_file} messages; split it first"
            )
        options = {
            key: value
            for key, value in self.options.items()
            if key != "maxBytesPerTrigger"
        }
        return replace(
            self,
            options=options | {"maxFilesPerTrigger": str(max_messages // max_per_file)},
        )

    def copy_in_order(self, folder: str, messages_per_file: int) -> "FolderTopic":
        """Copy the topic to a new folder as size-limited files that stream in offset order."""
        sort_keys = ["topic", "partition", "offset"]
        sorted_df = (
            self.read().repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )
        sorted_df.write.option(
            "maxRecordsPerFile", _validate_limit(messages_per_file)
        ).parquet(folder)
        files = sorted(folders.names(self.spark, folder), key=_parse_part_file_name)
        for mtime, name in enumerate(files, int(time.time()) - len(files)):
            folders.set_modification_time(self.spark, folders.join(folder, name), mtime)
        return replace(self, folder=folder)

    def check_retained(self, start: Offsets) -> None:
        """Raise if offsets at or after ``start`` are missing and ``fail_on_data_loss`` is set."""
        if not (self.fail_on_data_loss and start):
            return
        expected_count = F.max("offset") + 1 - _lookup_partition_offset(start)
        lost_counts_df = (
            self.read(start)
            .groupBy("partition")
            .agg((expected_count - count("*")).alias("lost"))
            .filter(col("lost") > 0)
        )
        if lost_counts := dict(sorted(lost_counts_df.collect())):
            raise LostOffsetsError(
                f"{self.name} has lost offsets (partition: how many): {lost_counts}"
            )

    def _ends(self, note: str) -> Counter[int]:
        """Return each partition's next offset, from saved state if the folder is unchanged.

        The topic is scanned only after a crash, or if another process has added or expired files.
        """
        text = folders.read_text(self.spark, note)
        state = (
            json.loads(text) if text.endswith("}") else {"entries": None, "ends": []}
        )
        saved_offsets = Counter(dict(state["ends"]))
        has_files = folders.first_entry_name(self.spark, self.folder)
        if not has_files or state["entries"] == folders.count_entries(
            self.spark, self.folder
        ):
            return saved_offsets
        scanned_offsets = (
            self.read().groupBy("partition").agg(F.max("offset") + 1).collect()
        )
        return saved_offsets | Counter(dict(scanned_offsets))

    def _check_files(self) -> None:
        if folders.first_entry_name(self.spark, self.folder):
            df = self.spark.read.options(**self.options).parquet(self.folder)
            check_message_schema(df.schema)

    def _read_options(self) -> dict[str, str]:
        return {
            "ignoreMissingFiles": str(not self.fail_on_data_loss).lower(),
            **self.options,
        }

    def _select(
        self, messages: DataFrame, start: Offsets | None, end: Offsets | None
    ) -> DataFrame:
        if self.name is not None:
            messages = messages.filter(col("topic") == self.name)
        if start:
            messages = messages.filter(_offset_bounds_predicate(start, operator.ge))
        if end:
            messages = messages.filter(_offset_bounds_predicate(end, operator.lt))
        if self.spread_over:
            messages = messages.repartition(self.spread_over, "partition", "offset")
        return messages.select(MESSAGE_SCHEMA.names)


Topic = KafkaTopic | FolderTopic


def _as_bytes(messages: DataFrame) -> DataFrame:
    return messages.select(col("key").cast("binary"), col("value").cast("binary"))


def _validate_limit(messages: int) -> int:
    if messages < 1:
        raise ValueError("a limit must be at least 1 message")
    return messages


def _parse_part_file_name(file_name: str) -> tuple[int, ...]:
    """Parse the task index and per-task file counter from a Spark part file name."""
    return tuple(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", file_name).groups()))


def _offset_bounds_predicate(
    bounds: Offsets, compare: Callable[[Column, int], Column]
) -> Column:
    """Build an offset filter from simple comparisons to allow Parquet predicate pushdown."""
    partition = col("partition")
    offset = col("offset")
    predicates = [
        (partition == p) & compare(offset, bound) for p, bound in bounds.items()
    ]
    partition_ids = sorted(bounds)
    gaps = [
        partition.between(a + 1, b - 1) for a, b in pairwise(partition_ids) if b > a + 1
    ]
    return any_of(
        [
            *predicates,
            *gaps,
            partition < partition_ids[0],
            partition > partition_ids[-1],
        ]
    )


def _lookup_partition_offset(offsets: Offsets) -> Column:
    entries = ((lit(p), lit(offset).cast("bigint")) for p, offset in offsets.items())
    return try_element_at(create_map(*chain.from_iterable(entries)), col("partition"))
