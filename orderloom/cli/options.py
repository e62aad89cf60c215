"""Shared CLI options and helpers that build objects from the parsed arguments."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.sources.file_streams import rate_limit_options
from orderloom.sources.keyed_tables import KeyedTable, is_keyed
from orderloom.sources.tables import Table
from orderloom.sources.topics import FolderTopic, KafkaTopic, Topic
from orderloom.streaming.settings import StreamSettings

AddCommand = Callable[..., ArgumentParser]


def add_topic_options(parser: ArgumentParser, prefix: str = "") -> None:
    """Add the options read by ``build_topic``. Use ``prefix`` to distinguish a second topic."""
    parser.add_argument(f"--{prefix}topic", required=True)
    add_backend_option = parser.add_mutually_exclusive_group(required=True).add_argument
    add_backend_option(
        f"--{prefix}kafka",
        type=Path,
        metavar="FILE",
        help="JSON file of Kafka connector options; a file keeps secrets off the command line",
    )
    add_backend_option(
        f"--{prefix}messages",
        metavar="FOLDER",
        help="Parquet folder that holds the topic",
    )
    parser.add_argument(
        f"--{prefix}partitions",
        type=int,
        help="of a new folder topic; Kafka needs it to read from offsets",
    )
    parser.add_argument(
        f"--{prefix}tolerate-data-loss",
        action="store_true",
        help="skip offsets that the log lost",
    )


def build_topic(spark: SparkSession, args: Namespace, prefix: str = "") -> Topic:
    """Build a folder or Kafka topic from the parsed arguments."""
    name, kafka_config_path, folder, partitions, tolerate_data_loss = (
        getattr(args, f"{prefix}{option}".replace("-", "_"))
        for option in ("topic", "kafka", "messages", "partitions", "tolerate-data-loss")
    )
    if folder:
        topic = FolderTopic(
            spark, name, folder, rate_limit_options(spark), not tolerate_data_loss
        )
        return replace(topic, partitions=partitions or topic.partitions)
    kafka_options = json.loads(kafka_config_path.read_text())
    return KafkaTopic(
        spark, name, kafka_options, not tolerate_data_loss, partitions=partitions
    )


def add_table_options(parser: ArgumentParser) -> None:
    """Add the options read by ``table_of``."""
    parser.add_argument(
        "--table", required=True, help="name, optionally with catalog and schema"
    )
    parser.add_argument(
        "--location", metavar="FOLDER", help="default: managed by the catalog"
    )
    parser.add_argument(
        "--format", default="parquet", help="of a new table (default: parquet)"
    )


def table_of(spark: SparkSession, args: Namespace, suffix: str = "") -> Table:
    """Build a table from the parsed arguments, appending ``suffix`` to its name and location."""
    folder = args.location and args.location.rstrip("/") + suffix
    return Table(spark, args.table + suffix, folder, args.format)


def existing_table(spark: SparkSession, args: Namespace) -> Table:
    """Like ``table_of``, but re-register the table if its catalog entry was lost between runs."""
    table = table_of(spark, args)
    if is_keyed(table):
        KeyedTable.reopen(table)
    elif table.folder and not table.exists():
        table.attach(table.folder)
    return table


def add_stream_options(parser: ArgumentParser) -> None:
    """Add the options read by ``build_stream_settings``."""
    parser.add_argument("--checkpoint", required=True, metavar="FOLDER")
    parser.add_argument(
        "--name", default=parser.prog, help="the query's name in Spark's metrics"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--until-caught-up", action="store_true", help="default: keep running"
    )
    trigger_group.add_argument(
        "--interval", help='time between micro-batches, such as "30 seconds"'
    )


def build_stream_settings(args: Namespace) -> StreamSettings:
    """Build the stream settings from the parsed arguments."""
    return StreamSettings(
        args.name, args.checkpoint, args.until_caught_up, args.interval
    )


def offsets(text: str) -> dict[int, int]:
    """Parse a JSON mapping of partition to offset, such as ``{"0": 120, "3": 7}``."""
    return {
        int(partition): int(offset) for partition, offset in json.loads(text).items()
    }
