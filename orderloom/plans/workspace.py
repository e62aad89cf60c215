"""Input datasets and output workspaces for plans."""

import posixpath
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from orderloom import folders
from orderloom.schemas import as_struct
from orderloom.scratch import fresh_folder
from orderloom.sources.file_streams import rate_limit_options, stream_files
from orderloom.sources.order_files import write_order_files
from orderloom.sources.tables import Table
from orderloom.sources.topics import FolderTopic
from orderloom.streaming.settings import StreamSettings

ORDER_TOPIC = "shop_orders"


class Dataset:
    """A read-only folder of Parquet exports, each a file or a folder called ``<table>.parquet``.

    * ``order_messages``: the message log for all topics.
    * ``order_file_lines``: the lines of the order files, with each file's delivery batch.
    * ``delivery_reports``: the publisher's result for each attempt to send a line.
    * ``offset_commits``: the offsets committed by consumers of the log.
    * ``stored_order_lines``: the flattened table written by previous ingestion runs.
    * ``sample_first_load``, ``sample_next_load``: two batches for one plain table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        """Return the path of an export."""
        return folders.join(self._folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read an export as a batch DataFrame."""
        return self._spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read an export as a file stream."""
        schema = self.read(name).schema
        options = rate_limit_options(self._spark)
        return stream_files(self._spark, self.path(name), "parquet", schema, **options)

    def stored_lines(self) -> DataFrame:
        """Read the flattened order-line table."""
        return self.read("stored_order_lines")

    def restore_order_files(self, folder: str, *partition_columns: str) -> None:
        """Write the exported lines back as text files, partitioned by the given columns."""
        write_order_files(self.read("order_file_lines"), folder, *partition_columns)

    def log(self) -> FolderTopic:
        """Return the message log for all topics."""
        options = rate_limit_options(self._spark)
        return FolderTopic(self._spark, None, self.path("order_messages"), options)

    def order_topic(self) -> FolderTopic:
        """Return the order topic."""
        return replace(self.log(), name=ORDER_TOPIC)


class Workspace:
    """A new subfolder of the cluster's shared folder for one run's tables and checkpoints."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = fresh_folder(spark)

    def folder(self, name: str) -> str:
        """Return a path inside the workspace."""
        return folders.join(self._folder, name)

    def unique(self, name: str) -> str:
        """Return a table, view or query name that is unique to this run."""
        return f"{name}_{posixpath.basename(self._folder)}"

    def schema(self, name: str) -> str:
        """Create a schema located in the workspace and return its name."""
        args = {
            "name": self.unique(name),
            "at": folders.qualify_path(self._spark, self.folder(name)),
        }
        self._spark.sql("CREATE SCHEMA IDENTIFIER(:name) LOCATION :at", args)
        return args["name"]

    def table(self, name: str) -> Table:
        """Return a handle to a workspace table without creating it."""
        return Table(self._spark, self.unique(name), self.folder(name))

    def table_over(self, name: str, path: str) -> Table:
        """Register a table over existing files. Rewrites leave them intact; don't append to it."""
        table = self.table(name)
        table.attach(path, self._spark.read.parquet(path).schema)
        return table

    def empty_topic(self) -> FolderTopic:
        """Create an empty order topic."""
        topic = FolderTopic(self._spark, ORDER_TOPIC, self.folder("topic"))
        folders.create(self._spark, topic.folder)
        return topic

    def stream_settings(
        self, name: str, until_caught_up: bool = True
    ) -> StreamSettings:
        """Return settings for a streaming query with its own checkpoint location."""
        return StreamSettings(
            self.unique(name), self.folder(f"{name}_checkpoint"), until_caught_up
        )


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small report DataFrame from literals, so reading it needs no Python worker."""
    row_type = as_struct(schema)
    literals = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*literals)))
