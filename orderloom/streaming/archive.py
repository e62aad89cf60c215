"""Archive raw messages beyond the topic's retention period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.timestamps import utc_day
from orderloom.schemas import MESSAGE_SCHEMA
from orderloom.sources.file_streams import rate_limit_options
from orderloom.sources.tables import Table
from orderloom.sources.topics import FolderTopic, Topic
from orderloom.streaming.settings import StreamSettings
from orderloom.streaming.sinks import append_stream


def start_archive(
    topic: Topic, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Stream every message, unmodified, into a table partitioned by topic and UTC day.

    Each task reads consecutive offsets spanning few days, so it writes large files without a shuffle.
    """
    messages_df = topic.stream().withColumn("day", utc_day("timestamp"))
    return append_stream(messages_df, table, settings, partition_by=["topic", "day"])


def read_archived_messages(table: Table) -> DataFrame:
    """Read the archive with the seven-column message schema that downstream jobs expect."""
    # An empty-string partition value is read back as null.
    topic = coalesce("topic", lit(""))
    return table.read().withColumn("topic", topic).select(MESSAGE_SCHEMA.names)


def get_archived_topic(table: Table, name: str) -> FolderTopic:
    """Return an archived topic that can replace the live one in batch or streaming reads."""
    return FolderTopic(
        table.spark, name, table.storage().location, rate_limit_options(table.spark)
    )
