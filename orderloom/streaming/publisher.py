"""A streaming publisher that sends order files to a topic as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.publishing import publish_lines
from orderloom.sources.order_files import stream_order_files
from orderloom.sources.topics import Topic
from orderloom.streaming.settings import StreamSettings


def start_publisher(
    folder: str, topic: Topic, settings: StreamSettings, strict: bool = False
) -> StreamingQuery:
    """Publish the files in a folder as they appear; the checkpoint tracks processed files.

    Delivery is at least once: files that were in flight when the job failed are sent again.
    """

    def publish_batch(lines: DataFrame, _batch_id: int) -> None:
        publish_lines(lines, topic, strict)

    return settings.for_each_batch(
        stream_order_files(topic.spark, folder), publish_batch
    )
