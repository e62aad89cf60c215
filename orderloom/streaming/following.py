"""Read a table as a stream, detecting rewrites across restarts."""

from pyspark.sql import DataFrame

from orderloom import folders
from orderloom.sources import versions
from orderloom.sources.tables import Table
from orderloom.streaming.settings import StreamSettings


class SourceRewrittenError(RuntimeError):
    """A streaming source table was rewritten, so its new files contain already processed rows."""


def stream_table(table: Table, settings: StreamSettings) -> DataFrame:
    """Read the table as a stream; raise if it was rewritten since the checkpoint was created."""
    spark = table.spark
    marker_folder = folders.join(settings.checkpoint, "source_rewrites")
    rewrite_count = str(len(versions.list_committed(spark, table.home())))
    if (
        folders.get_or_create_marker(spark, marker_folder, rewrite_count)
        != rewrite_count
    ):
        raise SourceRewrittenError(
            f"{table.name} was compacted or changed after {settings.name} began to follow it; "
            "rebuild the result with a new checkpoint"
        )
    return table.stream()
