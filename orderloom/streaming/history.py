"""Per-message state for jobs that must handle arbitrarily late data.

Spark's stream-stream outer joins and append-mode session windows need a watermark, which drops late
rows. These jobs instead store a few narrow facts per message alongside their checkpoint, and
recompute only the results that a micro-batch can affect.
"""

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from orderloom import folders
from orderloom.functions.conditions import any_of
from orderloom.streaming.replays import StagingArea
from orderloom.streaming.settings import StreamSettings


class HistoryStore:
    """An append-only store of facts, range-partitioned by tick.

    A tick is the integer in ``tick_column``, such as the number of 15-minute periods since the
    epoch. Each partition folder holds ``ticks_per_folder`` ticks, e.g. one day. Reads never list
    or open partitions that contain none of the requested ticks.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        schema: StructType,
        tick_column: str,
        ticks_per_folder: int,
    ):
        self._spark = spark
        self._schema = schema
        self._clock = col(tick_column)
        self._ticks_per_folder = ticks_per_folder
        self._folder = folders.join(settings.checkpoint, f"history_by_{tick_column}")
        self._inbox = StagingArea(spark, folders.join(self._folder, "_incoming"))

    def add(self, facts: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's facts idempotently, so a replay adds no duplicates."""
        facts_with_span = facts.withColumn(
            "span", floor(self._clock / self._ticks_per_folder)
        )
        writer = facts_with_span.sortWithinPartitions(
            "span", self._clock
        ).write.partitionBy("span")
        self._inbox.deliver(batch_id, writer.parquet, self._folder)

    def read(self, ticks: Collection[int]) -> DataFrame:
        """Read the facts for the given ticks."""
        spans = {tick // self._ticks_per_folder for tick in ticks}
        paths = (folders.join(self._folder, f"span={span}") for span in spans)
        existing_paths = [path for path in paths if folders.exists(self._spark, path)]
        tick_filter = any_of(
            [
                self._clock.between(first, last)
                for first, last in to_consecutive_ranges(ticks)
            ]
        )
        return (
            self._spark.read.schema(self._schema)
            .parquet(*existing_paths)
            .filter(tick_filter)
        )


def collect_ticks(df: DataFrame, tick_column: Column | str) -> set[int]:
    """Collect the distinct ticks. The tick range, not the row count, bounds the result size."""
    return {tick for (tick,) in df.select(tick_column).distinct().collect()}


def to_consecutive_ranges(ticks: Collection[int]) -> list[tuple[int, int]]:
    """Group consecutive ticks into inclusive ``(first, last)`` ranges."""
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(ticks)), lambda pair: pair[1] - pair[0])
    )
    return [(run[0][1], run[-1][1]) for run in runs]
