"""Spark's streaming file source, configured to include old files and limit micro-batch size."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import folders

# By default, Spark ignores files last modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: str
) -> DataFrame:
    """Stream a single file, or a folder's existing files and any that are moved in later."""
    if folders.is_file(spark, path):
        # The file source accepts a single file only as a glob pattern.
        parent, name = posixpath.split(path)
        path = folders.join(parent, "{" + name + "}")
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).options(**options)
    return reader.format(file_format).schema(schema).load(path)


def rate_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return ``stream_files`` options that limit each micro-batch to about 1 GiB per core.

    A large backlog is then checkpointed incrementally, and a failure replays only the last batch.
    """
    return {"maxBytesPerTrigger": str(spark.sparkContext.defaultParallelism << 30)}
