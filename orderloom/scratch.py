"""Scratch storage for intermediate results, shared by all executors and safe from executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderloom import folders
from orderloom.session import with_session_conf

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_folder()


def fresh_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return folders.join(get_shared_folder(spark), "orderloom", uuid.uuid4().hex)


def materialize(
    rows: DataFrame,
    parent: str | None = None,
    drop_shuffle_files: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet under the shared folder (or ``parent``) and read it back.

    Besides truncating lineage, this makes the result safe to join to a skewed DataFrame. Spark now
    knows its size, so it broadcasts it only if it is small. Otherwise both sides go through a
    plain shuffle, which adaptive query execution needs in order to split a skewed partition; it
    can't split a join that is fed directly by an aggregation on the same key.

    ``drop_shuffle_files`` frees executor disk space as soon as the write completes, instead of at
    a later garbage collection. Use it for a sequence of shuffle-heavy steps.
    ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    folder = folders.join(parent, uuid.uuid4().hex) if parent else fresh_folder(spark)
    output_df = with_shuffle_cleanup(rows) if drop_shuffle_files else rows
    output_df.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return the DataFrame configured to delete its shuffle files after each action."""
    return with_session_conf(rows, _SHUFFLE_CLEANUP_CONF)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the shared folder and delete it on exit."""
    folder = fresh_folder(spark)
    try:
        yield folder
    finally:
        folders.remove(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="orderloom-")
