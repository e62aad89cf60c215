"""Spark session creation and configuration."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session whose time zone defaults to UTC.

    Resource sizing, the catalog and the shared folder are left to the cluster configuration.
    """
    builder = SparkSession.builder.appName("orderloom").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_session_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Return the DataFrame bound to a clone of its session with the given config overrides.

    The overrides apply to anything run on the result and never affect the original session. A
    stream started from it is listed by the clone, not by the caller's ``spark.streams``.
    """
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    view_name = f"orderloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
