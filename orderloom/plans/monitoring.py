"""Plans that monitor message log health and payload quality."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import log_health, payloads
from orderloom.plans.workspace import Dataset, Workspace
from orderloom.streaming.hot_keys import start_hot_keys


def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load, offset range and most frequent key of each partition."""
    return log_health.partition_load(Dataset(spark, data_dir).log().read())


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that span multiple partitions and so may be consumed out of order."""
    return log_health.scattered_keys(Dataset(spark, data_dir).log().read())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log."""
    return log_health.missing_offsets(Dataset(spark, data_dir).log().read())


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages in each partition."""
    return log_health.lateness(Dataset(spark, data_dir).log().read())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's lag per partition."""
    dataset = Dataset(spark, data_dir)
    return log_health.compute_consumer_lag(
        dataset.log().read(), dataset.read("offset_commits")
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits that rewound a consumer's offset, with the number of offsets reread."""
    return log_health.find_offset_rewinds(
        Dataset(spark, data_dir).read("offset_commits")
    )


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic through a fixed-size sketch and return its hot keys."""
    workspace = Workspace(spark)
    table = workspace.table("hot_keys")
    topic = Dataset(spark, data_dir).order_topic()
    start_hot_keys(
        topic, table, workspace.stream_settings("hot_keys")
    ).awaitTermination()
    return table.read()


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message and order line counts, counting messages that yield no lines by reason."""
    return payloads.ingest_accounts(Dataset(spark, data_dir).order_topic().read())


def key_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order messages whose key does not match the payload's customer ID."""
    return payloads.miskeyed_messages(Dataset(spark, data_dir).order_topic().read())


def resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were sent more than once."""
    return payloads.repeated_orders(Dataset(spark, data_dir).order_topic().read())


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload field that producers send, including those not in the schema."""
    return payloads.field_census(Dataset(spark, data_dir).order_topic().read())


def recover_mistyped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines recovered by coercing quoted or decimal-formatted numbers."""
    return payloads.recovered_lines(Dataset(spark, data_dir).order_topic().read())
