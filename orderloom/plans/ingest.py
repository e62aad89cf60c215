"""Plans that ingest the order topic into tables."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from orderloom.operators import loading, orders
from orderloom.plans.workspace import ORDER_TOPIC, Dataset, Workspace
from orderloom.schemas import LINE_COLUMNS
from orderloom.sources.topics import DEFAULT_MAX_MESSAGES, FolderTopic
from orderloom.streaming import archive, ingest, views
from orderloom.streaming.sinks import append_stream

# Long enough that a query runs its first micro-batch and then stays idle.
_SINGLE_BATCH_TRIGGER_INTERVAL = "36500 days"


def ingest_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic into a new table and return it, one row per line item."""
    workspace = Workspace(spark)
    table = workspace.table("order_lines")
    topic = Dataset(spark, data_dir).order_topic()
    ingest.start_ingest(
        topic, table, workspace.stream_settings("ingest")
    ).awaitTermination()
    return table.read()


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion partway, restart it twice from the checkpoint, and return the table.

    The result matches that of an uninterrupted run.
    """
    workspace = Workspace(spark)
    table = workspace.table("order_lines")
    settings = workspace.stream_settings("ingest")
    topic = Dataset(spark, data_dir).order_topic()
    limited_topic = _copy_topic_for_rate_limit(
        topic, workspace, max(1, topic.read().count() * 2 // 3)
    )

    single_batch_settings = replace(
        settings, until_caught_up=False, interval=_SINGLE_BATCH_TRIGGER_INTERVAL
    )
    first_run = ingest.start_ingest(limited_topic, table, single_batch_settings)
    try:
        while (
            not first_run.lastProgress
            and "next trigger" not in first_run.status["message"]
        ):
            first_run.awaitTermination(0.02)
    finally:
        first_run.stop()
    for _ in range(2):
        ingest.start_ingest(limited_topic, table, settings).awaitTermination()
    return table.read()


def ingest_rate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with a per-micro-batch rate limit and return the batch log.

    The limit is a tenth of the topic or ``DEFAULT_MAX_MESSAGES``, whichever is larger.
    """
    workspace = Workspace(spark)
    table = workspace.table("order_lines")
    batch_log = workspace.table("batch_ledger")
    topic = Dataset(spark, data_dir).order_topic()
    limit = max(DEFAULT_MAX_MESSAGES, math.ceil(topic.read().count() / 10))
    limited_topic = _copy_topic_for_rate_limit(topic, workspace, limit)
    settings = workspace.stream_settings("ingest")
    ingest.start_logged_ingest(
        limited_topic, table, batch_log, settings
    ).awaitTermination()
    return batch_log.read()


def ingest_from_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the ``order_ingest`` consumer's committed offsets, skipping missing offsets."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.table("order_lines")
    ingest.start_ingest_from_commits(
        replace(dataset.order_topic(), fail_on_data_loss=False),
        table,
        workspace.stream_settings("takeover"),
        dataset.read("offset_commits"),
        consumer="order_ingest",
    ).awaitTermination()
    return table.read()


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order topic and return the quarantined messages with their rejection reasons."""
    workspace = Workspace(spark)
    quarantine = workspace.table("quarantine")
    ingest.start_quarantined_ingest(
        Dataset(spark, data_dir).order_topic(),
        workspace.table("order_lines"),
        quarantine,
        workspace.stream_settings("ingest"),
    ).awaitTermination()
    value_bytes = octet_length("value").cast("bigint").alias("value_bytes")
    return quarantine.read().select(
        "partition", "offset", "timestamp", "reason", value_bytes
    )


def ingest_added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``channel`` and ``coupon_code`` to the stored table's schema and ingest the topic."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.table("order_lines")
    settings = workspace.stream_settings("ingest")
    table.create(dataset.stored_lines())
    added_fields = "channel string, coupon_code string"
    ingest.start_widened_ingest(
        dataset.order_topic(), table, settings, added_fields
    ).awaitTermination()
    return table.read()


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order topic, deduplicating messages with identical payloads."""
    workspace = Workspace(spark)
    table = workspace.table("order_lines")
    settings = workspace.stream_settings("ingest")
    topic = Dataset(spark, data_dir).order_topic()
    ingest.start_deduplicated_ingest(topic, table, settings).awaitTermination()
    return table.read()


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages from all topics and return the archive decoded as text."""
    workspace = Workspace(spark)
    table = workspace.table("archive")
    log = Dataset(spark, data_dir).log()
    archive.start_archive(
        log, table, workspace.stream_settings("archive")
    ).awaitTermination()
    return orders.decode_messages(archive.read_archived_messages(table))


def ingest_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log, rebuild the order-line table from the archive alone, and return it.

    This is how a lost table is restored after the topic's messages have expired.
    """
    workspace = Workspace(spark)
    archive_table = workspace.table("archive")
    table = workspace.table("order_lines")
    log = Dataset(spark, data_dir).log()
    archive.start_archive(
        log, archive_table, workspace.stream_settings("archive")
    ).awaitTermination()
    topic = archive.get_archived_topic(archive_table, ORDER_TOPIC)
    ingest.start_ingest(
        topic, table, workspace.stream_settings("ingest")
    ).awaitTermination()
    return table.read()


def query_order_stream_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its message key, using SQL views over the order stream."""
    workspace = Workspace(spark)
    table = workspace.table("items")
    orders_view = workspace.unique("orders")
    items_view = workspace.unique("live")
    views.create_orders_view(
        Dataset(spark, data_dir).order_topic().stream(), orders_view
    )
    items = views.create_derived_view(
        spark, items_view, views.EXPLODE_ITEMS_SQL, orders_view
    )
    append_stream(items, table, workspace.stream_settings("items")).awaitTermination()
    return table.read()


def backfill_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's retained order lines to the stored table in one batch and return it."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table("order_lines")
    table.create(dataset.stored_lines())
    loading.backfill(dataset.order_topic(), table)
    return table.read()


def merge_new_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the topic's order lines that are missing from the stored table."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table("order_lines")
    table.create(dataset.stored_lines())
    return loading.insert_new_lines(dataset.order_topic().read(), table)


def load_daily_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into a day-partitioned table, reload the latest day, and return the table."""
    table = Workspace(spark).table("daily_order_lines")
    messages = Dataset(spark, data_dir).order_topic().read()
    loading.load_days(messages, table)
    if latest_day := table.read().agg(F.max("order_day")).first()[0]:
        loading.load_days(messages, table, latest_day)
    return table.read().select(
        "order_day", "partition", "offset", "position", *LINE_COLUMNS
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from all topics with keys and values decoded as text."""
    return orders.decode_messages(Dataset(spark, data_dir).log().read())


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order message into a typed, nested row; malformed payloads yield null fields."""
    parsed = orders.parse_messages(Dataset(spark, data_dir).order_topic().read())
    return parsed.select("partition", "offset", "timestamp", "key", "value.*")


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item struct, with its order fields and message key."""
    messages = Dataset(spark, data_dir).order_topic().read()
    return orders.explode_items(orders.parse_messages(messages))


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the whole topic into order lines in one batch, without writing them."""
    return orders.order_lines(Dataset(spark, data_dir).order_topic().read())


def flatten_orders_with_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``flatten_orders``, using the chained SQL views."""
    orders_view, items_view, lines_view = map(
        Workspace(spark).unique, ("orders", "items", "lines")
    )
    views.create_orders_view(Dataset(spark, data_dir).order_topic().read(), orders_view)
    views.create_derived_view(spark, items_view, views.EXPLODE_ITEMS_SQL, orders_view)
    return views.create_derived_view(
        spark, lines_view, views.FLATTEN_ITEMS_SQL, items_view
    )


def _copy_topic_for_rate_limit(
    topic: FolderTopic, workspace: Workspace, max_messages: int
) -> FolderTopic:
    """Return a rate-limited copy of the topic.

    An export may be a single file, so the copy is split into one file per core per micro-batch.
    """
    messages_per_file = max(
        1, max_messages // topic.spark.sparkContext.defaultParallelism
    )
    return topic.copy_in_order(workspace.folder("topic"), messages_per_file).limited(
        max_messages
    )
