"""Plans that publish orders to a topic and verify their delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from orderloom import folders
from orderloom.operators import deliveries, orders, publishing
from orderloom.plans.workspace import Dataset, Workspace, create_report_df
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.order_files import read_order_files
from orderloom.streaming.confirmations import start_confirmations
from orderloom.streaming.enrichment import ADDED_FIELDS, start_enrichment
from orderloom.streaming.ingest import start_ingest
from orderloom.streaming.publisher import start_publisher

_TABLE_GROWTH_SCHEMA = "round_no int, messages bigint, table_rows bigint, numFiles bigint, sizeInBytes bigint"


def publish_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order files keyed by customer and return the topic's messages."""
    workspace = Workspace(spark)
    input_dir = workspace.folder("order_files")
    topic = workspace.empty_topic()
    Dataset(spark, data_dir).restore_order_files(input_dir)
    publishing.publish_lines(read_order_files(spark, input_dir), topic)
    return orders.decode_messages(topic.read()).select("topic", "key", "value")


def stream_publish_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``publish_order_files``, but stream from the directory and track processed files."""
    workspace = Workspace(spark)
    input_dir = workspace.folder("order_files")
    topic = workspace.empty_topic()
    Dataset(spark, data_dir).restore_order_files(input_dir)
    start_publisher(
        input_dir, topic, workspace.stream_settings("publisher")
    ).awaitTermination()
    return orders.decode_messages(topic.read()).select("topic", "key", "value")


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all lines and return per-file counts of published lines and rejections by reason."""
    lines = Dataset(spark, data_dir).read("order_file_lines")
    return publishing.publish_with_report(lines, Workspace(spark).empty_topic())


def publish_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all lines and return each line's position in the topic or its rejection reason."""
    lines = Dataset(spark, data_dir).read("order_file_lines")
    workspace = Workspace(spark)
    outcomes = workspace.table("line_outcomes")
    publishing.publish_with_outcomes(lines, workspace.empty_topic(), outcomes)
    return outcomes.read()


def publish_and_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch of files while one ingest query runs, and report table growth."""
    workspace = Workspace(spark)
    input_dir = workspace.folder("order_files")
    topic = workspace.empty_topic()
    table = workspace.table("order_lines")
    Dataset(spark, data_dir).restore_order_files(input_dir, "round_no")
    batch_dirs = {
        int(name.removeprefix("round_no=")): name
        for name in folders.names(spark, input_dir)
    }

    def get_table_stats() -> tuple[int, int, int]:
        detail = table.detail().first()
        return table.read().count(), detail.numFiles, detail.sizeInBytes

    query = start_ingest(
        topic, table, workspace.stream_settings("ingest", until_caught_up=False)
    )
    try:
        growth_rows = [(0, 0, *get_table_stats())]
        for round_no in sorted(batch_dirs):
            batch_df = read_order_files(
                spark, folders.join(input_dir, batch_dirs[round_no])
            )
            counts = publishing.publish_lines(batch_df, topic)
            query.processAllAvailable()
            growth_rows.append((round_no, counts.published, *get_table_stats()))
    finally:
        query.stop()
    return create_report_df(spark, growth_rows, _TABLE_GROWTH_SCHEMA)


def republish_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored orders to an empty topic and return each message with its order fields."""
    topic = Workspace(spark).empty_topic()
    topic.publish(orders.nest_orders(Dataset(spark, data_dir).stored_lines()))
    published = orders.decode_messages(topic.read())
    return orders.with_order_fields(published, *ORDER_COLUMNS, "order_item_id").select(
        *ORDER_COLUMNS,
        "key",
        array_size("line_items").cast("bigint").alias("n_items"),
        "value",
    )


def retry_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the lines whose reported delivery attempts all failed."""
    dataset = Dataset(spark, data_dir)
    return deliveries.retry_failures(
        dataset.read("delivery_reports"),
        dataset.read("order_file_lines"),
        Workspace(spark).empty_topic(),
    )


def audit_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order file's lines that are missing, present once or duplicated in the topic."""
    dataset = Dataset(spark, data_dir)
    return deliveries.audit_files(
        dataset.read("order_file_lines"), dataset.order_topic().read()
    )


def failed_lines_in_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that were reported as failed but whose payload is in the topic."""
    dataset = Dataset(spark, data_dir)
    return deliveries.find_failed_lines_in_topic(
        dataset.read("delivery_reports"),
        dataset.read("order_file_lines"),
        dataset.order_topic(),
    )


def repeated_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order files that duplicate another file's contents under a different name."""
    return publishing.find_duplicate_files(
        Dataset(spark, data_dir).read("order_file_lines")
    )


def delivery_outcomes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery attempts by hour and error to reveal outages."""
    return deliveries.count_hourly_outcomes(
        Dataset(spark, data_dir).read("delivery_reports")
    )


def stream_confirm_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the delivery report and message streams to confirm reported successes in the log."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.table("confirmations")
    settings = workspace.stream_settings("confirmations")
    reports = dataset.stream("delivery_reports")
    start_confirmations(reports, dataset.log(), table, settings).awaitTermination()
    return table.read()


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with customer history, publish them to a second topic, and read them back."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    history = workspace.table_over("order_lines", dataset.path("stored_order_lines"))
    enriched_topic = replace(workspace.empty_topic(), name="shop_orders_enriched")
    settings = workspace.stream_settings("enrichment")
    start_enrichment(
        dataset.order_topic(), enriched_topic, history, settings
    ).awaitTermination()
    schema = f"order_id bigint, customer_id bigint, {ADDED_FIELDS}"
    return (
        orders.parse_messages(enriched_topic.read(), schema)
        .select("key", "value.*")
        .select(
            *("source_partition", "source_offset", "key", "order_id", "customer_id"),
            *("past_orders", "new_products", "known_address"),
        )
    )
