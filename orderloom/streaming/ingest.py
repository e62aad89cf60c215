"""Ingest a topic of order documents into a flat table with one row per line item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, pandas_udf, when
from pyspark.sql.types import BooleanType, StructType
from pyspark.sql.streaming import StreamingQuery

from orderloom import folders
from orderloom.functions.amounts import sum_or_zero
from orderloom.functions.documents import with_pushdown_barrier
from orderloom.functions.messages import digest
from orderloom.operators.log_health import get_committed_offsets
from orderloom.operators.orders import flatten_documents, order_lines, with_document
from orderloom.operators.payloads import drop_reason
from orderloom.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA, as_struct
from orderloom.scratch import cached
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.replays import find_completed_attempt, write_once
from orderloom.streaming.settings import StreamSettings, with_rocksdb_state_store
from orderloom.streaming.sinks import append_stream, batch_appender


def start_ingest(
    topic: Topic,
    table: Table,
    settings: StreamSettings,
    schema: StructType | str = ORDER_SCHEMA,
) -> StreamingQuery:
    """Append every message's order lines to a table, starting from the earliest offsets.

    The table is created if missing. The query is stateless and has no shuffle, so a re-sent order
    is stored again. Malformed messages produce no rows and don't fail the job.
    """
    return append_stream(order_lines(topic.stream(), schema), table, settings)


def start_widened_ingest(
    topic: Topic, table: Table, settings: StreamSettings, added_fields: StructType | str
) -> StreamingQuery:
    """Ingest with extra top-level fields, e.g. ``"channel string"``, evolving the table schema."""
    added_schema = as_struct(added_fields)
    if table.exists():
        table.add_columns(added_schema)
    return start_ingest(
        topic, table, settings, StructType([*ORDER_SCHEMA, *added_schema])
    )


def start_ingest_from_commits(
    topic: Topic,
    table: Table,
    settings: StreamSettings,
    commits: DataFrame,
    consumer: str,
) -> StreamingQuery:
    """Ingest from another consumer's committed offsets; partitions without one are read in full.

    The offsets, one per partition, are copied into the checkpoint on the first start, so later
    changes to ``commits`` have no effect. If the log no longer retains all offsets from there on,
    the topic's ``fail_on_data_loss`` determines whether to fail or skip them.
    """
    spark = topic.spark
    offsets_folder = folders.join(settings.checkpoint, "start_offsets")
    if saved_path := find_completed_attempt(spark, offsets_folder):
        start_offsets = dict(spark.read.parquet(saved_path).collect())
    elif settings.has_progress(spark):
        start_offsets = {}
    else:
        consumer_commits = commits.where(
            (col("query_name") == consumer) & (col("topic") == topic.name)
        )
        with cached(
            get_committed_offsets(consumer_commits).select("partition", "next_offset")
        ) as committed_offsets:
            start_offsets = dict(committed_offsets.collect())
            topic.check_retained(start_offsets)
            write_once(
                spark, offsets_folder, committed_offsets.coalesce(1).write.parquet
            )
    return append_stream(order_lines(topic.stream(start_offsets)), table, settings)


def start_quarantined_ingest(
    topic: Topic, table: Table, quarantine: Table, settings: StreamSettings
) -> StreamingQuery:
    """Ingest orders, routing messages that yield no lines to ``quarantine`` with their raw bytes.

    Every message is parsed once and written to exactly one of the two tables.
    """
    reason = col("reason")
    classified = (
        with_document(topic.stream())
        .withColumn("reason", drop_reason())
        .withColumn("value", when(reason.isNotNull(), col("value")))
    )

    def select_rejects(batch: DataFrame) -> DataFrame:
        return batch.where(reason.isNotNull()).select(*MESSAGE_SCHEMA.names, reason)

    append_lines = batch_appender(table, flatten_documents(classified).schema, settings)
    append_rejects = batch_appender(
        quarantine, select_rejects(classified).schema, settings
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_lines(flatten_documents(batch), batch_id)
            append_rejects(select_rejects(batch), batch_id)

    return table.used_by(
        quarantine.used_by(settings.for_each_batch(classified, write_batch))
    )


def start_logged_ingest(
    topic: Topic, table: Table, ledger: Table, settings: StreamSettings
) -> StreamingQuery:
    """Ingest orders, recording each micro-batch's offsets and counts per partition in ``ledger``."""

    def build_ledger_entries(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy(
            lit(batch_id).cast("bigint").alias("batch_no"), "partition"
        ).agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            count("*").alias("messages"),
            sum_or_zero(array_size("document.line_items")).alias("order_lines"),
        )

    documents = with_document(topic.stream()).select("partition", "offset", "document")
    append_lines = batch_appender(table, flatten_documents(documents).schema, settings)
    append_entries = batch_appender(
        ledger, build_ledger_entries(documents, 0).schema, settings
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_lines(flatten_documents(batch), batch_id)
            append_entries(build_ledger_entries(batch, batch_id), batch_id)

    return table.used_by(
        ledger.used_by(settings.for_each_batch(documents, write_batch))
    )


def start_deduplicated_ingest(
    topic: Topic, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Ingest messages deduplicated by value, however far apart the duplicates arrive.

    The state holds only digests. Spark's streaming deduplication has no map-side combine, so each
    task first drops duplicates within each Arrow batch (10,000 rows). This keeps a very frequent
    value from skewing the shuffle towards the task that holds its digest.
    """
    is_first_in_arrow_batch = pandas_udf(
        lambda digests: ~digests.duplicated(), BooleanType()
    )
    deduplicated = (
        topic.stream()
        .where(col("value").isNotNull())
        .select("value", with_pushdown_barrier(digest("value")).alias("digest"))
        .where(is_first_in_arrow_batch.asNondeterministic()("digest"))
        .dropDuplicates(["digest"])
    )
    return append_stream(
        with_rocksdb_state_store(order_lines(deduplicated)), table, settings
    )
