"""Commands that run a checkpointed streaming query."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.cli import options
from orderloom.sources.topics import Topic
from orderloom.streaming import (
    archive,
    bursts,
    ingest,
    layers,
    sessions,
    totals,
    upserts,
)
from orderloom.streaming.enrichment import start_enrichment
from orderloom.streaming.hot_keys import start_hot_keys
from orderloom.streaming.publisher import start_publisher

_DERIVED_TABLES = {
    "archive": archive.start_archive,
    "bursts": bursts.start_burst_alerts,
    "customers": upserts.start_customer_upserts,
    "hot-keys": start_hot_keys,
    "hourly-revenue": totals.start_hourly_revenue,
    "sessions": sessions.start_sessions,
}


def register(add_command: options.AddCommand) -> None:
    """Register ``ingest``, ``watch`` and the commands that maintain a derived table or topic."""
    parser = add_command("ingest", help="stream a topic into a table of order lines")
    options.add_topic_options(parser)
    options.add_table_options(parser)
    options.add_stream_options(parser)
    parser.add_argument(
        "--max-messages", type=int, metavar="N", help="bound on each micro-batch"
    )
    add_mode_option = parser.add_mutually_exclusive_group().add_argument
    add_mode_option(
        "--add-fields", metavar="DDL", help='further columns, such as "channel string"'
    )
    add_mode_option(
        "--drop-resent", action="store_true", help="store an unchanged copy only once"
    )
    add_mode_option(
        "--latest-only",
        action="store_true",
        help="keep each order's latest version only",
    )
    add_mode_option(
        "--ledger",
        action="store_true",
        help="record each batch's offsets in TABLE_ledger",
    )
    add_mode_option(
        "--quarantine",
        action="store_true",
        help="keep bad messages in TABLE_quarantine",
    )
    add_mode_option(
        "--take-over",
        nargs=2,
        metavar=("COMMITS", "CONSUMER"),
        help="start at its offsets",
    )
    parser.set_defaults(run=_run_ingest)

    parser = add_command(
        "follow", help="keep a table that is derived from a topic up to date"
    )
    parser.add_argument("content", choices=_DERIVED_TABLES)
    options.add_topic_options(parser)
    options.add_table_options(parser)
    options.add_stream_options(parser)
    parser.set_defaults(run=_run_derived_table)

    parser = add_command(
        "net-sales", help="keep daily net sales, via TABLE_raw and TABLE_parsed"
    )
    options.add_topic_options(parser)
    options.add_table_options(parser)
    options.add_stream_options(parser)
    parser.set_defaults(run=_run_net_sales)

    parser = add_command(
        "product-totals", help="follow a table of order lines into TABLE_products"
    )
    options.add_table_options(parser)
    options.add_stream_options(parser)
    parser.add_argument(
        "--rebuild", action="store_true", help="count afresh, on a new checkpoint"
    )
    parser.set_defaults(run=_run_product_totals)

    parser = add_command(
        "enrich", help="publish orders again with their customer's history"
    )
    options.add_topic_options(parser)
    options.add_topic_options(parser, prefix="to-")
    options.add_table_options(parser)
    options.add_stream_options(parser)
    parser.set_defaults(run=_run_enrich)

    parser = add_command("watch", help="publish order files as they land in a folder")
    parser.add_argument("files", metavar="FOLDER")
    parser.add_argument(
        "--strict", action="store_true", help="fail if any line is rejected"
    )
    options.add_topic_options(parser)
    options.add_stream_options(parser)
    parser.set_defaults(run=_run_watch)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    topic = options.build_topic(spark, args)
    if args.max_messages is not None:
        topic = topic.limited(args.max_messages)
    _start_ingest(spark, topic, args).awaitTermination()


def _start_ingest(spark: SparkSession, topic: Topic, args: Namespace) -> StreamingQuery:
    table = options.table_of(spark, args)
    settings = options.build_stream_settings(args)
    if args.add_fields:
        return ingest.start_widened_ingest(topic, table, settings, args.add_fields)
    if args.drop_resent:
        return ingest.start_deduplicated_ingest(topic, table, settings)
    if args.latest_only:
        return upserts.start_order_upserts(topic, table, settings)
    if args.ledger:
        ledger = options.table_of(spark, args, "_ledger")
        return ingest.start_logged_ingest(topic, table, ledger, settings)
    if args.quarantine:
        quarantine = options.table_of(spark, args, "_quarantine")
        return ingest.start_quarantined_ingest(topic, table, quarantine, settings)
    if args.take_over:
        commits, consumer = args.take_over
        return ingest.start_ingest_from_commits(
            topic, table, settings, spark.table(commits), consumer
        )
    return ingest.start_ingest(topic, table, settings)


def _run_derived_table(spark: SparkSession, args: Namespace) -> None:
    topic = options.build_topic(spark, args)
    table = options.table_of(spark, args)
    _DERIVED_TABLES[args.content](
        topic, table, options.build_stream_settings(args)
    ).awaitTermination()


def _run_net_sales(spark: SparkSession, args: Namespace) -> None:
    tables = [
        options.table_of(spark, args, suffix) for suffix in ("_raw", "_parsed", "")
    ]
    topic = options.build_topic(spark, args)
    settings = options.build_stream_settings(args)
    active_queries = layers.start_sales_layers(topic, *tables, settings)
    # Poll each query in turn so that a failure in any of them is raised.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def _run_product_totals(spark: SparkSession, args: Namespace) -> None:
    lines = options.existing_table(spark, args)
    table = options.table_of(spark, args, "_products")
    start_query = (
        totals.rebuild_product_totals if args.rebuild else totals.start_product_totals
    )
    start_query(lines, table, options.build_stream_settings(args)).awaitTermination()


def _run_enrich(spark: SparkSession, args: Namespace) -> None:
    source = options.build_topic(spark, args)
    destination = options.build_topic(spark, args, "to-")
    history = options.existing_table(spark, args)
    settings = options.build_stream_settings(args)
    start_enrichment(source, destination, history, settings).awaitTermination()


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    topic = options.build_topic(spark, args)
    settings = options.build_stream_settings(args)
    start_publisher(args.files, topic, settings, args.strict).awaitTermination()
