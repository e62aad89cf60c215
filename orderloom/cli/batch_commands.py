"""Batch commands that write to a topic or table and then exit."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from orderloom.cli import options
from orderloom.operators import loading, maintenance, publishing
from orderloom.operators.star_schema import SalesStarSchema
from orderloom.sources.order_files import read_order_files
from orderloom.sources.tables import Table
from orderloom.sources.topics import FolderTopic

_WRITES = {"create": Table.create, "append": Table.append}
_REWRITES = {"compact": maintenance.compact, "dedupe": maintenance.remove_repeats}


def register(add_command: options.AddCommand) -> None:
    """Register ``publish``, ``split``, ``backfill``, ``load`` variants, ``tidy`` and ``erase``."""
    parser = add_command(
        "publish", help="publish the order files in a folder, keyed by customer"
    )
    parser.add_argument("files", metavar="FOLDER")
    add_reject_option = parser.add_mutually_exclusive_group().add_argument
    add_reject_option(
        "--strict", action="store_true", help="fail if any line is rejected"
    )
    add_reject_option(
        "--outcomes",
        nargs=2,
        metavar=("TABLE", "FOLDER"),
        help="record each line's outcome",
    )
    options.add_topic_options(parser)
    parser.set_defaults(run=_run_publish)

    parser = add_command(
        "split", help="copy a folder topic into files that fit a rate limit"
    )
    parser.add_argument("messages", metavar="FOLDER")
    parser.add_argument("copy", metavar="NEW_FOLDER")
    parser.add_argument(
        "--per-file", required=True, type=int, metavar="N", help="messages at most"
    )
    parser.set_defaults(run=_run_split)

    parser = add_command("backfill", help="load a topic's order lines in one batch")
    options.add_topic_options(parser)
    options.add_table_options(parser)
    parser.add_argument(
        "--start", type=options.offsets, help='first offsets, as {"0": 120}'
    )
    parser.add_argument("--end", type=options.offsets, help="offsets to stop before")
    parser.add_argument(
        "--only-new", action="store_true", help="skip items that the table has"
    )
    parser.set_defaults(run=_run_backfill)

    parser = add_command(
        "load-days", help="replace whole days of a table that is split by day"
    )
    options.add_topic_options(parser)
    options.add_table_options(parser)
    parser.add_argument(
        "--day", type=date.fromisoformat, help="default: all days in the topic"
    )
    parser.set_defaults(run=_run_load_days)

    parser = add_command(
        "load-star", help="load order lines into facts and their two dimensions"
    )
    parser.add_argument("input", metavar="PATH", help="Parquet files of order lines")
    parser.add_argument(
        "--load", required=True, type=int, metavar="N", help="counts only once"
    )
    options.add_table_options(parser)
    parser.set_defaults(run=_run_load_star)

    parser = add_command(
        "load", help="create a table from Parquet files, or append them to it"
    )
    parser.add_argument("action", choices=_WRITES)
    parser.add_argument("input", metavar="PATH")
    options.add_table_options(parser)
    parser.set_defaults(run=_run_load)

    parser = add_command(
        "tidy", help="merge a table's small files, or drop its repeated rows"
    )
    parser.add_argument("action", choices=_REWRITES)
    options.add_table_options(parser)
    parser.set_defaults(run=_run_maintenance)

    parser = add_command(
        "erase", help="delete the customers whose latest message is a tombstone"
    )
    options.add_topic_options(parser)
    options.add_table_options(parser)
    parser.set_defaults(run=_run_erase)


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    lines = read_order_files(spark, args.files)
    topic = options.build_topic(spark, args)
    if args.outcomes:
        publishing.publish_with_outcomes(lines, topic, Table(spark, *args.outcomes))
    else:
        publishing.publish_lines(lines, topic, args.strict)


def _run_split(spark: SparkSession, args: Namespace) -> None:
    FolderTopic(spark, None, args.messages).copy_in_order(args.copy, args.per_file)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    topic = options.build_topic(spark, args)
    table = options.existing_table(spark, args)
    if args.only_new:
        loading.insert_new_lines(topic.read(args.start, args.end), table)
    else:
        loading.backfill(topic, table, args.start, args.end)


def _run_load_days(spark: SparkSession, args: Namespace) -> None:
    loading.load_days(
        options.build_topic(spark, args).read(), options.table_of(spark, args), args.day
    )


def _run_load_star(spark: SparkSession, args: Namespace) -> None:
    tables = (
        options.table_of(spark, args, suffix)
        for suffix in ("", "_customers", "_places")
    )
    SalesStarSchema(*tables).load(spark.read.parquet(args.input), args.load)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    resolve_table = (
        options.table_of if args.action == "create" else options.existing_table
    )
    _WRITES[args.action](resolve_table(spark, args), spark.read.parquet(args.input))


def _run_maintenance(spark: SparkSession, args: Namespace) -> None:
    _REWRITES[args.action](options.existing_table(spark, args))


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    customers = maintenance.find_tombstoned_customers(
        options.build_topic(spark, args).read()
    )
    erased_count = maintenance.erase_customers(
        options.existing_table(spark, args), customers
    )
    print(f"{erased_count} rows erased")
