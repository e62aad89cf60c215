"""Reporting commands that produce a result without modifying their input."""

from argparse import ArgumentParser, Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom.cli import options
from orderloom.models import (
    demand,
    repeat_orders,
    segments,
    suggestions,
    unusual_orders,
)
from orderloom.operators import (
    addresses,
    baskets,
    change_feed,
    customers,
    inventory,
    log_health,
    maintenance,
    masking,
    payloads,
    sales,
)
from orderloom.plans.catalogue import PLANS
from orderloom.sources.keyed_tables import get_backing_table
from orderloom.sources.tables import Table

_TABLE_VIEWS = {
    "count": Table.row_count,
    "detail": lambda table: get_backing_table(table).detail(),
    "outdated": lambda table: get_backing_table(table).outdated_files(),
    "preview": Table.preview,
}
_LINE_REPORTS = {
    "address-repairs": addresses.address_repairs,
    "best-sellers": sales.best_sellers,
    "customer-value": customers.rank_by_spend,
    "linked-accounts": customers.linked_accounts,
    "order-totals": sales.totals_per_order,
    "order-value-quantiles": sales.order_value_quantiles,
    "product-pairs": baskets.product_pairs,
    "product-sets": baskets.frequent_sets,
    "quality": maintenance.rule_violations,
    "revenue-by-place": sales.revenue_by_place,
    "segments": segments.spending_segments,
    "suggestions": suggestions.suggest_products,
    "unusual-orders": unusual_orders.score_orders,
}
_MESSAGE_REPORTS = {
    "addresses": customers.address_history,
    "daily-customers": customers.daily_reach,
    "daily-revenue": sales.revenue_by_day,
    "demand-forecast": demand.forecast_next_week,
    "fields": payloads.field_census,
    "gaps": log_health.missing_offsets,
    "lateness": log_health.lateness,
    "line-changes": change_feed.line_changes,
    "miskeyed": payloads.miskeyed_messages,
    "outcomes": payloads.ingest_accounts,
    "partition-load": log_health.partition_load,
    "recoverable-lines": payloads.recovered_lines,
    "repeat-order-chances": repeat_orders.predict_next_week,
    "resent-orders": payloads.repeated_orders,
    "scattered-keys": log_health.scattered_keys,
}


def register(add_command: options.AddCommand) -> None:
    """Register ``show``, ``list``, ``report``, ``mask``, ``analyze`` and ``run``."""
    parser = add_command(
        "show", help="print a table's row count, its storage or a few rows"
    )
    _add_report_options(parser, _TABLE_VIEWS)
    options.add_table_options(parser)
    parser.set_defaults(run=_run_show)

    parser = add_command(
        "list", help="list a schema's tables, with their rows and last change"
    )
    parser.add_argument("schema")
    _add_output_option(parser)
    parser.set_defaults(run=_run_list_tables)

    parser = add_command("report", help="report on a table of order lines")
    _add_report_options(parser, _LINE_REPORTS)
    options.add_table_options(parser)
    parser.set_defaults(run=_run_line_report)

    parser = add_command(
        "mask", help="copy order lines without names, ids or rare places"
    )
    parser.add_argument(
        "--secret", required=True, type=Path, metavar="FILE", help="for the tokens"
    )
    parser.add_argument(
        "--min-customers", type=int, default=5, metavar="N", help="for each place"
    )
    options.add_table_options(parser)
    _add_output_option(parser)
    parser.set_defaults(run=_run_mask)

    parser = add_command("analyze", help="report on the messages of a topic")
    _add_report_options(parser, _MESSAGE_REPORTS)
    options.add_topic_options(parser)
    parser.set_defaults(run=_run_message_report)

    parser = add_command("run", help="run a whole plan on a folder of exports")
    _add_report_options(parser, PLANS)
    parser.add_argument("data", metavar="FOLDER")
    parser.set_defaults(run=_run_plan)


def _add_report_options(parser: ArgumentParser, choices: dict) -> None:
    parser.add_argument(
        "name", choices=sorted(choices), metavar="NAME", help="one of: %(choices)s"
    )
    _add_output_option(parser)


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet instead of showing rows"
    )


def _run_show(spark: SparkSession, args: Namespace) -> None:
    _output_result(_TABLE_VIEWS[args.name](options.existing_table(spark, args)), args)


def _run_list_tables(spark: SparkSession, args: Namespace) -> None:
    _output_result(inventory.list_tables(spark, args.schema), args)


def _run_mask(spark: SparkSession, args: Namespace) -> None:
    lines = options.existing_table(spark, args).read()
    _output_result(
        masking.mask_lines(lines, args.secret.read_bytes(), args.min_customers), args
    )


def _run_line_report(spark: SparkSession, args: Namespace) -> None:
    _output_result(
        _LINE_REPORTS[args.name](options.existing_table(spark, args).read()), args
    )


def _run_message_report(spark: SparkSession, args: Namespace) -> None:
    _output_result(
        _MESSAGE_REPORTS[args.name](options.build_topic(spark, args).read()), args
    )


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    _output_result(PLANS[args.name](spark, args.data), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
