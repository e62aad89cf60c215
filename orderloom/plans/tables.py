"""Plans that create, inspect and maintain tables."""

import math
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderloom import folders
from orderloom.functions.amounts import sum_units
from orderloom.operators import addresses, inventory, maintenance, masking
from orderloom.plans.workspace import Dataset, Workspace, create_report_df
from orderloom.schemas import as_struct
from orderloom.scratch import materialize
from orderloom.sources.tables import Table
from orderloom.streaming import upserts
from orderloom.streaming.sinks import append_stream

_TABLE_DETAIL_SCHEMA = (
    "stage string, format string, name string, location string, partitionColumns array<string>, "
    "numFiles bigint, sizeInBytes bigint, table_rows bigint"
)
_COMPACTION_SCHEMA = (
    "stage string, table_rows bigint, units bigint, numFiles bigint, sizeInBytes bigint"
)
_INVENTORY_TABLES = ("sample", "order_lines", "unused")


def create_and_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the first sample load, append the next, and read it by name."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table("samples")
    table.create(dataset.read("sample_first_load"))
    table.append(dataset.read("sample_next_load"))
    return table.read()


def table_detail_by_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe a table just after it is created and again after an append."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table("samples")

    def describe_table(stage: str) -> tuple:
        detail = (
            table.detail().select(as_struct(_TABLE_DETAIL_SCHEMA).names[1:-1]).first()
        )
        return stage, *detail, table.read().count()

    table.create(dataset.read("sample_first_load"))
    after_create = describe_table("create")
    table.append(dataset.read("sample_next_load"))
    return create_report_df(
        spark, [after_create, describe_table("append")], _TABLE_DETAIL_SCHEMA
    )


def count_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the stored order-line table."""
    return _stored_table(spark, data_dir).row_count()


def preview_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows from the stored order-line table."""
    return _stored_table(spark, data_dir).preview()


def check_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored order lines that violate each data quality rule."""
    return maintenance.rule_violations(Dataset(spark, data_dir).stored_lines())


def dedupe_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored table and return each row's original occurrence count."""
    return maintenance.remove_repeats(_stored_table(spark, data_dir))


def erase_tombstoned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers whose latest message is a tombstone and return the remaining rows."""
    table = _stored_table(spark, data_dir)
    messages_df = Dataset(spark, data_dir).order_topic().read()
    maintenance.erase_customers(
        table, maintenance.find_tombstoned_customers(messages_df)
    )
    return table.read()


def compact_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a stream's small files and report table metrics before and after compaction."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).table("order_lines")
    lines_df = dataset.stored_lines()
    stored_bytes = folders.size(spark, dataset.path("stored_order_lines"))
    num_files = max(8, math.ceil(stored_bytes / (2 * maintenance.MEGABYTE)))
    rows_per_file = max(1, lines_df.count() // num_files)
    lines_df.write.option("maxRecordsPerFile", rows_per_file).parquet(table.folder)
    table.attach(table.folder, lines_df.schema)

    def collect_metrics(stage: str) -> tuple:
        detail = table.detail().first()
        totals = table.read().agg(count("*"), sum_units()).first()
        return stage, *totals, detail.numFiles, detail.sizeInBytes

    before = collect_metrics("before")
    maintenance.compact(table)
    return create_report_df(
        spark, [before, collect_metrics("after")], _COMPACTION_SCHEMA
    )


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest version from the topic into the stored lines and return them."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.table("current_orders")
    settings = workspace.stream_settings("upserts")
    upserts.seed_current_orders(table, dataset.stored_lines())
    upserts.start_order_upserts(
        dataset.order_topic(), table, settings
    ).awaitTermination()
    return table.read()


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create three kinds of table in a new schema and list them before and after an append."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    schema = workspace.schema("shop")
    first_load_df = dataset.read("sample_first_load")
    sample_table, lines_table, unused_table = (
        Table(spark, f"{schema}.{name}") for name in _INVENTORY_TABLES
    )
    sample_table.create(first_load_df)
    sample_table.annotate("two loads", layer="raw")
    settings = workspace.stream_settings("order_lines")
    append_stream(
        dataset.stream("stored_order_lines"), lines_table, settings
    ).awaitTermination()
    unused_table.ensure(first_load_df.schema)

    def snapshot_inventory(stage: str) -> DataFrame:
        tables_df = inventory.list_tables(spark, schema)
        return materialize(
            tables_df.select(lit(stage).alias("stage"), "*"),
            workspace.folder("listings"),
        )

    before_df = snapshot_inventory("before")
    sample_table.append(dataset.read("sample_next_load"))
    return before_df.union(snapshot_inventory("after"))


def repair_order_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines with filled, standardized cities and states; return a per-address report."""
    lines_df = Dataset(spark, data_dir).stored_lines()
    repairs_df = addresses.address_repairs(lines_df)
    Workspace(spark).table("clean_lines").create(
        addresses.with_repaired_addresses(lines_df, repairs_df)
    )
    return repairs_df


def share_masked_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the stored lines for analysts, masked with a one-time secret."""
    lines_df = Dataset(spark, data_dir).stored_lines()
    table = Workspace(spark).table("masked_lines")
    table.create(masking.mask_lines(lines_df, secrets.token_bytes()))
    return table.read()


def _stored_table(spark: SparkSession, data_dir: str) -> Table:
    path = Dataset(spark, data_dir).path("stored_order_lines")
    return Workspace(spark).table_over("order_lines", path)
