"""Plans that report on orders, revenue and products."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import demand, unusual_orders
from orderloom.operators import baskets, change_feed, orders, sales
from orderloom.operators.star_schema import FACT_COLUMNS, SalesStarSchema
from orderloom.plans.workspace import Dataset, Workspace
from orderloom.streaming import layers, totals


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored order lines to one row per order."""
    return sales.totals_per_order(Dataset(spark, data_dir).stored_lines())


def revenue_by_state_and_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and revenue by city, by state and overall."""
    return sales.revenue_by_place(Dataset(spark, data_dir).stored_lines())


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each state."""
    return sales.best_sellers(Dataset(spark, data_dir).stored_lines())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value in each state."""
    return sales.order_value_quantiles(Dataset(spark, data_dir).stored_lines())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, revenue and rolling 7-day revenue from each order's latest version."""
    return sales.revenue_by_day(Dataset(spark, data_dir).order_topic().read())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return baskets.product_pairs(Dataset(spark, data_dir).stored_lines())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets, of any size, of products ordered together."""
    return baskets.frequent_sets(Dataset(spark, data_dir).stored_lines())


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per product, holding out the topic's last week."""
    return demand.backtest_demand(Dataset(spark, data_dir).order_topic().read())


def flag_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored order relative to its customer's history."""
    return unusual_orders.score_orders(Dataset(spark, data_dir).stored_lines())


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic into a table of sales per hour and state, and return it."""
    workspace = Workspace(spark)
    table = workspace.table("hourly_revenue")
    settings = workspace.stream_settings("hourly_revenue")
    topic = Dataset(spark, data_dir).order_topic()
    totals.start_hourly_revenue(topic, table, settings).awaitTermination()
    return table.read()


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored order lines into a table of totals per product, and return it."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.table("product_totals")
    settings = workspace.stream_settings("product_totals")
    lines = workspace.table_over("order_lines", dataset.path("stored_order_lines"))
    totals.start_product_totals(lines, table, settings).awaitTermination()
    return table.read()


def stream_layered_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the raw, parsed and sales layers, and return daily net sales."""
    topic = Dataset(spark, data_dir).order_topic()
    workspace = Workspace(spark)
    raw, parsed, net_sales = map(
        workspace.table, ("raw_messages", "order_versions", "net_sales")
    )
    layers.start_sales_layers(
        topic, raw, parsed, net_sales, workspace.stream_settings("layers")
    )
    return net_sales.read()


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a change feed of line inserts, updates and deletes per order version."""
    table = Workspace(spark).table("line_changes")
    table.create(
        change_feed.line_changes(Dataset(spark, data_dir).order_topic().read())
    )
    return table.read()


def load_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored lines, then the topic's lines, into a star schema and return the facts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    star_schema = SalesStarSchema(
        *map(workspace.table, ("sales_facts", "customer_dimension", "place_dimension"))
    )
    star_schema.load(dataset.stored_lines(), load_no=1)
    star_schema.load(orders.order_lines(dataset.order_topic().read()), load_no=2)
    return star_schema.facts.read().select(FACT_COLUMNS)
