"""Customer analytics plans: identity, purchasing behaviour and predictions."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import repeat_orders, segments, suggestions
from orderloom.operators import customers
from orderloom.plans.workspace import Dataset, Workspace
from orderloom.streaming import bursts, sessions, upserts


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and assign deciles."""
    return customers.rank_by_spend(Dataset(spark, data_dir).stored_lines())


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day rolling and cumulative counts of distinct ordering customers."""
    return customers.daily_reach(Dataset(spark, data_dir).order_topic().read())


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that belong to the same person."""
    return customers.linked_accounts(Dataset(spark, data_dir).stored_lines())


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer addresses with validity periods (SCD Type 2) to a table and return it."""
    table = Workspace(spark).table("address_history")
    table.create(
        customers.address_history(Dataset(spark, data_dir).order_topic().read())
    )
    return table.read()


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest details from the order stream into a table and return it."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.table("customers")
    settings = workspace.stream_settings("customers")
    upserts.start_customer_upserts(
        dataset.order_topic(), table, settings
    ).awaitTermination()
    return table.read().select(
        "customer_id", *upserts.CUSTOMER_DETAIL_COLUMNS, "first_seen", "last_seen"
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topic into a table of shopping sessions and return it."""
    topic = Dataset(spark, data_dir).order_topic()
    workspace = Workspace(spark)
    table = workspace.table("sessions")
    sessions.start_sessions(
        topic, table, workspace.stream_settings("sessions")
    ).awaitTermination()
    return table.read()


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for customers with many orders in an hour into a table and return it."""
    topic = Dataset(spark, data_dir).order_topic()
    workspace = Workspace(spark)
    table = workspace.table("bursts")
    bursts.start_burst_alerts(
        topic, table, workspace.stream_settings("bursts")
    ).awaitTermination()
    return table.read()


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by order frequency, product variety and spend."""
    return segments.spending_segments(Dataset(spark, data_dir).stored_lines())


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, holding out their latest order for evaluation."""
    purchases = suggestions.without_latest_orders(
        Dataset(spark, data_dir).stored_lines()
    )
    return suggestions.suggest_products(purchases)


def predict_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest repeat orders on the topic's last week, returning probabilities and outcomes."""
    return repeat_orders.backtest_repeat_orders(
        Dataset(spark, data_dir).order_topic().read()
    )
