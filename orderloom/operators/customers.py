"""Customer analytics: spend, distinct counts, address history and account linking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
)

from orderloom.functions.amounts import to_cents, sum_revenue, sum_or_zero
from orderloom.functions.timestamps import utc_day
from orderloom.operators.components import connected_components
from orderloom.operators.ordering import CHUNK_COLUMN, with_chunk_id, with_prefix_sum
from orderloom.operators.orders import with_order_fields
from orderloom.scratch import cached, materialize, temporary_folder

_ADDRESS_COLUMNS = ["city", "state", "pincode"]
_IDENTITY_COLUMNS = ["customer_fname", "customer_lname", "pincode"]

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def build_purchase_profiles(lines: DataFrame) -> DataFrame:
    """Compute distinct orders, distinct products and spend per customer from deduplicated lines."""
    return (
        lines.dropna(subset="customer_id")
        .distinct()
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            count_distinct("product_id").alias("products"),
            sum_or_zero(to_cents(col("subtotal"))).alias("spend_cents"),
            sum_revenue(),
        )
    )


def rank_by_spend(lines: DataFrame) -> DataFrame:
    """Return each customer's exact ``rank`` and ``decile`` by spend, breaking ties by lowest id."""
    with temporary_folder(lines.sparkSession) as temp_dir:
        profiles = materialize(build_purchase_profiles(lines).drop("revenue"), temp_dir)
        customer_count = max(profiles.count(), 1)
        sort_order = [desc("spend_cents"), "customer_id"]
        ranked = with_prefix_sum(profiles, "ahead", lit(1), sort_order)
    return ranked.select(
        *profiles.columns,
        (col("ahead") + 1).alias("rank"),
        expr(f"int(10 * ahead div {customer_count}) + 1").alias("decile"),
    )


def daily_reach(messages: DataFrame) -> DataFrame:
    """Estimate daily (UTC), trailing 7-day and cumulative distinct customer counts.

    One HyperLogLog sketch is built per day and merged for the longer periods, so customer ids are
    never shuffled and the window functions process only one row per day.
    """
    day_window = Window.orderBy(unix_date("day"))
    merged_sketch = hll_union_agg("sketch")
    return (
        with_order_fields(messages, "customer_id")
        .dropna(subset="customer_id")
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "day",
            "messages",
            hll_sketch_estimate("sketch").alias("customers"),
            hll_sketch_estimate(
                merged_sketch.over(day_window.rangeBetween(-6, 0))
            ).alias("customers_7d"),
            hll_sketch_estimate(merged_sketch.over(day_window)).alias(
                "customers_to_date"
            ),
        )
    )


def linked_accounts(lines: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by matching name and postal code.

    Each id is linked only to the lowest id with the same name and postal code, which yields the
    same connected components as linking all pairs.
    """
    with temporary_folder(lines.sparkSession) as temp_dir:
        identities = lines.dropna(subset="customer_id").select(
            "customer_id", *_IDENTITY_COLUMNS
        )
        accounts = materialize(identities.distinct(), temp_dir)
        complete_accounts = accounts.dropna().filter(
            (col("customer_fname") != "") & (col("customer_lname") != "")
        )
        shared_identities = (
            complete_accounts.groupBy(_IDENTITY_COLUMNS)
            .agg(F.min("customer_id").alias("a"), count("*").alias("accounts"))
            .filter(col("accounts") > 1)
        )
        edges = complete_accounts.join(
            materialize(shared_identities, temp_dir), _IDENTITY_COLUMNS
        )
        components = connected_components(
            edges.select("a", col("customer_id").alias("b"))
        )
        customer_ids = materialize(accounts.select("customer_id").distinct())
    return customer_ids.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def address_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's complete addresses.

    Each row covers a run of consecutive messages with the same address. To handle skew, messages
    are split into equal-sized chunks ordered by (customer, time), so a customer with a third of
    the messages is spread over a third of the tasks. Runs are detected within each chunk and then
    merged across chunk boundaries.
    """
    address_events = (
        with_order_fields(messages, "customer_id", *_ADDRESS_COLUMNS)
        .dropna(subset=["customer_id", *_ADDRESS_COLUMNS])
        .select(
            "customer_id",
            "timestamp",
            "partition",
            "offset",
            struct(*_ADDRESS_COLUMNS).alias("address"),
        )
    )
    with cached(address_events):
        runs = materialize(_address_runs_per_chunk(address_events))
    version = col("runs_before") + col("run")
    return (
        runs.join(_chunk_boundaries(runs), ["customer_id", CHUNK_COLUMN])
        .select("*", "address.*")
        .groupBy("customer_id", version.alias("version"), *_ADDRESS_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_chunk_from"), CHUNK_COLUMN).alias(
                "valid_to"
            ),
            F.sum("messages").alias("messages"),
        )
    )


def _address_runs_per_chunk(address_events: DataFrame) -> DataFrame:
    sort_columns = ["timestamp", "partition", "offset"]
    chunk_window = Window.partitionBy("customer_id", CHUNK_COLUMN)
    ordered_window = chunk_window.orderBy(*sort_columns)
    address_changed = ~col("address").eqNullSafe(lag("address").over(ordered_window))
    return (
        with_chunk_id(address_events, ["customer_id", *sort_columns])
        .withColumn("moved", address_changed)
        .withColumn("run", count_if("moved").over(ordered_window))
        .groupBy("customer_id", CHUNK_COLUMN, "run", "address")
        .agg(F.min("timestamp").alias("valid_from"), count("*").alias("messages"))
        .withColumn("valid_to", lead("valid_from").over(chunk_window.orderBy("run")))
    )


def _chunk_boundaries(runs: DataFrame) -> DataFrame:
    """Return the prior completed run count and next chunk's start time per customer and chunk."""
    customer_window = Window.partitionBy("customer_id").orderBy(CHUNK_COLUMN)
    continues_run = col("first_address").eqNullSafe(
        lag("last_address").over(customer_window)
    )
    cumulative_runs = F.sum(col("runs") - col("continues").cast("int")).over(
        customer_window
    )
    return (
        runs.filter((col("run") == 1) | col("valid_to").isNull())
        .groupBy("customer_id", CHUNK_COLUMN)
        .agg(
            F.max("run").alias("runs"),
            F.min("valid_from").alias("valid_from"),
            min_by("address", "run").alias("first_address"),
            max_by("address", "run").alias("last_address"),
        )
        .withColumn("continues", continues_run)
        .select(
            "customer_id",
            CHUNK_COLUMN,
            (cumulative_runs - col("runs")).alias("runs_before"),
            lead("valid_from").over(customer_window).alias("next_chunk_from"),
        )
    )
