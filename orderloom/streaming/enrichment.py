"""Enrich streaming orders with customer history from the stored order lines table.

The table is aggregated once per startup into narrow fact rows, bucketed by customer. Each
micro-batch reads only the buckets that contain its customers. The lookup joins also use narrow
rows, so full orders are shuffled only once, to sort them by source position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    stack,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.messages import digest
from orderloom.operators.orders import with_document, unquote_infinities
from orderloom.schemas import ORDER_SCHEMA, as_struct
from orderloom.scratch import (
    with_shuffle_cleanup,
    fresh_folder,
    materialize,
    temporary_folder,
)
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.history import collect_ticks
from orderloom.streaming.settings import StreamSettings

_SOURCE_POSITION_COLUMNS = ["source_partition", "source_offset"]
# A folder source may repeat a position, so each message also gets an id unique within its batch.
_MESSAGE_ID_COLUMNS = [*_SOURCE_POSITION_COLUMNS, "number"]

# Ranges of 64 consecutive customer ids are assigned to buckets round-robin.
_RUN_BITS = 6
_BUCKETS = 4096
_BUCKETS_PER_FOLDER = 64

ADDED_FIELDS = (
    "source_partition int, source_offset bigint, "
    "past_orders bigint, new_products array<bigint>, known_address boolean"
)


def start_enrichment(
    source: Topic, destination: Topic, history: Table, settings: StreamSettings
) -> StreamingQuery:
    """Republish each order that has a customer id, keyed by that id and with ``ADDED_FIELDS``.

    ``history`` is a table of order lines, snapshotted at startup; restart the job to pick up later
    loads or erasures. Delivery is at least once: a batch that was in flight when the job failed is
    sent again.
    """
    position_columns = [
        col("partition").alias(_SOURCE_POSITION_COLUMNS[0]),
        col("offset").alias(_SOURCE_POSITION_COLUMNS[1]),
    ]
    orders = with_document(source.stream()).select(*position_columns, "document.*")
    facts = _partition_facts_by_customer(_build_customer_facts(history.read()))

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        with temporary_folder(history.spark) as folder:
            batch_orders = materialize(
                batch.withColumn("number", monotonically_increasing_id()), folder
            )
            buckets = collect_ticks(batch_orders, _customer_bucket())
            spans = {bucket // _BUCKETS_PER_FOLDER for bucket in buckets}
            pruned_facts = facts.filter(
                col("span").isin(spans) & col("bucket").isin(buckets)
            )
            lookup_results = materialize(
                _looked_up(batch_orders, pruned_facts), folder, drop_shuffle_files=True
            )
            destination.publish(
                with_shuffle_cleanup(
                    _as_messages(_enrich_orders(batch_orders, lookup_results))
                )
            )

    return settings.for_each_batch(orders.dropna(subset="customer_id"), publish_batch)


def _build_customer_facts(lines: DataFrame) -> DataFrame:
    """For each customer, build a row per ``product_id``, per ``address`` and for ``past_orders``.

    Product rows can be as numerous as the lines, so they bypass the distinct count's second shuffle.
    """
    lines = lines.dropna(subset="customer_id")
    null = lit(None)
    order_or_address = stack(lit(2), "order_id", null, null, _address_digest())
    counts_and_addresses = (
        lines.select("customer_id", order_or_address.alias("order_id", "address"))
        .groupBy("customer_id", "address")
        .agg(count_distinct("order_id").alias("past_orders"))
    )
    products = lines.select("customer_id", "product_id").dropna().distinct()
    return counts_and_addresses.unionByName(products, allowMissingColumns=True)


def _partition_facts_by_customer(facts: DataFrame) -> DataFrame:
    """Write facts partitioned by bucket range and type, so each join scans only what it needs."""
    spark = facts.sparkSession
    folder = fresh_folder(facts.sparkSession)
    span = floor(_customer_bucket() / _BUCKETS_PER_FOLDER)
    layout_columns = {
        "bucket": _customer_bucket(),
        "span": span,
        "is_address": isnotnull("address"),
    }
    bucketed_facts = facts.withColumns(layout_columns).hint("rebalance", "span")
    sorted_facts = with_shuffle_cleanup(bucketed_facts).sortWithinPartitions(
        "span", "is_address", "bucket"
    )
    sorted_facts.write.partitionBy("span", "is_address").parquet(folder)
    return spark.read.schema(bucketed_facts.schema).parquet(folder)


def _looked_up(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Look up each order in the customer facts and return one ``answer`` struct per message."""
    # Force sort-merge joins: facts compress so well that Spark would broadcast millions of rows.
    addresses = facts.filter(col("is_address")).hint("merge")
    purchases = facts.filter(~col("is_address")).hint("merge")
    new_addresses = (
        orders.select("number", "customer_id", _address_digest())
        .join(addresses, ["customer_id", "address"], "left_anti")
        .select("number", lit(True).alias("new_address"))
    )
    lookup_rows = _lookup_purchase_history(orders, purchases).unionByName(
        new_addresses, allowMissingColumns=True
    )
    lookup_result = struct(
        zeroifnull(F.max("past_orders")).alias("past_orders"),
        sort_array(collect_set("product_id")).alias("new_products"),
        (count("new_address") > 0).alias("new_address"),
    )
    position_columns = (F.max(name).alias(name) for name in _SOURCE_POSITION_COLUMNS)
    # The joins spread a message's few rows across partitions, so partial aggregation gains little.
    return (
        lookup_rows.repartition("number")
        .groupBy("number")
        .agg(*position_columns, lookup_result.alias("answer"))
    )


def _lookup_purchase_history(orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return a row per message with its position and ``past_orders``, plus one per new product.

    A single null-safe join finds both: a null-product row matches the customer's null-product fact.
    """
    products = array_prepend(
        coalesce("line_items.order_item_product_id", array()), None
    )
    lookup_keys = orders.select(
        *_MESSAGE_ID_COLUMNS, "customer_id", explode(products).alias("product_id")
    )
    lookup_keys = lookup_keys.withColumns(
        {
            name: when(isnull("product_id"), col(name))
            for name in _SOURCE_POSITION_COLUMNS
        }
    )
    customer = lookup_keys["customer_id"]
    product = lookup_keys["product_id"]
    join_condition = (customer == purchases["customer_id"]) & product.eqNullSafe(
        purchases["product_id"]
    )
    return (
        lookup_keys.join(purchases, join_condition, "left")
        .filter(product.isNull() | purchases["customer_id"].isNull())
        .select(*_MESSAGE_ID_COLUMNS, "past_orders", product)
    )


def _enrich_orders(orders: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Attach lookup results to orders, reusing the source position sort that publishing needs."""
    combined = orders.unionByName(
        lookup_results, allowMissingColumns=True
    ).repartitionByRange(*_SOURCE_POSITION_COLUMNS)
    lookup_result = first("answer", ignorenulls=True).over(
        Window.partitionBy(_MESSAGE_ID_COLUMNS)
    )
    enriched = combined.withColumn("answer", lookup_result).dropna(subset="customer_id")
    known_address = when(_has_address(), ~col("answer.new_address")).alias(
        "known_address"
    )
    return enriched.select(*orders.columns, "answer.*", known_address)


def _as_messages(enriched: DataFrame) -> DataFrame:
    fields = [*ORDER_SCHEMA.names, *as_struct(ADDED_FIELDS).names]
    serialized = enriched.orderBy(_SOURCE_POSITION_COLUMNS).withColumn(
        "text", to_json(struct(*fields))
    )
    key = col("customer_id").cast("string")
    value = unquote_infinities(col("text"))
    return serialized.select(key.alias("key"), value.alias("value"))


def _customer_bucket() -> Column:
    return pmod(shiftright("customer_id", _RUN_BITS), lit(_BUCKETS))


def _has_address() -> Column:
    return isnotnull("city") & isnotnull("state") & isnotnull("pincode")


def _address_digest() -> Column:
    """Hash a complete address, so the facts don't need to store its text."""
    address_text = concat_ws(" ", "pincode", octet_length("city"), "city", "state")
    return when(_has_address(), digest(address_text)).alias("address")
