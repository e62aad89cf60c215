"""Net sales in three layers: raw messages, parsed order versions, and sales by day and product.

Each layer is a separate query that streams from the layer upstream. The last one converts each
batch of versions into deltas: the affected orders' new contribution minus their previous one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom import folders
from orderloom.functions.amounts import to_cents, sum_or_zero
from orderloom.functions.messages import message_sort_key
from orderloom.functions.timestamps import DAY, period_number
from orderloom.operators.orders import extract_order_versions
from orderloom.scratch import materialize, temporary_folder
from orderloom.sources.tables import Table
from orderloom.sources.topics import Topic
from orderloom.streaming.following import stream_table
from orderloom.streaming.history import HistoryStore, collect_ticks
from orderloom.streaming.results import ResultTable
from orderloom.streaming.settings import StreamSettings
from orderloom.streaming.sinks import append_stream

# The product id is wrapped in a struct to make the join key null-safe.
_SALES_KEY = ["day_number", "product"]
_MEASURES = ["lines", "orders", "units", "revenue_cents"]

# Past versions are bucketed by ranges of 1,024 order ids, since a batch's ids are mostly adjacent.
_RUN_BITS = 10
_RUNS = 1 << 14
_RUNS_PER_FOLDER = 1 << 8


def start_sales_layers(
    topic: Topic, raw: Table, parsed: Table, sales: Table, settings: StreamSettings
) -> list[StreamingQuery]:
    """Start all three queries. With ``until_caught_up`` they run sequentially."""
    layers = {
        "raw": lambda layer_settings: append_stream(
            topic.stream(), raw, layer_settings
        ),
        "parsed": lambda layer_settings: start_parsing(raw, parsed, layer_settings),
        "sales": lambda layer_settings: start_net_sales(parsed, sales, layer_settings),
    }
    queries = []
    for layer, start_layer in layers.items():
        name = f"{settings.name}_{layer}"
        checkpoint = folders.join(settings.checkpoint, layer)
        queries.append(start_layer(replace(settings, name=name, checkpoint=checkpoint)))
        if settings.until_caught_up:
            queries[-1].awaitTermination()
    return queries


def start_parsing(
    raw: Table, parsed: Table, settings: StreamSettings
) -> StreamingQuery:
    """Parse raw messages and append each order version with its timestamp and log position."""
    return raw.used_by(
        append_stream(
            extract_order_versions(stream_table(raw, settings)), parsed, settings
        )
    )


def start_net_sales(
    parsed: Table, sales: Table, settings: StreamSettings
) -> StreamingQuery:
    """Maintain sales from each order's latest version, attributed to the UTC day of its earliest.

    A new version retracts the previous version's contribution. Rows left with no lines are deleted.
    """
    order_bucket = pmod(shiftright("order_id", _RUN_BITS), lit(_RUNS)).alias("id_run")
    sort_key = message_sort_key().alias("sent")
    versions = stream_table(parsed, settings).select(
        "order_id", order_bucket, sort_key, "line_items"
    )

    def with_batch_id(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.withColumn("batch", lit(batch_id).cast("long"))

    version_history = HistoryStore(
        sales.spark,
        settings,
        with_batch_id(versions, 0).schema,
        "id_run",
        _RUNS_PER_FOLDER,
    )
    delta_history = HistoryStore(
        sales.spark,
        settings,
        _compute_sales_deltas(version_history.read([]), 1).schema,
        "day_number",
        1,
    )
    results = ResultTable(
        sales,
        settings,
        _aggregate_sales_deltas(delta_history.read([])).schema,
        ["day", "product_id"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_folder(sales.spark) as folder:
            new_versions = materialize(with_batch_id(batch, batch_id), folder)
            version_history.add(new_versions, batch_id)
            order_ids = materialize(new_versions.select("order_id").distinct(), folder)
            affected_versions = version_history.read(
                collect_ticks(new_versions, "id_run")
            ).join(order_ids, "order_id", "left_semi")
            retractions = _compute_sales_deltas(
                affected_versions.filter(col("batch") < batch_id), sign=-1
            )
            deltas = materialize(
                _compute_sales_deltas(affected_versions, sign=1).union(retractions),
                folder,
            )
            delta_history.add(deltas, batch_id)
            stored_deltas = delta_history.read(collect_ticks(deltas, "day_number"))
            totals = materialize(
                _aggregate_sales_deltas(
                    stored_deltas.join(deltas, _SALES_KEY, "left_semi")
                ),
                folder,
            )
            results.store(
                totals.filter(col("lines") > 0), batch_id, outdated_keys=totals
            )

    return parsed.used_by(results.start(versions, process_batch))


def _compute_sales_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Compute signed sales per day and product, using only the given order versions."""
    orders = versions.groupBy("order_id").agg(
        period_number(F.min("sent.timestamp"), DAY).alias("day_number"),
        max_by("line_items", "sent").alias("items"),
    )
    measures = [
        count("*"),
        count_distinct("order_id"),
        sum_or_zero("item.order_item_quantity"),
        sum_or_zero(to_cents(col("item.order_item_subtotal"))),
    ]
    return (
        orders.withColumn("item", explode("items"))
        .groupBy("day_number", struct("item.order_item_product_id").alias("product"))
        .agg(
            *(
                (sign * measure).alias(name)
                for name, measure in zip(_MEASURES, measures)
            )
        )
    )


def _aggregate_sales_deltas(deltas: DataFrame) -> DataFrame:
    day = date_from_unix_date(col("day_number").cast("int")).alias("day")
    product = col("product.order_item_product_id").alias("product_id")
    return deltas.groupBy(day, product).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
