"""Operators that split a large group across tasks, tested on skewed data that forces the split."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from orderloom.models import unusual_orders
from orderloom.operators import baskets, masking
from orderloom.operators.components import connected_components
from orderloom.operators.ordering import (
    CHUNK_COLUMN,
    with_chunk_id,
    with_lag,
    with_prefix_sum,
)
from orderloom.operators.orders import with_document
from orderloom.plans import customers, monitoring, sales
from orderloom.scratch import materialize
from orderloom.streaming import enrichment
from tests.builders import (
    line,
    make_lines_df,
    message,
    order,
    session_setting,
    write_dataset,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plan_definitions import SQL_DEFINITIONS

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write a dataset where one customer has half of all rows and offsets span many blocks."""
    rng = random.Random(1)

    def random_customer_id():
        return rng.choice([7, rng.randrange(40)])

    messages = [
        message(
            order(
                n, random_customer_id(), city=rng.choices(["Elm", "Oak"], [30, 1])[0]
            ),
            seconds=600 * (n // 3 - rng.choice([0, 0, 1, 200])),
            partition=rng.choice([0, 0, 1]),
            offset=(n // 4) * 32_768 + n % 4 + 32_766,
        )
        for n in range(600)
    ]
    lines = [
        line(
            rng.randrange(60),
            random_customer_id(),
            n,
            rng.randrange(9),
            pincode=n % 390,
        )
        for n in range(400)
    ]
    folder = tmp_path_factory.mktemp("skewed")
    return write_dataset(folder, order_messages=messages, stored_order_lines=lines)


@pytest.mark.parametrize(
    "plan",
    [
        customers.customer_address_history,
        customers.customer_value,
        customers.link_customer_accounts,
        customers.stream_customer_sessions,
        monitoring.message_lateness,
        monitoring.offset_gaps,
        sales.frequent_product_sets,
        sales.load_sales_star,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_matches_sql_on_skewed_data(spark, skewed_dir, plan):
    assert_matches_sql(plan(spark, skewed_dir), skewed_dir, SQL_DEFINITIONS[plan])


def test_hot_key_is_distributed_across_chunks(spark):
    df = spark.range(8000).withColumn("customer", greatest("id", lit(4000)))
    sizes = (
        with_chunk_id(df, ["customer", "id"]).groupBy(CHUNK_COLUMN).count().collect()
    )
    assert max(size for _, size in sizes) < 2000


@pytest.mark.parametrize(
    "job",
    [
        unusual_orders.score_orders,
        baskets.product_pairs,
        # Dummy secret, used only in this test.
        lambda lines_df: masking.mask_lines(lines_df, b"secret"),
    ],
    ids=["customer", "product", "place"],
)
def test_skewed_join_key_is_split(spark, splits_a_hot_join, job):
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).otherwise(row_id % 1000)
    constants = {name: lit(value) for name, value in line().items()}
    keys = {"order_id": shiftright(row_id, 1), "customer_id": key, "product_id": key}
    lines_df = spark.range(12_000, numPartitions=4).withColumns(
        constants | keys | {"pincode": key}
    )
    assert splits_a_hot_join(job(lines_df.drop("id")))


def test_enrichment_lookup_splits_skewed_customer(spark, log, splits_a_hot_join):
    log.send(*[message(order(n, n if n % 3 else 7)) for n in range(3000)])
    position_exprs = [
        "partition AS source_partition",
        "offset AS source_offset",
        "offset AS number",
    ]
    orders_df = (
        with_document(log.topic.read())
        .selectExpr(*position_exprs, "document.*")
        .repartition(4)
    )
    facts = enrichment._partition_facts_by_customer(
        enrichment._build_customer_facts(make_lines_df(spark, [line()]))
    )
    assert splits_a_hot_join(enrichment._looked_up(materialize(orders_df), facts))


def test_prefix_sum_crosses_chunk_boundaries(spark):
    amounts = [n * n % 7 for n in range(200)]
    totals_df = with_prefix_sum(spark.range(200), "before", expr("id * id % 7"), ["id"])
    assert_same_rows(totals_df, list(enumerate(accumulate(amounts[:-1], initial=0))))


@pytest.mark.parametrize(
    "rows_per_file", ["0", "7"], ids=["whole chunks", "several files"]
)
@pytest.mark.parametrize(("distinct", "copies"), [(0, 1), (5, 1), (4, 30), (200, 2)])
def test_lag_crosses_chunk_boundaries_with_null_groups_and_duplicates(
    spark, distinct, copies, rows_per_file
):
    numbers_df = spark.range(distinct * copies).selectExpr(f"id div {copies} AS n")
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", rows_per_file):
        lagged_df = with_lag(
            numbers_df.selectExpr("nullif(n % 2, 0) AS g", "n"), "g", ["n"], "n"
        )

    expected = [
        (parity or None, n, previous)
        for parity in (0, 1)
        for previous, n in pairwise(
            [None, *sorted([*range(parity, distinct, 2)] * copies)]
        )
    ]
    assert_same_rows(lagged_df, expected)


def test_lag_distributes_hot_group_across_tasks(spark):
    lagged_df = with_lag(spark.range(8000).withColumn("g", lit(1)), "g", ["id"], "id")
    sizes = lagged_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in sizes) < 4000


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(-100, 200), 300)
    edges = [*pairwise(chain), *[(1000, n) for n in range(900, 1000)], (5000, 5000)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    )

    expected = [(n, -100, 300) for n in chain] + [
        (n, 900, 101) for n in range(900, 1001)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_product_pairs_are_exact_for_large_overlapping_baskets(spark):
    rng = random.Random(3)
    order_baskets = [
        sorted(rng.sample(range(40), n)) for n in [39, 30, 30, 12, 9, 5, 4, 4, 2, 1]
    ]
    lines = [
        line(n, product=product)
        for n, basket in enumerate(order_baskets)
        for product in basket
    ]
    product_counts = Counter(product for basket in order_baskets for product in basket)
    pair_counts = Counter(
        pair for basket in order_baskets for pair in combinations(basket, 2)
    )

    expected = [
        (
            a,
            b,
            count,
            count * len(order_baskets) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(
        baskets.product_pairs(make_lines_df(spark, lines * 2), tile_size=4), expected
    )
