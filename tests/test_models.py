"""Model tests: accuracy on held-out data, no data leakage, and handling of degenerate input."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from orderloom.models import demand, repeat_orders, segments, unusual_orders
from orderloom.plans import customers, sales
from orderloom.plans.documents_sql import DISTINCT_LINES, PARSED_TOPIC, REVENUE
from tests.builders import line, make_lines_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

MIN_CUSTOMERS = 500


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dir
):
    sql = """SELECT customer_id, product_id,
               order_id = max(order_id) OVER own AND order_id > min(order_id) OVER own
        FROM stored_order_lines
        WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
        WINDOW own AS (PARTITION BY customer_id)"""
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    for customer, product, is_held_out in collect_sorted_rows(run_sql(data_dir, sql)):
        (held_out if is_held_out else purchased)[customer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    recommendations = defaultdict(list)
    for row in sorted(customers.recommend_products(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)

    assert recommendations.keys() <= purchased.keys()
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, products in purchased.items():
        rows, candidates = recommendations[customer], [
            p for p in best_sellers if p not in products
        ]
        recommended_ids = {row.product_id for row in rows}
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended_ids) == len(rows) and recommended_ids <= set(candidates)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product_id))
        hits += not recommended_ids.isdisjoint(held_out.get(customer, ()))
        baseline_hits += not set(candidates[:10]).isdisjoint(held_out.get(customer, ()))
    if len(held_out) >= MIN_CUSTOMERS:
        assert hits >= 1.5 * baseline_hits


def test_segment_quality_is_close_to_reference_k_means(spark, data_dir):
    sql = f"""WITH {DISTINCT_LINES}
        SELECT customer_id, count(DISTINCT order_id), count(DISTINCT product_id), {REVENUE}
        FROM distinct_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    result = customers.segment_customers(spark, data_dir).collect()

    assert_same_rows([row[:4] for row in result], run_sql(data_dir, sql))
    labels = np.array([row.segment for row in result])
    assert set(labels) <= set(range(5))
    if len(result) >= MIN_CUSTOMERS:
        points = np.log1p(np.maximum([row[1:4] for row in result], 0))
        points = (points - points.mean(0)) / points.std(0)
        distances = _squared_distances_to_centroids(points, labels)
        assert set(labels) == set(range(5))
        assert np.mean(distances.argmin(1) == labels) >= 0.98
        best_cost = min(_converged_cost(points, seed) for seed in range(10))
        assert distances[np.arange(len(labels)), labels].sum() <= 1.15 * best_cost


def test_identical_customers_share_one_segment(spark):
    lines_df = make_lines_df(
        spark, [line(order_id=n, customer=n, price=0.1) for n in range(9)]
    )
    assert {row.segment for row in segments.spending_segments(lines_df).collect()} == {
        0
    }


def test_repeat_order_probabilities_meet_auc_and_brier_score_thresholds(
    spark, data_dir
):
    sql = f"""WITH {PARSED_TOPIC}, seen AS (
            SELECT customer_id, day > max(day) OVER () - 7 AS in_last_week
            FROM parsed WHERE customer_id IS NOT NULL)
        SELECT customer_id, bool_or(in_last_week) FROM seen
        GROUP BY customer_id HAVING NOT bool_and(in_last_week)"""
    result = customers.predict_repeat_orders(spark, data_dir).collect()

    assert_same_rows(
        [(r.customer_id, r.ordered_again) for r in result], run_sql(data_dir, sql)
    )
    assert all(0 <= row.probability <= 1 for row in result)
    if len(result) >= MIN_CUSTOMERS:
        probabilities = np.array([row.probability for row in result])
        labels = np.array([row.ordered_again for row in result])
        roc_auc = (
            np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
        ) / 2
        assert roc_auc >= 0.74
        assert np.mean((probabilities - labels) ** 2) < 0.9 * labels.var()


def test_repeat_order_probabilities_have_no_leakage_from_target_week(spark):
    days_df = (
        spark.range(3000)
        .selectExpr("pmod(hash(id), 300) customer_id", "id % 28 day")
        .distinct()
    )

    def predict(history_df):
        return repeat_orders.predict_week(history_df, 0, 21).drop("ordered_again")

    assert_same_rows(predict(days_df), predict(days_df.filter("day < 21")))


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    sql = f"""WITH {PARSED_TOPIC} SELECT product_id, day, sum(quantity)::BIGINT
        FROM parsed_lines WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL"""
    units_sold = Counter(
        {
            (product, day): n
            for product, day, n in collect_sorted_rows(run_sql(data_dir, sql))
        }
    )
    last_day = max((day for _, day in units_sold), default=datetime.date.max)
    test_days = [last_day - datetime.timedelta(days_ago) for days_ago in range(7)]
    train_products = {product for product, day in units_sold if day < min(test_days)}
    result = sales.forecast_product_demand(spark, data_dir).collect()

    expected = [
        (product, day, units_sold[product, day])
        for product in train_products
        for day in test_days
    ]
    assert_same_rows([(r.product_id, r.day, r.actual_units) for r in result], expected)
    assert all(0 <= row.forecast_units < math.inf for row in result)
    if units_sold.total() >= 10_000:
        baseline = [
            units_sold[r.product_id, r.day - datetime.timedelta(7)] for r in result
        ]
        actual = np.array([row.actual_units for row in result])
        squared_error = np.sum(([row.forecast_units for row in result] - actual) ** 2)
        assert squared_error <= 0.6 * np.sum((baseline - actual) ** 2)


def test_demand_forecast_follows_weekly_seasonality_without_leakage(spark):
    start = datetime.date(2025, 3, 3)
    sales_df = spark.range(28).select(
        lit(5).alias("product_id"),
        date_add(lit(start), col("id").cast("int")).alias("day"),
        expr("if(id < 21, 1 + id % 7, 1000)").alias("units"),
    )
    forecast = sorted(
        demand.forecast_week(sales_df, start + datetime.timedelta(21)).collect()
    )
    assert [row.forecast_units for row in forecast] == pytest.approx(
        [1, 2, 3, 4, 5, 6, 7]
    )


def test_every_order_gets_a_finite_score_and_few_are_flagged(spark, data_dir):
    sql = """SELECT DISTINCT customer_id, order_id FROM stored_order_lines
        WHERE customer_id IS NOT NULL AND order_id IS NOT NULL"""
    result = sales.flag_unusual_orders(spark, data_dir).collect()

    assert_same_rows(
        [(row.customer_id, row.order_id) for row in result], run_sql(data_dir, sql)
    )
    assert all(math.isfinite(row.score) for row in result)
    assert sum(row.unusual for row in result) <= 0.02 * len(result)


def test_flags_injected_anomalies_but_not_regular_wholesale_orders(spark):
    normal_lines = [
        line(
            customer * 100 + n,
            customer,
            product=n % 3,
            quantity=1 + n % 2,
            price=10 + n % 3,
        )
        for customer in range(1, 30)
        for n in range(12)
    ]
    wholesale_lines = [line(9000 + n, 90, quantity=60 + n, price=11) for n in range(12)]
    anomalous_lines = [
        line(1, 1, product=0, quantity=60, price=11),
        line(2, 2, product=0, price=900),
        *[line(3, 3, item_id=p, product=50 + p, price=11) for p in range(2)],
    ]
    scored_df = unusual_orders.score_orders(
        make_lines_df(spark, normal_lines + wholesale_lines + anomalous_lines)
    )

    flagged = dict(scored_df.filter("unusual").select("order_id", "reason").collect())
    assert flagged == {1: "size", 2: "price", 3: "novelty"}


def _squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(2)


def _converged_cost(points, seed):
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < 5:
        min_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    while True:
        distances = _squared_distances_to_centroids(points, labels)
        if np.array_equal(distances.argmin(1), labels):
            return distances.min(1).sum()
        labels = distances.argmin(1)
