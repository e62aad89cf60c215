"""Market basket analysis. A basket is the set of distinct products in an order."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.scratch import materialize, temporary_folder

_PAIR_COLUMNS = ["product_a", "product_b"]


def product_pairs(lines: DataFrame, tile_size: int = 64) -> DataFrame:
    """Return the exact count and lift of each product pair that occurs in at least two baskets.

    Pairs are aggregated map-side, so only per-pair counts are shuffled. Two optimizations limit
    the quadratic pair explosion for very large baskets:

    * A qualifying pair occurs in at least two baskets, so it is still found if each product is
      excluded from its largest basket. That basket is probed afterwards, only for pairs found
      elsewhere. The largest basket overall is never expanded, and the second largest only where
      it overlaps the first.
    * The remainder of a large basket is split into tiles of about ``tile_size`` products, and the
      tile pairs are distributed across the cluster.
    """
    basket_items = materialize(_distinct_basket_items(lines))
    with temporary_folder(lines.sparkSession) as temp_dir:
        basket_sizes = materialize(
            basket_items.groupBy("order_id").agg(count("*").alias("size")), temp_dir
        )
        large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
        basket_count = basket_sizes.count()
    items_with_size = basket_items.join(large_baskets, "order_id", "left")
    is_large = col("size").isNotNull()
    product_stats = materialize(
        items_with_size.groupBy("product_id").agg(
            count("*").alias("baskets"),
            F.max(when(is_large, struct("size", "order_id"))).alias("largest"),
        )
    )

    items_to_pair = items_with_size.join(product_stats, "product_id").filter(
        (col("baskets") > 1) & ~col("order_id").eqNullSafe(col("largest.order_id"))
    )
    pair_counts = (
        _count_pairs(items_to_pair, tile_size)
        .join(product_stats.toDF("product_a", "baskets_a", "largest_a"), "product_a")
        .join(product_stats.toDF("product_b", "baskets_b", "largest_b"), "product_b")
    )
    # Of the two excluded baskets, only the smaller can contain both products.
    a_is_smaller = col("largest_a") <= col("largest_b")
    probed_pairs = pair_counts.withColumns(
        {
            "order_id": least("largest_a", "largest_b")["order_id"],
            "product_id": when(a_is_smaller, col("product_b")).when(
                ~a_is_smaller, col("product_a")
            ),
        }
    ).join(
        basket_items.join(large_baskets, "order_id"), ["order_id", "product_id"], "left"
    )

    order_count = col("counted") + is_large.cast("int")
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = order_count.cast("double") * basket_count / lift_denominator
    return probed_pairs.filter(order_count > 1).select(
        *_PAIR_COLUMNS, order_count.alias("orders"), lift.alias("lift")
    )


def frequent_sets(
    lines: DataFrame, min_orders: int = 5, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of any size whose support meets both ``min_orders`` and ``min_share``.

    Itemsets are extended by one product per iteration, as in Eclat. Each row holds a frequent
    itemset from a basket (``products``) and the basket's subsequent products that each keep it
    frequent (``candidates``), so infrequent products and combinations are never expanded. Unlike
    FP-growth, which builds one in-memory tree from all baskets containing a product, each task
    needs only its own rows. Row size is bounded by the number of frequent products, which is at
    most the mean basket size divided by ``min_share``.
    """
    with temporary_folder(lines.sparkSession) as temp_dir:
        basket_items = materialize(_distinct_basket_items(lines), temp_dir)
        basket_count = basket_items.select("order_id").distinct().count()
        is_frequent = col("orders") >= max(
            min_orders, math.ceil(min_share * basket_count)
        )
        frequent_items = materialize(
            basket_items.groupBy("product_id")
            .agg(count("*").alias("orders"))
            .filter(is_frequent)
        )
        itemsets_by_size = [
            frequent_items.select(array("product_id").alias("products"), "orders")
        ]
        active_baskets = (
            basket_items.join(frequent_items, "product_id", "left_semi")
            .groupBy("order_id")
            .agg(sort_array(collect_list("product_id")).alias("candidates"))
            .withColumns({"products": array().cast("array<bigint>"), "orders": lit(1)})
        )
        while True:
            extended = _extend_itemsets(
                materialize(_prune_and_merge_baskets(active_baskets), temp_dir)
            )
            extensions = materialize(
                extended.withColumn("product_id", explode("candidates"))
                .groupBy("products", "product_id")
                .agg(F.sum("orders").alias("orders"))
                .filter(is_frequent)
            )
            if extensions.isEmpty():
                break
            itemsets_by_size.append(
                extensions.select(_append_product().alias("products"), "orders")
            )
            next_candidates = extensions.groupBy("products").agg(
                collect_list("product_id").alias("next")
            )
            active_baskets = extended.join(
                materialize(next_candidates, temp_dir), "products"
            ).withColumn("candidates", array_intersect("candidates", "next"))
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        "products", size("products").alias("set_size"), "orders"
    )


def _distinct_basket_items(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "product_id").dropna().distinct()


def _count_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurring product pairs. The input ``size`` is null except for large baskets."""
    tiles = (
        basket_items.withColumn(
            "tiles", coalesce(ceil(col("size") / tile_size), lit(1))
        )
        .groupBy(
            "order_id", "tiles", pmod(xxhash64("product_id"), "tiles").alias("tile")
        )
        .agg(sort_array(collect_list("product_id")).alias("products"))
    )
    intra_tile_pairs = tiles.select(
        "products", posexplode("products").alias("place", "one")
    ).select("one", explode(_slice_after_position("products")).alias("other"))
    split_basket_tiles = tiles.filter(col("tiles") > 1)
    later_tile = explode(sequence(col("tile") + 1, col("tiles") - 1))
    cross_tile_pairs = (
        split_basket_tiles.filter(col("tile") + 1 < col("tiles"))
        .select("order_id", col("products").alias("earlier"), later_tile.alias("tile"))
        .join(split_basket_tiles.hint("merge"), ["order_id", "tile"])
        .select("products", explode("earlier").alias("one"))
        .select("one", explode("products").alias("other"))
    )
    return (
        intra_tile_pairs.unionByName(cross_tile_pairs)
        .select(least("one", "other"), greatest("one", "other"))
        .toDF(*_PAIR_COLUMNS)
        .groupBy(_PAIR_COLUMNS)
        .agg(count("*").alias("counted"))
    )


def _prune_and_merge_baskets(active_baskets: DataFrame) -> DataFrame:
    """Drop rows that cannot yield a larger itemset and merge duplicates to avoid repeated work."""
    return (
        active_baskets.filter(size("candidates") > 1)
        .groupBy("products", "candidates")
        .agg(F.sum("orders").alias("orders"))
    )


def _extend_itemsets(active_baskets: DataFrame) -> DataFrame:
    return active_baskets.select(
        "*", posexplode("candidates").alias("place", "product_id")
    ).select(
        _append_product().alias("products"),
        _slice_after_position("candidates").alias("candidates"),
        "orders",
    )


def _append_product() -> Column:
    return concat("products", array("product_id"))


def _slice_after_position(array_column: str) -> Column:
    return F.slice(array_column, col("place") + 2, size(array_column))
