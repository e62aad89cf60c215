"""Cluster-based product recommendations.

Customers are clustered by purchase history. A product's score is its purchase rate in the
customer's cluster, smoothed towards its global purchase rate. Since each cluster shares one
ranking, a customer's exact top ten are within its first ``10 + products purchased`` positions, so
the cost scales with the number of purchases rather than customers times products.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from orderloom.operators.ordering import with_prefix_sum
from orderloom.scratch import materialize, temporary_folder

# Hash products to tokens first to bound the size of each customer's collect_set.
_TOKENS_PER_DIMENSION = 16
# Weight of the global popularity prior, as a pseudo-count of cluster members.
_PRIOR_CUSTOMERS = 10


def without_latest_orders(lines: DataFrame) -> DataFrame:
    """Return the training purchases for a backtest, holding out each repeat customer's last order."""
    purchases = lines.select("customer_id", "order_id", "product_id").dropna()
    latest_orders = (
        purchases.groupBy("customer_id")
        .agg(
            F.max("order_id").alias("order_id"), F.min("order_id").alias("first_order")
        )
        .filter(col("first_order") < col("order_id"))
        .drop("first_order")
    )
    return purchases.join(
        materialize(latest_orders), ["customer_id", "order_id"], "left_anti"
    )


def suggest_products(
    purchases: DataFrame,
    top: int = 10,
    num_clusters: int = 24,
    seed: int = 0,
    dimensions: int = 4096,
) -> DataFrame:
    """Recommend the ``top`` products each customer hasn't purchased, with rank and score.

    Products are hashed into feature vectors of size ``dimensions``, used only for clustering.
    """
    interactions = materialize(
        purchases.select("customer_id", "product_id").dropna().distinct()
    )
    if interactions.isEmpty():
        return interactions.selectExpr(
            "customer_id", "1 AS rank", "product_id", "0d AS score"
        )

    with temporary_folder(purchases.sparkSession) as temp_dir:
        buyer_count = count("*").alias("all_buyers")
        popularity = materialize(
            interactions.groupBy("product_id").agg(buyer_count), temp_dir
        )
        num_products = popularity.count()
        assignments = _cluster_customers(
            interactions, num_clusters, seed, dimensions, temp_dir
        )
        scores = _score_products(interactions, assignments, popularity, num_clusters)
        sort_keys = ["group", desc("score"), "product_id"]
        ranking = materialize(
            with_prefix_sum(scores, "place", lit(1), sort_keys, temp_dir)
        )
    # Every cluster ranks all products, so cluster g starts at position g * num_products.
    cluster_offset = col("group").cast("bigint") * num_products
    num_candidates = least(col("owned") + top, lit(num_products))
    positions = sequence(cluster_offset, cluster_offset + num_candidates - 1)
    return (
        assignments.select("customer_id", explode(positions).alias("place"))
        .join(ranking, "place")
        .join(interactions, ["customer_id", "product_id"], "left_anti")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("customer_id").orderBy("place")),
        )
        .filter(col("rank") <= top)
        .select("customer_id", "rank", "product_id", "score")
    )


def _cluster_customers(
    interactions: DataFrame,
    num_clusters: int,
    seed: int,
    dimensions: int,
    temp_dir: str,
) -> DataFrame:
    token = pmod(xxhash64("product_id"), dimensions * _TOKENS_PER_DIMENSION)
    customer_tokens = interactions.groupBy("customer_id").agg(
        count("*").alias("owned"),
        collect_set(token).alias("tokens"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=dimensions, binary=True
    )
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        maxIter=12,
        seed=seed,
        predictionCol="group",
    )
    vectors = hashing_tf.transform(materialize(customer_tokens, temp_dir))
    # k-means fails when there is only one distinct point.
    if vectors.agg(F.min(F.hash("features")) == F.max(F.hash("features"))).first()[0]:
        assignments = vectors.withColumn("group", lit(0))
    else:
        assignments = kmeans.fit(vectors).transform(vectors)
    return materialize(assignments.select("customer_id", "owned", "group"))


def _score_products(
    interactions: DataFrame,
    assignments: DataFrame,
    popularity: DataFrame,
    num_clusters: int,
) -> DataFrame:
    cluster_sizes = dict(assignments.groupBy("group").count().collect())
    size_array = lit(
        [float(cluster_sizes.get(cluster, 0)) for cluster in range(num_clusters)]
    )
    buyer_counts = (
        interactions.join(assignments, "customer_id")
        .groupBy("group", "product_id")
        .agg(count("*").alias("buyers"))
    )
    prior = _PRIOR_CUSTOMERS * col("all_buyers") / sum(cluster_sizes.values())
    score = (coalesce("buyers", lit(0)) + prior) / (col("size") + _PRIOR_CUSTOMERS)
    return (
        popularity.select("*", posexplode(size_array).alias("group", "size"))
        .join(buyer_counts, ["group", "product_id"], "left")
        .select("group", "product_id", score.alias("score"))
    )
