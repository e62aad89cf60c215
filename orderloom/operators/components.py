"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the node with the lowest hash in its neighbourhood as its
leader, and the edges are remapped to those leaders. For any topology, this removes a constant
fraction of the nodes on average, so even a long chain converges in O(log n) iterations. No
component is ever collected on a single machine, and each iteration is materialized to the shared
folder, so losing an executor only requires rerunning its own tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from orderloom.scratch import materialize, temporary_folder


def connected_components(edges: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Return the ``component`` (minimum node id) and its ``size`` for each non-isolated ``node``.

    ``edges`` has bigint columns ``a`` and ``b``. Direction, duplicate edges and self-loops are
    ignored. The result is materialized under ``parent_dir``, or in the shared folder by default.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        edges = materialize(_normalize_edges(edges), temp_dir)
        leader_mappings = []
        while not leader_mappings or not edges.isEmpty():
            leaders = materialize(
                _elect_leaders(edges, seed=len(leader_mappings)), temp_dir
            )
            edges = materialize(_contract_edges(edges, leaders), temp_dir)
            leader_mappings.append(leaders)

        labels = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            labels = leaders.join(
                labels.toDF("leader", "later"), "leader", "left"
            ).select("node", coalesce("later", "leader").alias("leader"))
        labels = materialize(labels, temp_dir)
        components = labels.groupBy("leader").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        node_components = labels.join(materialize(components, temp_dir), "leader").drop(
            "leader"
        )
        return materialize(node_components, parent_dir)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_column: str) -> Column:
        return xxhash64(lit(seed), node_column)

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(min_by("candidate", hash_node("candidate")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return _normalize_edges(
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
    )
