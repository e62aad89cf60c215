"""Group duplicates into connected components from the edges that tasks emit."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from orderloom.operators.components import connected_components
from orderloom.scratch import materialize


def local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's connected component, given the edges ``left``-``right``.

    An edge from each node to its root preserves connectivity, so a task emits one row per node
    regardless of how many pairs it finds.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame, folder: str) -> DataFrame:
    """Add ``component_id``, the lowest ``first_id`` in the connected component of each ``node``.

    ``edges`` has the endpoint columns ``a`` and ``b``. Also adds ``component``, which distinguishes
    components even when IDs are null or duplicated. The result is backed by files under ``folder``.
    """
    components = connected_components(edges, folder).select("node", "component")
    members = nodes.join(components, "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), folder
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return members.join(materialize(component_ids, folder), "component")
