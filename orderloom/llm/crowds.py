"""Detect large, fully connected clusters of near duplicates without pairwise comparisons.

Vectors within half the threshold angle of a centroid are within the full angle of each other. One
cosine similarity per vector therefore verifies every pair in such a cluster, regardless of its size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from orderloom.llm.columns import let
from orderloom.scratch import materialize

# Well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


def find_dense_clusters(
    candidates: DataFrame, group_cols: Sequence[str], threshold: float, folder: str
) -> DataFrame:
    """Return each ``node`` whose ``embedding`` is within half the threshold angle of its group centroid.

    ``partners`` sums the ``copies`` of the cluster's other members; ``leader`` is its lowest node ID.
    """
    normalized = candidates.select(
        "node", "copies", *group_cols, _l2_normalize(col("embedding")).alias("unit")
    )
    normalized = materialize(normalized, folder)
    centroids = (
        normalized.select(*group_cols, posexplode("unit").alias("axis", "value"))
        .groupBy(*group_cols, "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct("axis", "value"))).alias("sums"))
        .select(*group_cols, _l2_normalize(col("sums.value")).alias("centre"))
    )
    is_close = (
        _dot(col("unit"), col("centre")) >= math.sqrt((1 + threshold) / 2) + _MARGIN
    )
    members = normalized.join(materialize(centroids, folder), list(group_cols)).filter(
        is_close
    )
    members = materialize(members.select("node", "copies", *group_cols), folder)
    aggregations = [F.sum("copies").alias("all"), F.min("node").alias("leader")]
    clusters = materialize(members.groupBy(*group_cols).agg(*aggregations), folder)
    match_count = (col("all") - col("copies")).alias("partners")
    return members.join(clusters, list(group_cols)).select(
        "node", match_count, "leader"
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. Returns all nulls if the norm is zero, underflows or overflows."""

    def divide_by_norm(values: Column, squared_norm: Column) -> Column:
        norm = when(squared_norm.between(1e-300, 1e300), sqrt(squared_norm))
        return transform(values, lambda value: value / norm)

    doubles = vector.cast("array<double>")
    return let(
        doubles,
        lambda values: let(_dot(values, values), lambda s: divide_by_norm(values, s)),
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
