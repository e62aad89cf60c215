"""Customer segmentation by order frequency, product variety and revenue."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from orderloom.operators.customers import build_purchase_profiles
from orderloom.scratch import materialize, temporary_folder

_FEATURE_COLUMNS = ["orders", "products", "revenue"]


def spending_segments(
    lines: DataFrame, segments: int = 5, num_inits: int = 4, cell: float = 0.02
) -> DataFrame:
    """Return each customer's orders, products, revenue and ``segment``; higher segments spend more.

    Segments are k-means clusters of the three log-transformed, standardized features. Centroids are
    fitted on a fine grid of weighted means, whose size barely grows with the number of customers,
    so multiple random initializations are cheap. Each customer is then assigned to the nearest
    centroid. ``cell`` is the grid cell width, in standard deviations.
    """
    profiles = materialize(
        build_purchase_profiles(lines).select("customer_id", *_FEATURE_COLUMNS)
    )
    features = _standardize_features(profiles)
    grid = profiles.groupBy(
        array(*[floor(col / cell) for col in features]).alias("cell")
    ).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("weight"),
    )
    with temporary_folder(lines.sparkSession) as temp_dir:
        cells = materialize(grid, temp_dir)
        if cells.count() < 2:
            return profiles.withColumn("segment", lit(0))
        centroids = sorted(
            _fit_best_kmeans(cells, segments, num_inits).clusterCenters(),
            key=lambda c: c[-1],
        )
    distances = array(
        *[_squared_distance(features, centroid) for centroid in centroids]
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def _squared_distance(features: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum(
        (col - float(coord)) ** 2 for col, coord in zip(features, centroid, strict=True)
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    log_features = [log1p(greatest(name, lit(0))) for name in _FEATURE_COLUMNS]
    moments = profiles.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    return [
        (col - mean) / stddev if stddev and stddev > 1e-12 else col * 0
        for col, (mean, stddev) in zip(log_features, moments, strict=True)
    ]


def _fit_best_kmeans(cells: DataFrame, segments: int, num_inits: int) -> KMeansModel:
    @inheritable_thread_target(cells.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, weightCol="weight", maxIter=100, tol=2e-3, seed=seed
        ).fit(cells)

    with ThreadPoolExecutor(num_inits) as pool:
        return min(
            pool.map(fit, range(num_inits)),
            key=lambda model: model.summary.trainingCost,
        )
