"""K-means clustering of profiles with Spark MLlib."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.arrays import densify, flatten, to_list_array
from macropanel.storage.scratch import stage_to_parquet

_MAX_FIT_ATTEMPTS = 10
_MAX_PASSES = 10_000


def cluster_profiles(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add a zero-based ``cluster_id`` and the Euclidean ``distance`` to the cluster centroid.

    Clusters are never empty, so ``num_clusters`` is capped at the number of distinct profiles.
    ``profiles_df`` holds sparse vectors ``(months, weights)`` and is read twice.
    """
    months = profiles_df.select(F.explode("months")).distinct().collect()
    if not months:
        return profiles_df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    axis = np.sort([month for (month,) in months])

    @F.arrow_udf("array<double>")
    def to_dense(months: pa.Array, weights: pa.Array) -> pa.Array:
        matrix, _ = densify(months, weights, axis=axis)
        return to_list_array(matrix.ravel(), np.full(len(matrix), len(axis)))

    points_df = stage_to_parquet(
        profiles_df.withColumn("point", to_dense("months", "weights"))
    )
    assigned_df, centroids = _fit_clusters(
        points_df.withColumn("features", array_to_vector("point")), num_clusters
    )

    @F.arrow_udf("double")
    def distance_to_centroid(point: pa.Array, cluster_id: pa.Array) -> pa.Array:
        offsets = (
            flatten(point).reshape(-1, len(axis)) - centroids[cluster_id.to_numpy()]
        )
        return pa.array(np.linalg.norm(offsets, axis=1))

    distances_df = assigned_df.withColumn(
        "distance", distance_to_centroid("point", "cluster_id")
    )
    return distances_df.drop("point", "features")


def _fit_clusters(
    points_df: DataFrame, num_clusters: int
) -> tuple[DataFrame, np.ndarray]:
    """Return assignments and centroids from the first seed that produces no empty clusters."""
    num_clusters = (
        points_df.select(F.xxhash64("point")).distinct().limit(num_clusters).count()
    )
    for seed in range(_MAX_FIT_ATTEMPTS):
        if num_clusters == 1:
            assigned_df = points_df.withColumn("cluster_id", F.lit(0))
        else:
            kmeans = KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=_MAX_PASSES,
                predictionCol="cluster_id",
            )
            model = kmeans.fit(points_df)
            if model.summary.numIter >= _MAX_PASSES:
                raise ArithmeticError(
                    f"the clusters have not settled after {_MAX_PASSES} passes"
                )
            assigned_df = model.transform(points_df)
        centroids_df = assigned_df.groupBy("cluster_id").agg(
            Summarizer.mean(F.col("features"))
        )
        centroids = dict(centroids_df.collect())
        if len(centroids) == num_clusters:
            return assigned_df, np.array(
                [centroids[cluster_id].toArray() for cluster_id in range(num_clusters)]
            )
    raise RuntimeError(f"no seed gave {num_clusters} non-empty clusters")
