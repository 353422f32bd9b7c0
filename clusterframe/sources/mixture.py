"""Synthetic Gaussian mixtures with known centres, for testing clustering against ground truth."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, transform

from clusterframe.errors import require
from clusterframe.functions.draws import DEFAULT_SEED, derive_seed, normal_vector
from clusterframe.functions.vectors import vector_by_axis
from clusterframe.operators import scaling
from clusterframe.sources.small import broadcast_if_small

# Target 128 MB of generated coordinates per task.
_VALUES_PER_TASK = 16 << 20


class Mixture(NamedTuple):
    """Generated `points` (id, label, features) and their true `centres` (cluster_id, centroid)."""

    points: DataFrame
    centres: DataFrame

    def points_with_centres(self) -> DataFrame:
        """Join each point to the `centre` of the component it was sampled from."""
        centres = self.centres.selectExpr(
            "int(cluster_id) AS label", "centroid AS centre"
        )
        return self.points.join(broadcast_if_small(centres), "label")


def gaussian_mixture(
    spark: SparkSession,
    n_per_cluster: int = 50,
    k: int = 10,
    dim: int = 15,
    variance: float = 10.0,
    standardize: bool = True,
    seed: int = DEFAULT_SEED,
) -> Mixture:
    """Sample `k` centres from N(0, variance * I) and `n_per_cluster` points from N(centre, I).

    If `standardize` is set, both are transformed by a scaler fitted on the points. Points are
    derived from their ids without a shuffle, so generation scales to any table size.
    """
    require(
        n_per_cluster >= 0 and k > 0 and dim > 0,
        "a mixture needs centres and dimensions",
    )
    require(variance >= 0, "variance cannot be negative")
    normal_samples = normal_vector("id", dim, derive_seed(seed, "centres"))
    centres = spark.range(k).select(
        col("id").alias("cluster_id"),
        transform(normal_samples, lambda x: x * math.sqrt(variance)).alias("centroid"),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        k * n_per_cluster * dim // _VALUES_PER_TASK,
    )
    noise = spark.range(0, k * n_per_cluster, numPartitions=num_partitions).select(
        "id",
        expr(f"int(id div {max(n_per_cluster, 1)})").alias("label"),
        normal_vector("id", dim, derive_seed(seed, "noise")).alias("noise"),
    )
    features = vector_by_axis(
        dim, lambda axis: f"centre[{axis}] + noise[{axis}]"
    ).alias("features")
    points = (
        Mixture(noise, centres).points_with_centres().select("id", "label", features)
    )
    if not standardize:
        return Mixture(points, centres)
    scaler = scaling.Scaler.of(scaling.fit_scaler(points))
    return Mixture(
        scaling.standardize(points, scaler),
        scaling.standardize(centres, scaler, "centroid"),
    )
