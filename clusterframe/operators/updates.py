"""Single-step model updates, as lazy DataFrames that scan the points once without caching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, sqrt, zip_with

from clusterframe.functions.draws import DEFAULT_SEED, derive_seed, sample_rows
from clusterframe.functions.vectors import vector_mean
from clusterframe.model import Centroids
from clusterframe.operators.aggregates import cluster_stats


def lloyd_step(
    points: DataFrame, centroids: DataFrame | Centroids, features_col: str = "features"
) -> DataFrame:
    """Apply one Lloyd update and return (cluster_id, n, centroid).

    Each centroid becomes the mean of its `n` assigned points; empty clusters are unchanged.
    """
    return cluster_stats(points, centroids, features_col).select(
        "cluster_id",
        "n",
        coalesce(vector_mean("vector_sum", "n"), "centroid").alias("centroid"),
    )


def minibatch_step(
    points: DataFrame,
    state: DataFrame | Centroids,
    fraction: float = 0.1,
    iteration: int = 1,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Apply one mini-batch update and return (cluster_id, n_seen, batch_mean, centroid).

    `state` is a centroid table, optionally with `n_seen` from earlier updates. Each centroid adds
    its batch count to `n_seen`, then moves toward its batch mean at rate 1 / sqrt(n_seen + 1).
    """
    batch = sample_rows(points, id_col, fraction, batch_seed(seed, iteration))
    stats = cluster_stats(batch, state, features_col)
    stats = stats.withColumn("batch_mean", vector_mean("vector_sum", "n"))
    if isinstance(state, DataFrame) and "n_seen" in state.columns:
        prev_counts = state.select("cluster_id", "n_seen")
        stats = stats.join(prev_counts, "cluster_id").withColumn(
            "n", col("n") + col("n_seen")
        )
    damping = sqrt(col("n") + 1)
    updated = zip_with(
        "centroid", "batch_mean", lambda old, mean: old + (mean - old) / damping
    )
    return stats.select(
        "cluster_id",
        col("n").alias("n_seen"),
        "batch_mean",
        coalesce(updated, "centroid").alias("centroid"),
    )


def batch_seed(seed: int, iteration: int) -> int:
    """Derive the batch sampling seed for a 1-based iteration."""
    return derive_seed(seed, "batch", iteration)
