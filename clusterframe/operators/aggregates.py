"""Aggregate metrics per model, per cluster and per class.

Each aggregation takes one scan. Spark partially aggregates within every task, so only k rows per
task are shuffled, regardless of skew in cluster sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, raise_error, when

from clusterframe.errors import require
from clusterframe.functions.vectors import vector_mean, vector_sum
from clusterframe.model import (
    Centroids,
    centroid_frame,
    held_if_small,
    model_dim,
    vector_dim,
)
from clusterframe.operators.ordering import rank_rows
from clusterframe.operators.scoring import assign_clusters


def clustering_cost(
    points: DataFrame, centroids: DataFrame | Centroids, features_col: str = "features"
) -> DataFrame:
    """Return one row: point count `n`, sum of squared distances `total_cost` and mean `cost`."""
    count = F.count("*")
    n = when(count > 0, count).otherwise(
        raise_error("there are no valid points to score")
    )
    return assign_clusters(points, centroids, features_col).agg(
        n.alias("n"),
        F.sum("dist2").alias("total_cost"),
        (F.sum("dist2") / n).alias("cost"),
    )


def cluster_sizes(
    points: DataFrame, centroids: DataFrame | Centroids, features_col: str = "features"
) -> DataFrame:
    """Return (cluster_id, n) for every centroid, with n = 0 for empty clusters."""
    return cluster_costs(points, centroids, features_col).select("cluster_id", "n")


def cluster_costs(
    points: DataFrame, centroids: DataFrame | Centroids, features_col: str = "features"
) -> DataFrame:
    """Return (cluster_id, centroid, n, total_cost) for every centroid."""
    grouped = assign_clusters(points, centroids, features_col).groupBy("cluster_id")
    return _join_centroid_totals(centroids, grouped.agg(*_count_and_cost()))


def cluster_stats(
    points: DataFrame, centroids: DataFrame | Centroids, features_col: str = "features"
) -> DataFrame:
    """Return `cluster_costs` plus the per-cluster `vector_sum` needed for centroid updates."""
    dim = model_dim(centroids)
    totals = (
        assign_clusters(points, centroids, features_col)
        .groupBy("cluster_id")
        .agg(*_count_and_cost(), vector_sum(features_col, dim).alias("vector_sum"))
    )
    return _join_centroid_totals(centroids, totals).withColumn(
        "vector_sum", coalesce("vector_sum", array_repeat(lit(0.0), dim))
    )


def label_centroids(
    points: DataFrame, label_col: str = "label", features_col: str = "features"
) -> DataFrame:
    """Return the mean vector of each non-null label as (cluster_id, label, n, centroid).

    Cluster ids follow label order. The means are ranked without being collected to the driver, so
    any number of labels is supported.
    """
    sum_expr = vector_sum(features_col, vector_dim(points, features_col))
    means = (
        points.filter(col(label_col).isNotNull())
        .groupBy(col(label_col).alias("label"))
        .agg(F.count("*").alias("n"), sum_expr.alias("vector_sum"))
        .select("label", "n", vector_mean("vector_sum", "n").alias("centroid"))
    )
    return rank_rows(means, "label", "cluster_id").select(
        "cluster_id", "label", "n", "centroid"
    )


def baseline_cost(
    points: DataFrame,
    label_col: str | None = None,
    centres: DataFrame | Centroids | None = None,
    features_col: str = "features",
) -> DataFrame:
    """Return the ground-truth (k, n, true_cost), using `centres` or the means per `label_col`.

    Each point is scored against its nearest centre, which may belong to a different class.
    """
    require(
        (label_col is None) != (centres is None), "give either label_col or centres"
    )
    if label_col:
        centres = label_centroids(points, label_col, features_col)
    true_centroids = held_if_small(centres)
    k = (
        true_centroids.k
        if isinstance(true_centroids, Centroids)
        else true_centroids.count()
    )
    return clustering_cost(points, true_centroids, features_col).select(
        lit(k).alias("k"), "n", col("cost").alias("true_cost")
    )


def _count_and_cost() -> tuple[Column, Column]:
    return F.count("*").alias("n"), F.sum("dist2").alias("total_cost")


def _join_centroid_totals(
    centroids: DataFrame | Centroids, totals: DataFrame
) -> DataFrame:
    centroids_df = centroid_frame(totals.sparkSession, centroids).select(
        "cluster_id", "centroid"
    )
    return centroids_df.join(totals, "cluster_id", "left").fillna(
        0, ["n", "total_cost"]
    )
