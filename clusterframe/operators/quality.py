"""Clustering quality metrics: agreement with ground-truth labels and silhouette scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    log,
    min_by,
    posexplode,
    row_number,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from clusterframe.functions.arrays import nondeterministic_arrow_udf, to_matrix
from clusterframe.functions.distances import NearestSearch, paired_dist2
from clusterframe.functions.vectors import collect_vector
from clusterframe.model import Centroids, centroid_frame, held_if_small
from clusterframe.operators.ordering import spread
from clusterframe.operators.scoring import MATCH_SCHEMA, assign_clusters, table_slices
from clusterframe.sources.scratch import checkpoint_dataframe

# The match fields come first, so the minimum struct is the one for the point's assigned cluster.
_SILHOUETTE_STATS_SCHEMA = StructType(
    [
        *MATCH_SCHEMA,
        StructField("has_company", BooleanType()),
        *(StructField(name, DoubleType()) for name in ("within", "between", "closest")),
    ]
)


def cluster_label_counts(assignments: DataFrame, label_col: str = "label") -> DataFrame:
    """Return (cluster_id, label, n, cluster_share, label_share), treating null as a separate label."""
    counts = assignments.groupBy("cluster_id", label_col).agg(count("*").alias("n"))
    return counts.withColumns(
        {
            "cluster_share": col("n")
            / F.sum("n").over(Window.partitionBy("cluster_id")),
            "label_share": col("n") / F.sum("n").over(Window.partitionBy(label_col)),
        }
    )


def majority_labels(assignments: DataFrame, label_col: str = "label") -> DataFrame:
    """Return each cluster's most frequent non-null label, breaking ties by the smallest label."""
    counts = (
        assignments.filter(col(label_col).isNotNull())
        .groupBy("cluster_id", label_col)
        .count()
    )
    majority_label = min_by(label_col, struct(-col("count"), label_col))
    return counts.groupBy("cluster_id").agg(majority_label.alias(label_col))


def label_agreement(assignments: DataFrame, label_col: str = "label") -> DataFrame:
    """Return one row with `purity` and `nmi` (normalized mutual information) for labelled records.

    Mutual information is normalized by the mean of the two entropies; `nmi` is 1 if both are 0.
    """
    counts = cluster_label_counts(
        assignments.filter(col(label_col).isNotNull()), label_col
    )
    rank = row_number().over(Window.partitionBy("cluster_id").orderBy(desc("n")))
    n, total = col("n"), F.sum("n")

    def entropy(group_size: Column) -> Column:
        return log(total) - F.sum(n * log(group_size)) / total

    entropy_sum = entropy(n / col("cluster_share")) + entropy(n / col("label_share"))
    nmi = when(count("*") == 1, 1.0).otherwise(
        2 * (entropy_sum - entropy(n)) / entropy_sum
    )
    return counts.withColumn("_majority", when(rank == 1, n)).agg(
        (F.sum("_majority") / total).alias("purity"), nmi.alias("nmi")
    )


def cluster_silhouette(
    points: DataFrame, centroids: DataFrame | Centroids, features_col: str = "features"
) -> DataFrame:
    """Return (cluster_id, n, silhouette) for each non-empty cluster, using squared distances.

    A point's mean squared distance to the members of a cluster equals its squared distance to
    their mean plus their variance. Two scans therefore give the exact score without computing
    pairwise distances.
    """
    model = held_if_small(centroids)
    points = points.select(features_col)
    model_df = centroid_frame(points.sparkSession, model)
    clusters = checkpoint_dataframe(
        _cluster_moments(points, model, features_col).join(model_df, "cluster_id")
    )
    if clusters.isEmpty():
        return points.sparkSession.createDataFrame(
            [], "cluster_id long, n long, silhouette double"
        )
    for chunk_idx, chunk in enumerate(table_slices(clusters)):
        stats = _compute_silhouette_stats(chunk.sort_by("cluster_id"), features_col)
        if chunk_idx:
            points = checkpoint_dataframe(points).withColumn("new", stats)
            points = points.select(
                features_col, _merge_silhouette_stats("point", "new").alias("point")
            )
        else:
            points = spread(points).withColumn("point", stats)

    denominator = greatest("within", "between")
    is_defined = col("has_company") & (denominator > 0) & (denominator < float("inf"))
    score = when(is_defined, (col("between") - col("within")) / denominator).otherwise(
        0.0
    )
    by_cluster = points.select("point.*").groupBy("cluster_id")
    return by_cluster.agg(count("*").alias("n"), avg(score).alias("silhouette"))


def _compute_silhouette_stats(clusters: pa.Table, features_col: str) -> Column:
    """Assign each point to one of `clusters` and compute its silhouette statistics.

    These include the mean squared distance to the assigned cluster (`within`), the nearest other
    cluster (`between`) and the nearest cluster overall (`closest`).
    """
    ids, sizes, variances = (
        clusters[name].to_numpy() for name in ("cluster_id", "n", "variance")
    )
    means = to_matrix(clusters["mean"])
    search = NearestSearch(to_matrix(clusters["centroid"]))
    field_names = _SILHOUETTE_STATS_SCHEMA.names

    @nondeterministic_arrow_udf(_SILHOUETTE_STATS_SCHEMA)
    def compute_batch_stats(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        assigned_idx, dist2 = search(matrix)
        num_others = sizes[assigned_idx] - 1
        mean_dist2 = paired_dist2(matrix, means[assigned_idx]) + variances[assigned_idx]
        between = np.full(len(assigned_idx), np.inf)
        for idx, (mean, variance) in enumerate(zip(means, variances)):
            np.minimum(
                between,
                paired_dist2(matrix, mean) + variance,
                between,
                where=assigned_idx != idx,
            )
        within = mean_dist2 * (1 + 1 / num_others.clip(1))
        closest = np.minimum(mean_dist2, between)
        columns = [dist2, ids[assigned_idx], num_others > 0, within, between, closest]
        return pa.StructArray.from_arrays(columns, field_names)

    return compute_batch_stats(features_col)


def _merge_silhouette_stats(left_col: str, right_col: str) -> Column:
    """Merge a point's silhouette statistics from two sets of clusters."""
    assigned = least(left_col, right_col)
    other = greatest(left_col, right_col)
    merged = assigned.withField("between", least(assigned["between"], other["closest"]))
    return merged.withField("closest", least(assigned["closest"], other["closest"]))


def _cluster_moments(
    points: DataFrame, model: DataFrame | Centroids, features_col: str
) -> DataFrame:
    """Compute the size, mean vector and total variance of each cluster."""
    return (
        assign_clusters(points, model, features_col)
        .select("cluster_id", posexplode(features_col).alias("dim", "value"))
        .groupBy("cluster_id", "dim")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
        .groupBy("cluster_id")
        .agg(
            F.max("n").alias("n"),
            collect_vector("mean").alias("mean"),
            F.sum("variance").alias("variance"),
        )
    )
