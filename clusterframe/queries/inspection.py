"""Cluster profiling and quality evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession

from clusterframe.model import DEFAULT_MAX_ITERATIONS
from clusterframe.operators import inspection, quality
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.scoring import assign_clusters
from clusterframe.operators.training import LloydRun, train
from clusterframe.operators.validation import is_complete
from clusterframe.queries import inputs
from clusterframe.sources.schemas import CONNECTION_FEATURES, CONNECTION_NUMERIC_COLS
from clusterframe.sources.scratch import checkpoint_dataframe


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train k-means from the class means and return the label distribution of each cluster."""
    archive = inputs.archive(spark, data_dir)
    with PointBlocks.pack(archive.points, keep=["label"]) as blocks:
        [fit] = train(blocks, [LloydRun(archive.class_means, DEFAULT_MAX_ITERATIONS)])
        return checkpoint_dataframe(
            quality.cluster_label_counts(blocks.assign(fit.centroids))
        )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cluster's traffic with summary statistics of the unscaled numeric features."""
    return inspection.cluster_profiles(
        _assign_to_class_means(spark, data_dir), CONNECTION_NUMERIC_COLS
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five records nearest the centroid, deduplicated by feature values."""
    assigned_df = _assign_to_class_means(spark, data_dir)
    return inspection.cluster_exemplars(
        assigned_df, CONNECTION_FEATURES, count=5, id_col="conn_id"
    )


def farthest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 records farthest from their nearest centroid, as outlier candidates."""
    assigned_df = _assign_to_class_means(spark, data_dir)
    candidates_df = assigned_df.select(
        "conn_id", "host_id", "label", "cluster_id", "dist2"
    )
    return inspection.farthest_points(candidates_df, count=100, id_col="conn_id")


def cluster_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster distance quantiles for setting outlier thresholds."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return inspection.distance_quantiles(
        _assign_to_class_means(spark, data_dir), quantiles
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each cluster in the initial model."""
    points_df = inputs.mixture_points(spark, data_dir)
    centroids_df = inputs.start_model(spark, data_dir)
    return quality.cluster_silhouette(points_df, centroids_df)


def approx_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's distinct vector count, which bounds the centroids it can supply."""
    records_df = inputs.load_connections(spark, data_dir)
    complete_df = records_df.filter(is_complete(records_df, CONNECTION_FEATURES))
    return inspection.distinct_vectors(complete_df, CONNECTION_FEATURES, ["label"])


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's share and cost between feed and archive to decide when to retrain."""
    archive = inputs.archive(spark, data_dir)
    model = inputs.class_model(archive)
    assigned_feed_df = model.assign(inputs.feed(spark, data_dir)).dropDuplicates(
        ["msg_id"]
    )
    assigned_archive_df = model.assign(archive.records)
    return inspection.cluster_drift(
        model.clusters, archive=assigned_archive_df, feed=assigned_feed_df
    )


def _assign_to_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = inputs.archive(spark, data_dir)
    return assign_clusters(archive.points, inputs.class_model(archive).centroids)
