"""Jobs that score points against existing models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from clusterframe.operators import aggregates, approximate, history, scoring
from clusterframe.queries import inputs
from clusterframe.queries.inputs import mixture_points, start_model
from clusterframe.sources.tables import read_table


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from every point to every centroid of the initial model."""
    points_df = mixture_points(spark, data_dir)
    return scoring.centroid_distances(
        points_df, start_model(spark, data_dir), "point_id"
    )


def nearest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's squared distance to the nearest of thousands of centroids."""
    centroids_df = read_table(spark, data_dir, "fine_centroids")
    scored_df = scoring.nearest_distance(mixture_points(spark, data_dir), centroids_df)
    return scored_df.select("point_id", "dist2")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest centroid in the initial model."""
    scored_df = scoring.assign_clusters(
        mixture_points(spark, data_dir), start_model(spark, data_dir)
    )
    return scored_df.select("point_id", "mixture", "cluster_id", "dist2")


def approx_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to thousands of centroids, pruning candidates that are provably too far."""
    points_df = mixture_points(spark, data_dir)
    centroids_df = read_table(spark, data_dir, "fine_centroids")
    scored_df = approximate.approx_assign_clusters(points_df, centroids_df)
    return scored_df.select("point_id", "cluster_id", "dist2")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial model's total and mean squared distance over all points."""
    return aggregates.clustering_cost(
        mixture_points(spark, data_dir), start_model(spark, data_dir)
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points assigned to each of thousands of centroids."""
    centroids_df = read_table(spark, data_dir, "fine_centroids")
    return aggregates.cluster_sizes(mixture_points(spark, data_dir), centroids_df)


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's count, vector sum and cost under the initial model."""
    stats_df = aggregates.cluster_stats(
        mixture_points(spark, data_dir), start_model(spark, data_dir)
    )
    return stats_df.select("cluster_id", "n", "vector_sum", "total_cost")


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean standardized vector of each connection class."""
    return aggregates.label_centroids(inputs.unlabelled_archive(spark, data_dir).points)


def baseline_cost_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's baseline clustering cost, using the class means as centroids."""
    archive = inputs.archive(spark, data_dir)
    return aggregates.baseline_cost(
        archive.points, centres=inputs.class_model(archive).centroids
    )


def baseline_cost_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each mixture's ground-truth centres, a near-optimal baseline."""
    points_df, centres_df = inputs.scaled_mixtures(spark, data_dir)
    centre_counts_df = centres_df.groupBy("mixture").agg(
        count("*").cast("int").alias("k")
    )
    costs_df = (
        scoring.assign_within_groups(points_df, centres_df, "mixture")
        .groupBy("mixture")
        .agg(count("*").alias("n"), avg("dist2").alias("true_cost"))
    )
    return centre_counts_df.join(costs_df, "mixture")


def baseline_cost_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embeddings' baseline clustering cost, using per-label means as centroids."""
    points_df = inputs.load_embeddings(spark, data_dir)
    return aggregates.baseline_cost(points_df, "label", features_col="embedding")


def snapshot_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each model snapshot over all points."""
    return history.cost_history(
        *_load_points_and_snapshots(spark, data_dir), "snapshot_no"
    )


def estimate_cost_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each snapshot's cost, with its standard error, from a 10% sample of the points."""
    points_df, snapshots_df = _load_points_and_snapshots(spark, data_dir)
    return history.estimate_costs(
        points_df, snapshots_df, 0.1, "snapshot_no", id_col="point_id"
    )


def check_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot against the cost and centroid-shift convergence criteria."""
    points_df, snapshots_df = _load_points_and_snapshots(spark, data_dir)
    convergence_df = history.check_convergence(
        points_df, snapshots_df, version_col="snapshot_no"
    )
    return convergence_df.drop("rel_improvement", "converged")


def assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points by source and target cluster across consecutive snapshots."""
    return history.assignment_changes(
        *_load_points_and_snapshots(spark, data_dir), "snapshot_no"
    )


def _load_points_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return mixture_points(spark, data_dir), read_table(
        spark, data_dir, "centroid_snapshots"
    )
