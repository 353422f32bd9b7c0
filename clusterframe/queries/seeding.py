"""Centroid initialization jobs."""

from pyspark.sql import DataFrame, SparkSession

from clusterframe.operators import seeding
from clusterframe.operators.aggregates import cluster_costs
from clusterframe.queries.inputs import MIXTURE_K, archive, mixture_points, start_model

_OVERSAMPLING = 2 * MIXTURE_K
_SAMPLING_ROUNDS = 5


def init_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 initial centroids uniformly without replacement."""
    seeds_df = seeding.init_random(
        mixture_points(spark, data_dir), MIXTURE_K, id_col="point_id"
    )
    return seeds_df.select("cluster_id", "point_id", "centroid")


def init_plus_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 initial centroids from the full table using k-means++."""
    seeds_df = seeding.init_plus_plus(
        mixture_points(spark, data_dir), MIXTURE_K, id_col="point_id"
    )
    return seeds_df.selectExpr("cluster_id", "point_id", "centroid", "mass AS dist2")


def init_plus_plus_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means++ with each point's sampling probability scaled by its weight."""
    points_df = mixture_points(spark, data_dir)
    seeds_df = seeding.init_plus_plus(points_df, MIXTURE_K, "weight", id_col="point_id")
    return seeds_df.select("cluster_id", "point_id", "centroid", "mass")


def oversample_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-means|| round on the initial model; return each point's probability and outcome."""
    points_df = mixture_points(spark, data_dir)
    centroids_df = start_model(spark, data_dir)
    sampling_df = seeding.oversample_round(
        points_df, centroids_df, _OVERSAMPLING, id_col="point_id"
    )
    return sampling_df.select("point_id", "dist2", "probability", "kept")


def seed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a small weighted candidate set from all points in five k-means|| rounds."""
    points_df = mixture_points(spark, data_dir)
    return seeding.seed_candidates(
        points_df, MIXTURE_K, _OVERSAMPLING, _SAMPLING_ROUNDS, id_col="point_id"
    )


def seed_candidates_auto_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample weighted k-means|| candidates from the archive, with a cost-based number of rounds."""
    dataset = archive(spark, data_dir)
    k = dataset.class_means.k
    return seeding.seed_candidates(dataset.points, k, 10 * k, id_col="conn_id")


def init_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 initial centroids from k-means||, with each cluster's size and cost."""
    points_df = mixture_points(spark, data_dir)
    initial_centroids = seeding.init_parallel(
        points_df, MIXTURE_K, _OVERSAMPLING, _SAMPLING_ROUNDS, id_col="point_id"
    )
    return cluster_costs(points_df, initial_centroids)
