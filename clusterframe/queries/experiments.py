"""Jobs that compare seeding methods, trainers and their hyperparameters."""

from pyspark.sql import DataFrame, SparkSession

from clusterframe.operators.seeding import Seeding, init_parallel
from clusterframe.plans import experiments
from clusterframe.queries.inputs import (
    MIXTURE_K,
    archive,
    load_connections,
    mixture_points,
    scaled_mixtures,
)
from clusterframe.sources.schemas import CONNECTION_FEATURES
from clusterframe.sources.versioned import VersionedFolder

_PER_MIXTURE = {"id_col": "point_id", "group_col": "mixture"}


def compare_seeding_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from random, k-means++ and k-means|| seeds; compare with each mixture's centres."""
    points, centres = scaled_mixtures(spark, data_dir)
    methods = ["random", "plus_plus", "parallel_0.5", "parallel_2"]
    results = experiments.compare_inits(
        points, MIXTURE_K, methods, truth=centres, **_PER_MIXTURE
    )
    return _record_timings(results)


def compare_seeding_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with five seeding configurations and compare with the archive's class means."""
    dataset = archive(spark, data_dir)
    truth = dataset.class_means
    methods = ["random", "plus_plus", "parallel_0.5", "parallel_2", "parallel_10"]
    results = experiments.compare_inits(
        dataset.points, truth.k, methods, truth=truth, id_col="conn_id"
    )
    return _record_timings(results)


def sweep_oversampling_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much oversampling k-means|| needs to match k-means++ on each mixture."""
    points = scaled_mixtures(spark, data_dir).points
    grid = {"lk_ratios": [0.5, 1, 2, 5, 10], "rounds": [0, 1, 2, 4, 8, 12, 16]}
    results = experiments.sweep_oversampling(points, MIXTURE_K, **grid, **_PER_MIXTURE)
    return results.drop("baseline_cost")


def sweep_oversampling_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the k-means|| hyperparameters affect the final cost on the archive."""
    dataset = archive(spark, data_dir)
    k = dataset.class_means.k
    grid = {"lk_ratios": [1, 2, 5, 10], "rounds": [0, 2, 4, 8, 16]}
    results = experiments.sweep_oversampling(
        dataset.points, k, **grid, id_col="conn_id"
    )
    return results.drop("baseline_cost")


def compare_updates_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Lloyd and mini-batch (four batch sizes) over 50 iterations from the same seeds."""
    dataset = archive(spark, data_dir)
    k = dataset.class_means.k
    fractions = [0.001, 0.01, 0.1, 0.5]
    seeding = Seeding("parallel", k, oversampling=10 * k)
    return experiments.compare_updates(
        dataset.points, seeding, fractions, 50, id_col="conn_id"
    )


def time_training_by_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time ten Lloyd and ten mini-batch iterations on 2, 4, ... 256 partitions."""
    dataset = archive(spark, data_dir)
    k = dataset.class_means.k
    partition_counts = [2**power for power in range(1, 9)]
    seeds = init_parallel(dataset.points, k, 10 * k, id_col="conn_id")
    return experiments.time_by_partitions(
        dataset.points, seeds, partition_counts, id_col="conn_id"
    )


def cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models with 10 to 200 clusters and report their costs, to help choose k."""
    points = mixture_points(spark, data_dir)
    return experiments.cost_by_k(points, [10, 25, 50, 100, 200], id_col="point_id")


def best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with three random restarts and save the lowest-cost model."""
    points = mixture_points(spark, data_dir)
    best, runs = experiments.best_of_restarts(
        points, MIXTURE_K, restarts=3, id_col="point_id"
    )
    VersionedFolder.fresh(spark, "best-model").publish(
        centroids=best.to_frame(spark).coalesce(1)
    )
    return runs


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the archive's clusters across three independent runs."""
    dataset = archive(spark, data_dir)
    return experiments.cluster_stability(
        dataset.points, dataset.class_means.k, id_col="conn_id"
    )


def cross_validate_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate encoding, scaling and clustering on the archive with five-fold cross-validation."""
    records = load_connections(spark, data_dir)
    return experiments.cross_validate(records, CONNECTION_FEATURES, "label", "conn_id")


def centre_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each mixture without its true centres, then report which of them were recovered."""
    points, centres = scaled_mixtures(spark, data_dir)
    results = experiments.centre_recovery(points, centres, MIXTURE_K, **_PER_MIXTURE)
    return results.select(
        "centre_id", "mixture", "gap2", "centroid", "dist2", "recovered"
    )


def compare_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well clusters match the class labels with standardized and raw features."""
    return experiments.compare_scaling(archive(spark, data_dir))


def _record_timings(results: DataFrame) -> DataFrame:
    """Save the full results, then return them without `lk_ratio` or nondeterministic timings."""
    folder = VersionedFolder.fresh(results.sparkSession, "seeding-results")
    folder.publish(results=results.coalesce(1))
    return results.drop("lk_ratio", "init_seconds", "update_seconds")
