"""Model training queries, from single update steps to end-to-end jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide

from clusterframe.functions.arrays import to_matrix
from clusterframe.functions.draws import DEFAULT_SEED, derive_seed, sample_rows
from clusterframe.model import (
    DEFAULT_MAX_ITERATIONS,
    STOP_ON_MOVEMENT,
    Centroids,
    StopRule,
)
from clusterframe.operators import training, updates
from clusterframe.operators.aggregates import cluster_costs
from clusterframe.operators.per_group import cluster_each_group
from clusterframe.operators.preparation import prepare_dataset
from clusterframe.operators.seeding.settings import METHODS
from clusterframe.plans.clustering import (
    cluster_records,
    cluster_vectors,
    fit_resumable,
)
from clusterframe.plans.segmentation import segment_owners
from clusterframe.queries import inputs
from clusterframe.sources.scratch import new_folder
from clusterframe.sources.small import broadcast_if_small
from clusterframe.sources.tables import read_table

_LINE_ITEM_FEATURES = (
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_linestatus",
)


def lloyd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one Lloyd update to the initial centroids."""
    return updates.lloyd_step(*_load_points_and_initial_centroids(spark, data_dir))


def fit_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Lloyd's algorithm until an update reduces the cost by 0.01% or less."""
    fit = training.fit_lloyd(
        *_load_points_and_initial_centroids(spark, data_dir), DEFAULT_MAX_ITERATIONS
    )
    return fit.to_frame(spark).select(
        "cluster_id", "centroid", "n", "updates", "cost", "stop_reason"
    )


def fit_lloyd_until_still(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Lloyd's algorithm from the archive's class means until the centroids converge."""
    dataset = inputs.archive(spark, data_dir)
    fit = training.fit_lloyd(
        dataset.points, dataset.class_means, DEFAULT_MAX_ITERATIONS, STOP_ON_MOVEMENT
    )
    return fit.to_frame(spark).select("cluster_id", "centroid", "n", "updates", "cost")


def lloyd_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial cost and the cost after each of ten Lloyd updates."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    return training.fit_lloyd(
        points, initial_centroids, iterations=10, stop=None
    ).history(spark)


def fit_lloyd_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run up to ten Lloyd updates with per-point weights."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    fit = training.fit_lloyd(
        points, initial_centroids, iterations=10, weight_col="weight"
    )
    return fit.to_frame(spark).select(
        "cluster_id", "centroid", "total_weight", "updates", "cost"
    )


def minibatch_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one mini-batch update to the initial centroids using a 10% random sample."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    return updates.minibatch_step(
        points, initial_centroids, fraction=0.1, id_col="point_id"
    )


def fit_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run up to ten mini-batch updates, each on a new 10% sample."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    fit = training.fit_minibatch(
        points, initial_centroids, iterations=10, fraction=0.1, id_col="point_id"
    )
    return fit.to_frame(spark).select(
        "cluster_id", "centroid", "n_seen", "updates", "cost"
    )


def fit_small_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run up to 40 updates on 1% samples, checking cost convergence every ten updates."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    stop_rule = StopRule(check_every=10)
    fit = training.fit_minibatch(
        points, initial_centroids, 40, fraction=0.01, stop=stop_rule, id_col="point_id"
    )
    return fit.to_frame(spark).select(
        "cluster_id", "centroid", "n_seen", "updates", "cost"
    )


def minibatch_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-dataset cost before training and after each of ten mini-batch updates."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    fit = training.fit_minibatch(
        points, initial_centroids, 10, track_cost=True, stop=None, id_col="point_id"
    )
    return fit.history(spark)


def fit_minibatch_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run damped full-batch updates (no sampling noise) until the cost improves by 1% or less."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    stop_rule = StopRule(tol=0.01)
    fit = training.fit_minibatch(
        points, initial_centroids, iterations=50, fraction=1.0, stop=stop_rule
    )
    return fit.to_frame(spark).select(
        "cluster_id", "centroid", "n_seen", "updates", "cost"
    )


def fit_on_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a 10% random sample to save time, then score all points."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    sample = sample_rows(
        points, "point_id", 0.1, derive_seed(DEFAULT_SEED, "training sample")
    )
    fit = training.fit_lloyd(sample, initial_centroids, DEFAULT_MAX_ITERATIONS)
    scores = cluster_costs(points, fit.centroids).drop("centroid")
    return fit.centroids.to_frame(spark, n_sampled=fit.totals.counts).join(
        scores, "cluster_id"
    )


def resume_lloyd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four checkpointed Lloyd updates, then resume in a second run for a total of ten."""
    points, initial_centroids = _load_points_and_initial_centroids(spark, data_dir)
    checkpoint_dir = new_folder(spark, "resumable")
    fit_resumable(points, initial_centroids, 4, checkpoint_dir)
    return fit_resumable(points, initial_centroids, 10, checkpoint_dir)


def cluster_connections_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records with k-means|| and Lloyd updates, saving the model and assignments."""
    dataset = inputs.archive(spark, data_dir)
    model, _ = cluster_records(dataset, "conn_id", new_folder(spark, "lloyd"))
    return model.clusters.select(
        "cluster_id", "seed", "centroid", "n", "updates", "cost"
    )


def cluster_connections_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records with k-means|| and ten mini-batches, saving the model and assignments."""
    trainer = partial(training.MiniBatchRun, iterations=10, fraction=0.1, stop=None)
    dataset = inputs.archive(spark, data_dir)
    model, _ = cluster_records(
        dataset, "conn_id", new_folder(spark, "minibatch"), trainer=trainer
    )
    return model.clusters.select(
        "cluster_id", "seed", "centroid", "n_seen", "n", "cost"
    )


def cluster_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a vector table once per seeding method, saving each model and its assignments."""
    points = read_table(spark, data_dir, "mixture_points")
    seeding_params = {"k": inputs.MIXTURE_K, "oversampling": 100, "rounds": 5}
    settings = {method: {"seeding": method, **seeding_params} for method in METHODS}
    settings["supplied"] = {"seeding": read_table(spark, data_dir, "start_centroids")}

    def fit_with_seeding(method: str) -> DataFrame:
        output_dir = new_folder(spark, f"vectors-{method}")
        dim = inputs.MIXTURE_DIM
        model, _ = cluster_vectors(
            points, "point_id", output_dir, dim=dim, **settings[method]
        )
        output_cols = "cluster_id", "seed", "centroid", "n", "total_cost", "updates"
        return model.clusters.select(lit(method).alias("seeding"), *output_cols)

    return reduce(DataFrame.union, map(fit_with_seeding, settings))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten embedding clusters in three updates and report size and mean squared distance."""
    points = inputs.load_embeddings(spark, data_dir)
    seeds = points.orderBy("vec_id").limit(10).toArrow()["embedding"]
    initial_centroids = Centroids.numbered(to_matrix(seeds))
    fit = training.fit_lloyd(
        points, initial_centroids, 3, stop=None, features_col="embedding"
    )
    mean_dist2 = try_divide("total_cost", "n").alias("mean_dist2")
    return fit.to_frame(spark).select("cluster_id", "n", mean_dist2)


def cluster_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster line items, which have no unique key, starting from the mean per return flag."""
    line_items = read_table(spark, data_dir, "lineitem")
    dataset = prepare_dataset(line_items, _LINE_ITEM_FEATURES, "l_returnflag")
    fit = training.fit_lloyd(dataset.points, dataset.class_means, iterations=10)
    return fit.to_frame(spark).select("cluster_id", "centroid", "n", "updates", "cost")


def cluster_each_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model with up to three clusters to each host's traffic."""
    dataset = inputs.unlabelled_archive(spark, data_dir)
    models = cluster_each_group(
        dataset.points, "host_id", k=3, id_col="conn_id", sized_by=dataset.records
    )
    return models.withColumnRenamed("seed_id", "seed_conn_id")


def segment_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into up to ten segments by traffic distribution over the archive's classes."""
    archive = inputs.archive(spark, data_dir)
    output_dir = new_folder(spark, "segments")
    model, results = segment_owners(
        inputs.class_model(archive), archive.records, "host_id", output_dir
    )
    centroids = broadcast_if_small(model.segments.select("segment_id", "centroid"))
    seeds = model.segments.selectExpr("seed_owner AS host_id", "segment_id AS seed_of")
    return (
        results.read("owners")
        .join(centroids, "segment_id")
        .join(broadcast_if_small(seeds), "host_id", "left")
        .select("host_id", "n", "profile", "seed_of", "segment_id", "centroid", "dist2")
    )


def _load_points_and_initial_centroids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Centroids | DataFrame]:
    return inputs.mixture_points(spark, data_dir), inputs.start_model(spark, data_dir)
