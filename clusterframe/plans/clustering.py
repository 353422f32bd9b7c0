"""Jobs that train a model and save it."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clusterframe.errors import require
from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.functions.packing import WHOLE_TABLE
from clusterframe.model import DEFAULT_MAX_ITERATIONS, Centroids, require_same_dim
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.preparation import Dataset
from clusterframe.operators.seeding import Seeding, choose_seeds
from clusterframe.operators.totals import ClusterTotals
from clusterframe.operators.training import Fit, LloydRun, Run, fit_lloyd, train
from clusterframe.operators.validation import most_common_dim, valid_points
from clusterframe.plans.saved_model import RecordModel, VectorModel
from clusterframe.sources.versioned import VersionedFolder

Trainer = Callable[[Centroids], Run]

LLOYD_TO_CONVERGENCE: Trainer = partial(LloydRun, iterations=DEFAULT_MAX_ITERATIONS)


class Clustering(NamedTuple):
    """The saved model and the folder containing the `assignments` and `quarantine` tables."""

    model: RecordModel | VectorModel
    results: VersionedFolder


def seed_and_train(
    blocks: PointBlocks,
    start: Seeding | Centroids,
    trainer: Trainer = LLOYD_TO_CONVERGENCE,
) -> Fit:
    """Train from the given centroids, or initialize them first if `start` is a `Seeding`."""
    [initial_centroids] = (
        choose_seeds(blocks, [start]) if isinstance(start, Seeding) else [start]
    )
    return train(blocks, [trainer(initial_centroids)])[0]


def cluster_records(
    dataset: Dataset,
    id_col: str,
    output: str,
    k: int | None = None,
    oversampling: float | None = None,
    rounds: int = 0,
    trainer: Trainer = LLOYD_TO_CONVERGENCE,
    seed: int = DEFAULT_SEED,
    seeding: str | DataFrame | Centroids = "parallel",
    keep: Sequence[str] = (),
) -> Clustering:
    """Initialize and train a model, then publish `output`/model and `output`/results.

    `seeding` is `random`, `plus_plus`, `parallel` (k-means||), or centroids in the dataset's scaled
    feature space. `k` defaults to the number of classes, and `oversampling` to ten times `k`.
    Columns in `keep` are passed through to the assignments.
    """
    spark = dataset.records.sparkSession
    if k is None and isinstance(seeding, str):
        k = dataset.class_means.k
    start = _resolve_initialization(seeding, k, oversampling, rounds, seed)
    results = VersionedFolder(spark, f"{output}/results")
    with PointBlocks.pack(
        dataset.points, id_col=id_col, keep=[id_col, *keep]
    ) as blocks:
        fit = seed_and_train(blocks, start, trainer)
        model = RecordModel(dataset.encoder, fit.centroids, fit.to_frame(spark))
        model.save(f"{output}/model")
        results.publish(
            assignments=blocks.assign(fit.centroids), quarantine=dataset.rejects
        )
    return Clustering(model, results)


def cluster_vectors(
    rows: DataFrame,
    id_col: str,
    output: str,
    k: int | None = None,
    oversampling: float | None = None,
    rounds: int = 0,
    trainer: Trainer = LLOYD_TO_CONVERGENCE,
    seed: int = DEFAULT_SEED,
    seeding: str | DataFrame | Centroids = "parallel",
    features_col: str = "features",
    dim: int | None = None,
) -> Clustering:
    """Cluster a table of vectors without scaling them; see `cluster_records`.

    Rows without exactly `dim` finite values are quarantined; `dim` defaults to the most common
    vector length. Assignments use the model reloaded from `output`/model.
    """
    spark = rows.sparkSession
    start = _resolve_initialization(seeding, k, oversampling, rounds, seed)
    dim = dim or most_common_dim(rows, features_col)
    if isinstance(start, Centroids):
        require_same_dim(dim, start.dim)
    points = valid_points(rows, dim, features_col)
    results = VersionedFolder(spark, f"{output}/results")
    with PointBlocks.pack(points, features_col, id_col, keep=[id_col]) as blocks:
        fit = seed_and_train(blocks, start, trainer)
        VectorModel(fit.centroids, fit.to_frame(spark)).save(f"{output}/model")
        model = VectorModel.load(spark, f"{output}/model", features_col=features_col)
        assignments = blocks.assign(Centroids.of(model.centroids))
        results.publish(assignments=assignments, quarantine=model.rejects(rows))
    return Clustering(model, results)


def refit(model: RecordModel, points: DataFrame, path: str) -> Fit:
    """Retrain a model on new points with a warm start, and save it as the next version at `path`.

    The points must already use the model's feature scaling. Cluster IDs are preserved, so
    assignments stay comparable across versions.
    """
    fit = fit_lloyd(points, model.centroids, DEFAULT_MAX_ITERATIONS)
    RecordModel(model.encoder, fit.centroids, fit.to_frame(points.sparkSession)).save(
        path
    )
    return fit


def fit_resumable(
    points: DataFrame,
    start: DataFrame | Centroids,
    iterations: int,
    checkpoint_dir: str,
    features_col: str = "features",
) -> DataFrame:
    """Run Lloyd's algorithm up to `iterations` updates, checkpointing the model after each one.

    Training resumes from the last complete checkpoint. Version 0 stores the initial centroids, and
    a `checkpoint_dir` with different ones is rejected, even if its run has finished. Returns all
    updated models as (iteration, cluster_id, centroid, n), where `n` counts the points averaged.
    """
    checkpoints = VersionedFolder(points.sparkSession, checkpoint_dir)
    start = Centroids.of(start)
    if not checkpoints.versions():
        checkpoints.publish(0, start=start.to_frame(points.sparkSession).coalesce(1))
    saved = Centroids.of(checkpoints.read("start", 0))
    is_same = np.array_equal(saved.ids, start.ids) and np.array_equal(
        saved.vectors, start.vectors
    )
    require(is_same, f"{checkpoint_dir} holds the run of another model")
    last_iteration = max(checkpoints.versions())
    if last_iteration < iterations:
        model = Centroids.of(checkpoints.read("centroids")) if last_iteration else start
        with PointBlocks.pack(points, features_col) as blocks:
            require_same_dim(blocks.dim, model.dim)
            for iteration in range(last_iteration + 1, iterations + 1):
                [raw_totals] = blocks.totals(
                    [ClusterTotals.measure(WHOLE_TABLE, model.vectors)]
                )
                totals = ClusterTotals.read(raw_totals)
                model = model.moved_to(totals.means(model.vectors))
                centroids_df = model.to_frame(
                    blocks.spark, n=totals.counts, iteration=iteration
                )
                checkpoints.publish(iteration, centroids=centroids_df.coalesce(1))
    return checkpoints.read_all("centroids").select(
        "iteration", "cluster_id", "centroid", "n"
    )


def _resolve_initialization(
    seeding: str | DataFrame | Centroids,
    k: int | None,
    oversampling: float | None,
    rounds: int,
    seed: int,
) -> Seeding | Centroids:
    if isinstance(seeding, str):
        require(k is not None, "give k, or centroids to start from")
        return Seeding(
            seeding, k, 10 * k if oversampling is None else oversampling, rounds, seed
        )
    centroids = Centroids.of(seeding)
    require(
        k in (None, centroids.k), f"k is {k}, but {centroids.k} centroids were supplied"
    )
    return centroids
