"""k-means clustering of large tables on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from clusterframe.errors import InvalidInput, ModelTooLarge, TooFewPoints
from clusterframe.model import Centroids, StopRule
from clusterframe.operators.aggregates import (
    baseline_cost,
    cluster_sizes,
    cluster_stats,
    clustering_cost,
    label_centroids,
)
from clusterframe.operators.categories import encode_categories
from clusterframe.operators.encoding import assemble_features
from clusterframe.operators.history import check_convergence, cost_history
from clusterframe.operators.ordering import shuffle_rows
from clusterframe.operators.per_group import cluster_each_group
from clusterframe.operators.preparation import prepare_dataset
from clusterframe.operators.scaling import fit_scaler, standardize
from clusterframe.operators.scoring import (
    assign_clusters,
    centroid_distances,
    nearest_distance,
)
from clusterframe.operators.seeding import (
    Seeding,
    init_parallel,
    init_plus_plus,
    init_random,
    oversample_round,
    seed_candidates,
)
from clusterframe.operators.training import Fit, fit_lloyd, fit_minibatch
from clusterframe.operators.updates import lloyd_step, minibatch_step
from clusterframe.operators.validation import invalid_points, valid_points
from clusterframe.plans.clustering import cluster_records, cluster_vectors
from clusterframe.plans.experiments import (
    compare_inits,
    compare_updates,
    sweep_oversampling,
)
from clusterframe.plans.saved_model import RecordModel, VectorModel
from clusterframe.sources.mixture import gaussian_mixture

__all__ = [
    "Centroids",
    "Fit",
    "InvalidInput",
    "ModelTooLarge",
    "RecordModel",
    "Seeding",
    "StopRule",
    "TooFewPoints",
    "VectorModel",
    "assemble_features",
    "assign_clusters",
    "baseline_cost",
    "centroid_distances",
    "check_convergence",
    "cluster_each_group",
    "cluster_records",
    "cluster_sizes",
    "cluster_stats",
    "cluster_vectors",
    "clustering_cost",
    "compare_inits",
    "compare_updates",
    "cost_history",
    "encode_categories",
    "fit_lloyd",
    "fit_minibatch",
    "fit_scaler",
    "gaussian_mixture",
    "init_parallel",
    "init_plus_plus",
    "init_random",
    "invalid_points",
    "label_centroids",
    "lloyd_step",
    "minibatch_step",
    "nearest_distance",
    "oversample_round",
    "prepare_dataset",
    "seed_candidates",
    "shuffle_rows",
    "standardize",
    "sweep_oversampling",
    "valid_points",
]

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
