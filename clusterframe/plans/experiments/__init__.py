"""Experiments that compare initialization and training methods.

Each experiment caches its points once. Untimed runs share scans, so a grid of a hundred
configurations needs about as many scans as its slowest run. Vectors are read from the `features`
column. With `group_col`, each integer value in that column identifies a separate dataset.
"""

from clusterframe.plans.experiments.folds import cross_validate
from clusterframe.plans.experiments.seedings import compare_inits, sweep_oversampling
from clusterframe.plans.experiments.selection import best_of_restarts, cost_by_k
from clusterframe.plans.experiments.stability import cluster_stability
from clusterframe.plans.experiments.trainers import compare_updates, time_by_partitions
from clusterframe.plans.experiments.truth import centre_recovery, compare_scaling

__all__ = [
    "best_of_restarts",
    "centre_recovery",
    "cluster_stability",
    "compare_inits",
    "compare_scaling",
    "compare_updates",
    "cost_by_k",
    "cross_validate",
    "sweep_oversampling",
    "time_by_partitions",
]
