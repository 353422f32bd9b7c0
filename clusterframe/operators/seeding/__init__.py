"""Centroid initialization: random, k-means++ and k-means||."""

from clusterframe.operators.seeding.methods import (
    choose_seeds,
    init_parallel,
    init_plus_plus,
    init_random,
    seed_candidates,
)
from clusterframe.operators.seeding.oversampling import oversample_round
from clusterframe.operators.seeding.settings import Seeding

__all__ = [
    "Seeding",
    "choose_seeds",
    "init_parallel",
    "init_plus_plus",
    "init_random",
    "oversample_round",
    "seed_candidates",
]
