"""Configuration and result types for centroid initialization."""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from clusterframe.errors import TooFewPoints, require
from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.functions.packing import WHOLE_TABLE

METHODS = ("random", "plus_plus", "parallel")

# Points that a k-means++ scan fetches per centroid; with this many, one scan is usually enough.
_CANDIDATES_PER_PICK = 32

# The automatic round count is log(initial cost); roughly this for a trillion standardized points.
_TYPICAL_AUTOMATIC_ROUNDS = 32


@dataclass(frozen=True)
class Seeding:
    """Settings for selecting `k` initial centroids from the points of one group.

    Only `parallel` (k-means||) uses `oversampling`, the expected number of candidates added per
    sampling round, and `rounds`, where 0 derives the round count from the data.
    """

    method: str
    k: int
    oversampling: float = 0.0
    rounds: int = 0
    seed: int = DEFAULT_SEED
    group: int = WHOLE_TABLE

    def __post_init__(self):
        require(
            self.method in METHODS,
            f"unknown seeding method {self.method!r}; use {METHODS}",
        )
        require(self.k >= 1, f"k must be at least 1, not {self.k}")
        require(self.rounds >= 0, "rounds cannot be negative")
        require(
            self.method != "parallel" or self.oversampling > 0,
            "oversampling must be positive",
        )

    @property
    def rows_held(self) -> int:
        """The estimated number of points the run keeps in memory."""
        if self.method == "parallel":
            rounds = self.rounds or _TYPICAL_AUTOMATIC_ROUNDS
            return self.k + math.ceil(self.oversampling * rounds)
        return self.k * (_CANDIDATES_PER_PICK if self.method == "plus_plus" else 1)

    def on_group(self, group: int) -> Self:
        """Return a copy of these settings for another group."""
        return replace(self, group=group)

    def require_enough(self, count: int, label: str) -> None:
        """Raise `TooFewPoints` if `count` is less than `k`."""
        if count < self.k:
            raise TooFewPoints(f"cannot choose {self.k} centroids from {count} {label}")


class SelectedSeeds(NamedTuple):
    """Seed points in selection order, with each point's mass at the time it was selected."""

    ids: np.ndarray
    vectors: np.ndarray
    masses: list[float | None]
