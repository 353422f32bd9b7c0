"""Per-cluster aggregates computed in one scan: count, weight, cost and vector sum."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np

from clusterframe.errors import require
from clusterframe.functions.draws import uniform_array
from clusterframe.functions.packing import Block
from clusterframe.functions.rings import RingSearch
from clusterframe.functions.tallies import (
    compute_cluster_stats,
    compute_cluster_stats_series,
)
from clusterframe.operators.blocks import BlockAggregate


class ClusterTotals(NamedTuple):
    """Point count, total weight, weighted cost and weighted vector sum for each cluster."""

    counts: np.ndarray
    weights: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @classmethod
    def measure(
        cls,
        group: int,
        centroids: np.ndarray,
        with_sums: bool = True,
        fraction: float = 1.0,
        seed: int = 0,
    ) -> BlockAggregate:
        """Build a cluster totals aggregate over a group's points, or a sampled `fraction`."""
        search = RingSearch(centroids)
        compute = partial(_block_totals, search, with_sums, fraction, seed)
        return BlockAggregate(
            group, search.k, compute, width=3 + search.dim * with_sums
        )

    @classmethod
    def measure_series(cls, group: int, models: Sequence[np.ndarray]) -> BlockAggregate:
        """Build one aggregate for several model versions, omitting vector sums; see `split`."""
        compute = partial(
            _series_totals, np.stack(models), list(map(RingSearch, models))
        )
        return BlockAggregate(group, sum(map(len, models)), compute, width=3)

    @classmethod
    def read(cls, result: np.ndarray) -> Self:
        """Unpack the result of a `measure` aggregate."""
        return cls(
            result[:, 0].astype(np.int64), result[:, 1], result[:, 2], result[:, 3:]
        )

    @property
    def cost(self) -> float:
        """The weighted mean squared distance to the nearest centroid."""
        require(self.weights.any(), "no point has a positive weight")
        return float(self.costs.sum() / self.weights.sum())

    def split(self, models: int) -> list[Self]:
        """Split a `measure_series` result into per-model totals, given the number of `models`."""
        return list(map(type(self), *(np.split(column, models) for column in self)))

    def means(self, fallback: np.ndarray) -> np.ndarray:
        """Return each cluster's mean vector, using `fallback` for clusters with zero weight."""
        weights = self.weights[:, None]
        return np.divide(self.sums, weights, out=fallback.copy(), where=weights > 0)


def _block_totals(
    search: RingSearch, with_sums: bool, fraction: float, seed: int, block: Block
) -> np.ndarray:
    if fraction == 1:
        return compute_cluster_stats(search, block.cloud, block.loads, with_sums)
    batch_indices = np.flatnonzero(uniform_array(block.ids, seed) < fraction)
    return compute_cluster_stats(
        search, block.cloud, block.loads_of(batch_indices), with_sums
    )


def _series_totals(
    models: np.ndarray, searches: Sequence[RingSearch], block: Block
) -> np.ndarray:
    return compute_cluster_stats_series(models, searches, block.cloud, block.loads)
