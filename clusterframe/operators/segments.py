"""k-means++ and Lloyd updates for point sets that are small enough to share one batch.

Each set is a contiguous segment of one matrix. Operations are vectorized across segments, so a task
can cluster thousands of small groups at once. The k-means|| candidates are reduced the same way.
"""

import numpy as np

from clusterframe.functions.distances import NearestSearch, paired_dist2, sum_by_cluster
from clusterframe.functions.draws import uniform_array
from clusterframe.functions.race import (
    first_pick_seed,
    is_usable_mass,
    point_masses,
    draw_exponential_budgets,
    time_left,
)
from clusterframe.model import StopRule

# Up to this many centroids, direct differences are faster than starting matrix multiply threads.
_FEW_CENTROIDS = 64


class Segments:
    """Rows of `vectors`, split into contiguous segments at the offsets in `starts`."""

    def __init__(self, vectors: np.ndarray, starts: np.ndarray):
        self._vectors = vectors
        self._starts = starts
        self._sizes = np.diff(starts, append=len(vectors))
        self._segment = np.repeat(np.arange(len(starts)), self._sizes)

    def pick_plus_plus(
        self, k: int, ids: np.ndarray, weights: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return k seed row indices per segment, padded with -1 if too few vectors are distinct."""
        seed_rows = np.full((len(self._starts), k), -1)
        seed_rows[:, 0] = selected_rows = self._lowest(
            uniform_array(ids, first_pick_seed(seed))
        )
        dist2 = np.inf
        budgets = draw_exponential_budgets(ids, seed)
        for i in range(1, k):
            latest_seeds = self._vectors[selected_rows[self._segment]]
            dist2 = np.minimum(dist2, paired_dist2(self._vectors, latest_seeds))
            masses = point_masses(weights, dist2)
            by_mass = is_usable_mass(np.add.reduceat(masses, self._starts))
            rates = np.where(by_mass[self._segment], masses, dist2 > 0)
            times = time_left(budgets, rates)
            selected_rows = self._lowest(times)
            has_seed = times[selected_rows] < np.inf
            seed_rows[has_seed, i] = selected_rows[has_seed]
            budgets -= (
                rates * np.where(has_seed, times[selected_rows], 0.0)[self._segment]
            )
        return seed_rows

    def refine(
        self, seed_rows: np.ndarray, iterations: int, stop: StopRule
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Lloyd updates and return centroids, sizes and costs by segment and cluster."""
        centroids = np.where(
            seed_rows[:, :, None] >= 0, self._vectors[seed_rows], np.inf
        )
        sizes, costs, means = self._totals(centroids)
        active = np.ones(len(seed_rows), bool)
        for iteration in range(1, iterations + 1):
            prev_centroids = centroids
            prev_cost = costs.sum(axis=1) / self._sizes
            centroids = np.where(active[:, None, None], means, prev_centroids)
            sizes, costs, means = self._totals(centroids)
            active &= ~stop.by_cost(
                iteration, prev_cost, costs.sum(axis=1) / self._sizes
            )
            active &= ~stop.by_movement(prev_centroids, centroids)
            if not active.any():
                break
        return centroids, sizes, costs

    def _lowest(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the first row with the lowest key in each segment."""
        rows = np.flatnonzero(
            keys == np.minimum.reduceat(keys, self._starts)[self._segment]
        )
        return rows[np.searchsorted(rows, self._starts)]

    def _totals(
        self, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        num_segments, k, _ = centroids.shape
        if num_segments == 1 and k > _FEW_CENTROIDS:
            labels, dist2 = NearestSearch(centroids[centroids[:, :, 0] < np.inf])(
                self._vectors
            )
        else:
            row_centroids = (centroids[self._segment, i] for i in range(k))
            distances = np.array(
                [paired_dist2(self._vectors, centroid) for centroid in row_centroids]
            )
            labels = distances.argmin(axis=0)
            dist2 = distances.min(axis=0)
        flat_labels = self._segment * k + labels
        sizes = np.bincount(flat_labels, minlength=num_segments * k).reshape(
            num_segments, k, 1
        )
        sums = sum_by_cluster(self._vectors, flat_labels, num_segments * k).reshape(
            centroids.shape
        )
        means = np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)
        return (
            sizes[:, :, 0],
            np.bincount(flat_labels, dist2, num_segments * k).reshape(num_segments, k),
            means,
        )
