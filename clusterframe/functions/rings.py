"""Exact nearest-centroid search that scores a cloud's vectors against nearby centroids only."""

from functools import cached_property
from itertools import pairwise

import numpy as np

from clusterframe.functions.cells import pruned_search
from clusterframe.functions.clouds import (
    FLOAT32_SAFE_MIN,
    PointCloud,
    fits_float32,
    float32_error_bound,
)
from clusterframe.functions.distances import (
    paired_dist2,
    float64_error_bound,
    row_slices,
)

# Number of centroids in a patch's innermost ring, and the growth factor for each subsequent ring.
_FIRST_RING = 48
_RING_GROWTH = 3

_SCORES_PER_SLICE = 1 << 17
_VALUES_PER_SLICE = 1 << 14

# Skip the ring search if a model would need more pivot-to-centroid distances than this.
_MAX_GAPS = 1 << 21

# Above this many candidates per vector and ring, float32 is too imprecise to prune effectively.
_MAX_CANDIDATES = 8


class RingSearch:
    """Sorts the centroids by distance from each pivot and searches outwards in rings.

    By the triangle inequality, d(vector, centroid) >= d(pivot, centroid) - d(vector, pivot). The
    search for a vector stops once this lower bound exceeds its best distance so far. Scores are
    computed in float32; all centroids within rounding error of the best remain candidates and are
    re-ranked using coordinate differences. The result is bit-identical to that of `NearestSearch`.
    """

    def __init__(self, centroids: np.ndarray):
        self.k, self.dim = centroids.shape
        self.plain = pruned_search(centroids)
        self.is_narrow = fits_float32(centroids)

    def __call__(self, cloud: PointCloud) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index (lowest on ties) and squared distance."""
        vectors, (cluster_ids, centroids) = cloud.vectors, self.plain.distinct
        best = np.full(len(vectors), -1)
        dist2 = np.empty(len(vectors))
        if self.is_narrow and 0 < len(cloud.pivots) * (len(centroids) - 1) <= _MAX_GAPS:
            rows, candidates = _RingScan(cloud, centroids).contenders()
            best[rows] = candidates
            for chunk in row_slices(len(best), self.dim, _VALUES_PER_SLICE):
                dist2[chunk] = paired_dist2(
                    vectors[chunk], centroids.take(best[chunk], axis=0)
                )
            is_ambiguous = np.bincount(rows)[rows] > 1
            rows = rows[is_ambiguous]
            candidates = candidates[is_ambiguous]
            exact_dist2 = np.empty(len(rows))
            for chunk in row_slices(len(rows), self.dim, _VALUES_PER_SLICE):
                exact_dist2[chunk] = paired_dist2(
                    vectors[rows[chunk]], centroids[candidates[chunk]]
                )
            np.minimum.at(dist2, rows, exact_dist2)
            best[rows], is_nearest = len(centroids), exact_dist2 == dist2[rows]
            np.minimum.at(best, rows[is_nearest], candidates[is_nearest])
        nearest = cluster_ids[best]
        unassigned = np.flatnonzero(best < 0)
        for chunk in row_slices(len(unassigned), self.dim, _SCORES_PER_SLICE):
            nearest[unassigned[chunk]], dist2[unassigned[chunk]] = self.plain(
                vectors[unassigned[chunk]]
            )
        return nearest, dist2


class _RingScan:
    """A single pass over the rings. Adding a vector's shift to a score gives a squared distance."""

    def __init__(self, cloud: PointCloud, centroids: np.ndarray):
        self._cloud = cloud
        centred_centroids = centroids - cloud.origin
        centred_pivots = cloud.pivots - cloud.origin
        self._factors = np.empty(
            (len(centred_centroids), centred_centroids.shape[1] + 1), np.float32
        )
        self._factors[:, :-1] = -2 * centred_centroids
        self._pivot_norms = np.vecdot(centred_pivots, centred_pivots)
        self._gaps = (-2 * centred_pivots) @ centred_centroids.T
        self._gaps += np.vecdot(centred_centroids, centred_centroids)
        self._gaps += self._pivot_norms[:, None]
        self._order = self._gaps.argsort(axis=1)
        self._rounding = float64_error_bound(centred_centroids.shape[1])
        self._bounds = np.full(len(cloud.vectors), np.inf, np.float32)
        self._found = [
            (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.float32))
        ]

    def contenders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (vector, centroid) pairs, omitting vectors with too many candidates."""
        cloud = self._cloud
        ring_start = 0
        ring_end = _FIRST_RING
        rows = np.arange(len(cloud.vectors))
        while len(rows):
            self._search_ring(rows, self._order[:, ring_start:ring_end])
            if ring_end >= len(self._factors):
                break
            lower_bound = (
                cloud.spread(self._gap(ring_end, -1))[rows]
                - cloud.offsets.lengths[rows]
            )
            can_prune = (lower_bound > 0) & (
                lower_bound**2 > self._bounds[rows] + cloud.shifts[rows]
            )
            rows = rows[~can_prune & (self._bounds[rows] > -np.inf)]
            ring_start = ring_end
            ring_end = ring_end * _RING_GROWTH
        rows, candidates, scores = map(np.concatenate, zip(*self._found))
        is_close = scores <= self._bounds[rows]
        return rows[is_close], candidates[is_close]

    def _gap(self, rank: int, side: int) -> np.ndarray:
        """Bound each pivot's distance to its centroid at `rank` (`side` 1: upper, -1: lower)."""
        dist2 = self._gaps[np.arange(len(self._gaps)), self._order[:, rank]]
        error = self._rounding * (self._pivot_norms + np.abs(dist2))
        return np.sqrt((dist2 + side * error).clip(0))

    @cached_property
    def _slack(self) -> np.ndarray:
        """Per-vector tolerance: four times the maximum score error of any candidate centroid."""
        cloud = self._cloud
        lengths = self._cloud.offsets.lengths
        search_radius = 2 * lengths + cloud.spread(self._gap(0, 1))
        extent = search_radius + cloud.spread(np.sqrt(self._pivot_norms))
        float32_error = (
            2
            * float32_error_bound(cloud.vectors.shape[1])
            * (search_radius**2 + 2 * lengths * extent)
        )
        return (float32_error + self._rounding * extent**2 + FLOAT32_SAFE_MIN).astype(
            np.float32
        )

    def _search_ring(self, rows: np.ndarray, rings: np.ndarray) -> None:
        extended = self._cloud.offsets.extended
        slack = self._slack[rows]
        bounds = self._bounds[rows]
        all_rows_active = len(rows) == len(extended)
        starts = np.searchsorted(rows, self._cloud.starts).tolist()
        chunk_size = max(32, _SCORES_PER_SLICE // rings.shape[1])
        for ring, pivot_dist2, (start, end) in zip(rings, self._gaps, pairwise(starts)):
            if start == end:
                continue
            factors = self._factors.take(ring, axis=0)
            factors[:, -1] = pivot_dist2[ring]
            for chunk_start in range(start, end, chunk_size):
                chunk = slice(chunk_start, min(chunk_start + chunk_size, end))
                chunk_rows = rows[chunk]
                chunk_bounds = bounds[chunk]
                offsets = (
                    extended[chunk]
                    if all_rows_active
                    else extended.take(chunk_rows, axis=0)
                )
                vector_indices, centroid_indices, scores = _lowest_scores(
                    offsets, factors, slack[chunk], chunk_bounds
                )
                if len(scores) > _MAX_CANDIDATES * len(chunk_rows):
                    chunk_bounds[:] = -np.inf
                elif len(scores):
                    self._found.append(
                        (chunk_rows[vector_indices], ring[centroid_indices], scores)
                    )
        self._bounds[rows] = bounds


def _lowest_scores(
    offsets: np.ndarray, factors: np.ndarray, slack: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Tighten `bounds` in place to the best score plus `slack`; return scored pairs within them."""
    # NumPy is slow on short rows, so put the longer dimension of the scores on the last axis.
    if len(offsets) > len(factors) // 2:
        scores = factors @ offsets.T
        np.minimum(bounds, scores.min(axis=0) + slack, out=bounds)
        [flat_indices] = (scores <= bounds).ravel().nonzero()
        centroid_indices = flat_indices // len(offsets)
        return (
            flat_indices - centroid_indices * len(offsets),
            centroid_indices,
            scores.take(flat_indices),
        )
    scores = offsets @ factors.T
    np.minimum(bounds, scores.min(axis=1) + slack, out=bounds)
    [flat_indices] = (scores <= bounds[:, None]).ravel().nonzero()
    vector_indices = flat_indices // len(factors)
    return (
        vector_indices,
        flat_indices - vector_indices * len(factors),
        scores.take(flat_indices),
    )
