"""Incremental updates of each vector's nearest centroid as centroids are added to a model."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clusterframe.functions.clouds import (
    FLOAT32_SAFE_MIN,
    PointCloud,
    float32_error_bound,
)
from clusterframe.functions.distances import (
    paired_dist2,
    float64_error_bound,
    row_slices,
)
from clusterframe.functions.rings import RingSearch

_SCORES_PER_SLICE = 1 << 17
_VALUES_PER_SLICE = 1 << 14

# Above this many (pivot, new centroid) distances, fall back to searching all new centroids.
_MAX_GAPS = 1 << 21

# The float32 prefilter is not selective enough if it leaves more candidates per vector than this.
_MAX_CANDIDATES = 4

# This fraction of a patch's vectors, those with the smallest search radii, is searched separately.
_NEAR_FRACTION = 0.8


class NearestCentroids(NamedTuple):
    """The index of each vector's nearest centroid and the squared distance to it."""

    positions: np.ndarray
    dist2: np.ndarray


class NewcomerSearch:
    """Finds the nearest of all `centroids`, given the nearest among the first `n_existing`.

    A vector is compared only with new centroids within its search radius, measured from its pivot.
    A float32 prefilter prunes those that are provably farther than its current nearest centroid,
    and the rest are compared by exact distance. Ties go to the lowest value in `ranks`.
    """

    def __init__(self, centroids: np.ndarray, ranks: np.ndarray, n_existing: int):
        self._ranks = ranks
        self._positions = n_existing + ranks[n_existing:].argsort()
        self._search = (
            RingSearch(centroids[self._positions]) if len(self._positions) else None
        )

    def __call__(
        self, cloud: PointCloud, previous: NearestCentroids | None
    ) -> NearestCentroids:
        if self._search is None:
            return previous
        pairs = self._contenders(cloud, previous.dist2) if previous else None
        rows, new_idx, exact_dist2 = pairs or (
            np.arange(len(cloud.vectors)),
            *self._search(cloud),
        )
        if not previous:
            return NearestCentroids(self._positions[new_idx], exact_dist2)
        dist2 = previous.dist2.copy()
        np.minimum.at(dist2, rows, exact_dist2)
        ranks = np.where(
            dist2 == previous.dist2, self._ranks[previous.positions], len(self._ranks)
        )
        is_nearest = exact_dist2 == dist2[rows]
        rows = rows[is_nearest]
        candidates = self._positions[new_idx[is_nearest]]
        np.minimum.at(ranks, rows, self._ranks[candidates])
        positions = previous.positions.copy()
        is_selected = self._ranks[candidates] == ranks[rows]
        positions[rows[is_selected]] = candidates[is_selected]
        return NearestCentroids(positions, dist2)

    def _contenders(
        self, cloud: PointCloud, best_dist2: np.ndarray
    ) -> tuple[np.ndarray, ...] | None:
        """Return the vector index, new centroid index and squared distance of each candidate pair.

        Returns None if the prefilter is not applicable or not selective enough.
        """
        new_idx, new_centroids = self._search.plain.distinct
        if not (
            self._search.is_narrow and 0 < len(cloud.pivots) * len(new_idx) <= _MAX_GAPS
        ):
            return None
        if (pairs := _screen(cloud, new_centroids, best_dist2)) is None:
            return None
        (rows, columns), exact_dist2 = pairs, np.empty(len(pairs[0]))
        for chunk in row_slices(len(rows), self._search.dim, _VALUES_PER_SLICE):
            vectors = cloud.vectors.take(rows[chunk], axis=0)
            exact_dist2[chunk] = paired_dist2(
                vectors, new_centroids.take(columns[chunk], axis=0)
            )
        return rows, new_idx[columns], exact_dist2


def _screen(
    cloud: PointCloud, new_centroids: np.ndarray, best_dist2: np.ndarray
) -> list[np.ndarray] | None:
    dim = new_centroids.shape[1]
    sq_norms = np.vecdot(new_centroids, new_centroids)
    pivot_sq_norms = np.vecdot(cloud.pivots, cloud.pivots)
    lower_bounds = (pivot_sq_norms[:, None] + sq_norms) * (
        1 - float64_error_bound(dim)
    ) - 2 * (cloud.pivots @ new_centroids.T)
    radii = np.repeat(cloud.radii, cloud.shell_sizes)
    best_dist = np.sqrt(best_dist2)
    factors = (-2 * new_centroids.T).astype(np.float32, "C")
    sq_norms = sq_norms.astype(np.float32)[:, None]
    with np.errstate(over="ignore"):
        sq_search_radii = (radii + best_dist) ** 2 * (1 + float64_error_bound(dim))
        # A closer centroid's norm is at most the vector's norm plus its current best distance.
        extents = 2 * np.sqrt(cloud.squares) + best_dist
        slack = (2 * float32_error_bound(dim) * extents**2 + FLOAT32_SAFE_MIN).astype(
            np.float32
        )
        thresholds = (best_dist2 - cloud.squares).astype(np.float32) + slack
    pairs = [(np.empty(0, np.intp),) * 2]
    budget = _MAX_CANDIDATES * len(best_dist2)
    for patch, rows in _split_by_search_radius(cloud, sq_search_radii):
        [nearby] = (lower_bounds[patch] <= sq_search_radii[rows].max()).nonzero()
        nearby_factors = factors.take(nearby, axis=1).T
        nearby_sq_norms = sq_norms.take(nearby, axis=0)
        for chunk in row_slices(
            len(rows) * bool(len(nearby)), max(dim, len(nearby)), _SCORES_PER_SLICE
        ):
            chunk_rows = rows[chunk]
            scores = (
                nearby_factors
                @ cloud.vectors.take(chunk_rows, axis=0).astype(np.float32).T
            )
            scores += nearby_sq_norms
            min_scores = scores.min(axis=0)
            [matched] = (min_scores <= thresholds[chunk_rows]).nonzero()
            if len(matched):
                chunk_rows = chunk_rows[matched]
                is_candidate = (
                    scores.take(matched, axis=1)
                    <= min_scores[matched] + slack[chunk_rows]
                )
                centroid_idx, row_idx = np.divmod(
                    is_candidate.ravel().nonzero()[0], len(chunk_rows)
                )
                pairs.append((chunk_rows[row_idx], nearby[centroid_idx]))
                if (budget := budget - len(row_idx)) < 0:
                    return None
    return list(map(np.concatenate, zip(*pairs)))


def _split_by_search_radius(
    cloud: PointCloud, sq_search_radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (patch, row indices) for each patch's small-radius vectors, then for the remainder."""
    for patch, (start, end) in enumerate(pairwise(cloud.starts.tolist())):
        split_idx = int((end - start) * _NEAR_FRACTION)
        rows = start + sq_search_radii[start:end].argpartition(split_idx)
        yield from (
            (patch, group)
            for group in (rows[:split_idx], rows[split_idx:])
            if len(group)
        )
