"""Nearest-centroid search that prunes centroids using lower bounds on their distance."""

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from clusterframe.functions.distances import (
    NearestSearch,
    dist2_matrix,
    row_argmin_with_margin,
    paired_dist2,
    row_slices,
    sum_by_cluster,
)

# Below this number of centroids, brute-force search is faster than pruning.
_MANY_CENTROIDS = 512
_PIVOT_UPDATES = 2
_BOUNDS_PER_SLICE = 1 << 18


def pruned_search(centroids: np.ndarray, slack: float = 0.0) -> NearestSearch:
    """Choose pruned or brute-force search by model size. See `CellSearch` for `slack`."""
    is_large = len(centroids) >= _MANY_CENTROIDS
    return CellSearch(centroids, slack) if is_large else NearestSearch(centroids)


class _Cells(NamedTuple):
    """Search index with one row per cell.

    `gaps` holds the pairwise pivot distances, and `extents` scales the rounding error bounds.
    """

    members: list[np.ndarray]
    factors: list[np.ndarray]
    pivot_factors: np.ndarray
    radii: np.ndarray
    gaps: np.ndarray
    extents: np.ndarray


class CellSearch(NearestSearch):
    """Partitions centroids into Voronoi cells around pivots and searches a point's own cell first.

    Every other cell lies within a ball around its pivot, and beyond the hyperplane bisecting the
    two pivots. Both give a lower bound on the distance to its centroids, and the cell is pruned if
    either bound exceeds the best distance so far. Results match `NearestSearch`. With `slack`,
    cells are also pruned if they could reduce a squared distance by at most that fraction.
    """

    def __init__(self, centroids: np.ndarray, slack: float = 0.0):
        super().__init__(centroids)
        self._slack = slack

    @cached_property
    def _cells(self) -> _Cells:
        """The cell index, built lazily in the tasks rather than on the driver before each scan."""
        pivots, cell_ids, dist2 = _partition_centroids(self._centroids)
        members = [np.flatnonzero(cell_ids == idx) for idx in range(len(pivots))]
        sq_norms = paired_dist2(pivots, self._origin)
        return _Cells(
            members,
            factors=[self._factors.T[idx] for idx in members],
            pivot_factors=np.column_stack([-2 * (pivots - self._origin), sq_norms]),
            radii=np.sqrt([[dist2[idx].max()] for idx in members]),
            gaps=np.sqrt(dist2_matrix(pivots, pivots)),
            extents=sq_norms[:, None] + [[self._norms[idx].max()] for idx in members],
        )

    def _screen(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.empty(len(points), np.intp)
        margin = np.empty(len(points))
        for chunk in row_slices(
            len(points), len(self._cells.members), _BOUNDS_PER_SLICE
        ):
            best[chunk], margin[chunk] = self._screen_cells(
                self._extended(points[chunk])
            )
        return best, margin

    def _screen_cells(self, augmented: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells, centred = self._cells, augmented[:, :-1]
        cell_ids = np.arange(len(cells.members))[:, None]
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        error_bounds = self._rounding * (cells.extents + sq_norms)
        pivot_dist2 = cells.pivot_factors @ augmented.T + sq_norms
        own_cell = pivot_dist2.argmin(axis=0)
        own_idx = own_cell, np.arange(len(own_cell))

        min_scores = np.full(pivot_dist2.shape, np.inf)
        for cell, rows in self._visits(cell_ids == own_cell):
            min_scores[cell, rows] = (cells.factors[cell] @ augmented[rows].T).min(
                axis=0
            )
        search_radius = np.sqrt(
            (min_scores[own_idx] + sq_norms + error_bounds[own_idx]) / (1 + self._slack)
        )
        lower_bounds = pivot_dist2 - error_bounds
        own_upper_bound = pivot_dist2[own_idx] + error_bounds[own_idx]
        pruned_by_ball = lower_bounds > (cells.radii + search_radius) ** 2
        pruned_by_plane = (
            lower_bounds > own_upper_bound + 2 * cells.gaps[:, own_cell] * search_radius
        )
        for cell, rows in self._visits(
            ~(pruned_by_ball | pruned_by_plane | (cell_ids == own_cell))
        ):
            min_scores[cell, rows] = (cells.factors[cell] @ augmented[rows].T).min(
                axis=0
            )

        best_cell, margin = row_argmin_with_margin(min_scores.T.copy())
        best = np.empty(len(own_cell), np.intp)
        for cell, rows in self._visits(cell_ids == best_cell):
            member_idx, cell_margin = row_argmin_with_margin(
                augmented[rows] @ cells.factors[cell].T
            )
            best[rows], margin[rows] = cells.members[cell][member_idx], np.minimum(
                margin[rows], cell_margin
            )
        return best, margin

    def _visits(self, cell_masks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the point indices selected by its mask, in bounded chunks."""
        for cell, mask in enumerate(cell_masks):
            rows = np.flatnonzero(mask)
            for chunk in row_slices(len(rows), len(self._cells.members[cell])):
                yield cell, rows[chunk]


def _partition_centroids(
    centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pivots, each centroid's nearest pivot index, and its squared distance to it."""
    pivots = centroids[:: 2 * math.isqrt(len(centroids))]
    for _ in range(_PIVOT_UPDATES):
        cell_ids, _ = NearestSearch(pivots)(centroids)
        sizes = np.bincount(cell_ids, minlength=len(pivots))
        pivots = sum_by_cluster(
            centroids / sizes[cell_ids, None], cell_ids, len(pivots)
        )[sizes > 0]
    cell_ids, dist2 = NearestSearch(pivots)(centroids)
    nonempty_cells, cell_ids = np.unique(cell_ids, return_inverse=True)
    return pivots[nonempty_cells], cell_ids, dist2
