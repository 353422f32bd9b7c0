"""Squared Euclidean distances between one batch of points and a set of centroids."""

from collections.abc import Iterator
from functools import cached_property
from typing import Protocol

import numpy as np

# Number of float64 scores per chunk, sized to fit in a CPU core's cache.
_SCORES_PER_SLICE = 1 << 16

# NumPy reduces short rows slowly, so up to this many centroids the score matrix is transposed.
_FEW_CENTROIDS = 64


def row_slices(
    rows: int, width: int, chunk_size: int = _SCORES_PER_SLICE
) -> Iterator[slice]:
    """Split a `rows` by `width` matrix into row slices of about `chunk_size` elements."""
    step = max(32, chunk_size // width)
    return (slice(start, start + step) for start in range(0, rows, step))


def float64_error_bound(dim: int) -> float:
    """Return a conservative error bound for a float64 score, relative to its terms' magnitude."""
    return 32 * (dim + 4) * np.finfo(np.float64).eps


def paired_dist2(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to the matching row of `targets`, or to one vector."""
    with np.errstate(over="ignore"):
        diffs = points - targets
        return np.einsum("ij,ij->i", diffs, diffs)


def dist2_matrix(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point (rows) to each centroid (columns)."""
    return np.stack([paired_dist2(points, centroid) for centroid in centroids], axis=1)


class CentroidSearch(Protocol):
    """Assigns `dim`-dimensional points to centroids, returning indices and squared distances."""

    dim: int

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]: ...


class NearestSearch:
    """Exact nearest-centroid search based on matrix multiplication.

    The score |c|^2 - 2 x.c ranks centroids by distance but suffers from catastrophic cancellation.
    It is therefore only used when the margin to the second-best score exceeds the rounding error;
    near-ties are resolved using coordinate differences. Returned squared distances always come
    from differences, so a point that equals a centroid has a distance of exactly 0.
    """

    def __init__(self, centroids: np.ndarray):
        first_indices: dict[bytes, int] = {}
        for idx, centroid in enumerate(centroids):
            first_indices.setdefault(centroid.tobytes(), idx)
        self.k, self.dim = centroids.shape
        self._positions = np.array(list(first_indices.values()))
        self._centroids = centroids[self._positions]
        self._origin = np.sort(centroids, axis=0)[self.k // 2]
        self._rounding = float64_error_bound(self.dim)
        self._norms = paired_dist2(self._centroids, self._origin)

    @property
    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of each centroid's first occurrence, and the deduplicated centroids."""
        return self._positions, self._centroids

    @cached_property
    def _factors(self) -> np.ndarray:
        """Score coefficients, built lazily so only one copy of the model is serialized to tasks."""
        return np.vstack([-2 * (self._centroids - self._origin).T, self._norms]).copy()

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (lowest on ties) and squared distance."""
        with np.errstate(over="ignore", invalid="ignore"):
            best, margin = self._screen(points)
            dist2 = paired_dist2(points, self._centroids.take(best, axis=0))
            slack = self._rounding * (self._norms[best] + dist2)
            near_ties = np.flatnonzero(~(margin > slack))
            for chunk in row_slices(len(near_ties), len(self._centroids)):
                rows = near_ties[chunk]
                best[rows], dist2[rows] = self._settle(points[rows], slack[rows])
        return self._positions[best], dist2

    def _extended(self, points: np.ndarray) -> np.ndarray:
        """Centre `points` and append a column of ones; multiplying by `_factors` gives scores."""
        augmented = np.empty((len(points), self.dim + 1))
        np.subtract(points, self._origin, out=augmented[:, :-1])
        augmented[:, -1] = 1.0
        return augmented

    def _screen(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's best-scoring centroid and the margin to the second-best score."""
        best = np.empty(len(points), np.intp)
        margin = np.empty(len(points))
        for chunk in row_slices(len(points), len(self._centroids)):
            augmented = self._extended(points[chunk])
            if len(self._centroids) <= _FEW_CENTROIDS:
                best[chunk], margin[chunk] = _column_argmin_with_margin(
                    self._factors.T @ augmented.T
                )
            else:
                best[chunk], margin[chunk] = row_argmin_with_margin(
                    augmented @ self._factors
                )
        return best, margin

    def _settle(
        self, points: np.ndarray, slack: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resolve near-ties by exact distance to centroids scoring within `slack` of the best."""
        scores = self._extended(points) @ self._factors
        rows, columns = np.nonzero(~(scores > (scores.min(axis=1) + slack)[:, None]))
        dist2 = np.full(scores.shape, np.inf)
        dist2[rows, columns] = paired_dist2(points[rows], self._centroids[columns])
        return dist2.argmin(axis=1), dist2.min(axis=1)


class PartialDistanceSearch:
    """Nearest-centroid search that ignores non-finite coordinates. Ties go to the lowest index."""

    def __init__(self, centroids: np.ndarray):
        self.dim = centroids.shape[1]
        self._centroids = centroids

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_finite = np.isfinite(points)
        best = np.zeros(len(points), np.intp)
        min_dist2 = np.full(len(points), np.inf)
        for idx, centroid in enumerate(self._centroids):
            dist2 = np.square(points - centroid).sum(axis=1, where=is_finite)
            best[dist2 < min_dist2] = idx
            min_dist2 = np.minimum(min_dist2, dist2)
        return best, min_dist2


def sum_by_cluster(values: np.ndarray, cluster_idx: np.ndarray, k: int) -> np.ndarray:
    """Sum the rows of `values` grouped by cluster index. The result has `k` rows."""
    width = values.shape[1]
    flat_idx = (cluster_idx[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_idx, values.ravel(), k * width).reshape(k, width)


def row_argmin_with_margin(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's argmin and the margin to its second-lowest score. Overwrites `scores`."""
    flat_scores = scores.ravel()
    row_starts = np.arange(0, scores.size, scores.shape[1])
    best = scores.argmin(axis=1)
    min_scores = flat_scores[row_starts + best]
    flat_scores[row_starts + best] = np.inf
    return best, flat_scores[row_starts + scores.argmin(axis=1)] - min_scores


def _column_argmin_with_margin(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column-wise `row_argmin_with_margin` for a matrix with at most 256 rows."""
    n_rows, n_cols = scores.shape
    min_scores = scores.min(axis=0)
    best = ((scores == min_scores) * np.arange(n_rows, dtype=np.uint8)[:, None]).max(
        axis=0
    )
    scores[best, np.arange(n_cols)] = np.inf
    return best, scores.min(axis=0) - min_scores
