"""Inner product bounds from the mean and standard deviation of each vector segment.

Over a segment of `l` components, `x . y = l (mean_x mean_y + cov(x, y))`, and the covariance lies
within plus or minus `std_x std_y`. Summing over the segments gives lower and upper bounds on the
score. Shorter segments give tighter bounds (Hwang, Han and Ahn, 2012).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from clusterframe.llm.support.integers import (
    GREATEST_LONG,
    LEAST_LONG,
    clamp_to_int64,
    select_exact_dtype,
    max_abs,
)

# Tolerance for float32 rounding in the segment statistics, relative to the product of both norms.
_ROUNDING_TOLERANCE = 1e-6

# Use a dense mask and matrix products for the bounds while more than this fraction of pairs remains.
_DENSE_FRACTION = 1 / 16

# Compute pairwise dot products in batches of about this many components.
_PAIR_VALUES = 1 << 18


class SegmentedVectors(NamedTuple):
    """Integer `vectors` with per-level segment statistics, indexed by (row, statistic, segment).

    Statistic 0 is the mean and 1 is the standard deviation. Levels go from coarse to fine.
    """

    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, segment_lengths: Sequence[int]) -> Self:
        """Compute segment statistics. The matrix width must be a multiple of each segment length."""
        levels = []
        for length in segment_lengths:
            segments = vectors.reshape(len(vectors), -1, length)
            moments = segments.mean(axis=2), segments.std(axis=2)
            levels.append(np.stack(moments, axis=1).astype(np.float32))
        return cls(vectors, levels)

    def take(self, rows: np.ndarray) -> Self:
        """Return the vectors and statistics of the given rows."""
        return type(self)(self.vectors[rows], [level[rows] for level in self.levels])


def find_pairs_in_score_range(
    left: SegmentedVectors,
    right: SegmentedVectors,
    allowed: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(left row, right row, score)` for `allowed` pairs within the left row's score range.

    Candidate pairs are pruned level by level, from coarse to fine, and only those that pass every
    level are scored. Scores are exact, and clamped to the range of a long.
    """
    lower_limits = np.where(min_scores == LEAST_LONG, -np.inf, min_scores)
    upper_limits = np.where(max_scores == GREATEST_LONG, np.inf, max_scores)
    is_candidate = allowed & (min_scores <= max_scores)[:, None]
    levels = list(range(len(left.levels)))
    while (
        levels and np.count_nonzero(is_candidate) > _DENSE_FRACTION * is_candidate.size
    ):
        (means, stds), right_terms = _bound_terms(left, right, levels.pop(0))
        right_terms = np.hstack(right_terms).T
        is_candidate &= np.hstack([means, stds]) @ right_terms >= lower_limits[:, None]
        if np.isfinite(upper_limits).any():
            is_candidate &= (
                np.hstack([means, -stds]) @ right_terms <= upper_limits[:, None]
            )

    rows, columns = np.divmod(np.flatnonzero(is_candidate), len(right.vectors))
    for level in levels:
        centres, radii = score_bounds(left, right, level, rows, columns)
        is_candidate = (centres + radii >= lower_limits[rows]) & (
            centres - radii <= upper_limits[rows]
        )
        rows = rows[is_candidate]
        columns = columns[is_candidate]

    width = min(left.vectors.shape[1], right.vectors.shape[1])
    exact_dtype = select_exact_dtype(
        width * max_abs(left.vectors) * max_abs(right.vectors)
    )
    matrices = (side.vectors[:, :width].astype(exact_dtype) for side in (left, right))
    scores = clamp_to_int64(_pair_products(*matrices, rows, columns))
    in_range = (scores >= min_scores[rows]) & (scores <= max_scores[rows])
    return rows[in_range], columns[in_range], scores[in_range]


def score_bounds(
    left: SegmentedVectors,
    right: SegmentedVectors,
    level: int,
    rows: np.ndarray,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return `(centres, radii)` such that each pair's score lies within `centre +/- radius`."""
    factors = zip(*_bound_terms(left, right, level))
    return tuple(
        _pair_products(left_term, right_term, rows, columns)
        for left_term, right_term in factors
    )


def _bound_terms(
    left: SegmentedVectors, right: SegmentedVectors, level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each side, the two matrices whose row dot products give the centres and radii."""
    segment_length = left.vectors.shape[1] // left.levels[level].shape[2]
    num_segments = min(side.levels[level].shape[2] for side in (left, right))
    for side in (left, right):
        moments = side.levels[level][:, :, :num_segments] * np.sqrt(
            np.float64(segment_length)
        )
        rounding_margin = np.sqrt(
            _ROUNDING_TOLERANCE * np.einsum("ijk,ijk->i", moments, moments)
        )
        yield moments[:, 0], np.column_stack([moments[:, 1], rounding_margin])


def _pair_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = _PAIR_VALUES // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.vecdot(
            left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        )
    return products
