"""Spatial index that deduplicates a block's vectors and groups nearby ones into patches.

The index is built once, when the block is packed. It is only an optimization: results do not depend
on the quality of the patches or on whether there are duplicate vectors.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from clusterframe.functions.coded import DictionaryEncodedMatrix
from clusterframe.functions.distances import (
    NearestSearch,
    paired_dist2,
    row_slices,
    sum_by_cluster,
)

# Sums of products cannot overflow float32 for coordinates up to this magnitude.
FLOAT32_SAFE_MAX = 1e15

# Upper bound on the underflow error of such a sum.
FLOAT32_SAFE_MIN = 1e-24

_PATCH_VECTORS = 384
_SAMPLE_PER_PATCH = 24
_PIVOT_DRAWS = 4

# Shell boundaries within a patch, as percentiles of its vectors' distances from the pivot.
_SHELL_BOUNDS = np.array([0, 30, 55, 75, 88, 96, 100])
SHELLS = len(_SHELL_BOUNDS) - 1


class PivotOffsets(NamedTuple):
    """Each vector's float32 offset from its patch's pivot, augmented with a 1, and its norm."""

    extended: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True, eq=False)
class PointCloud:
    """Vectors grouped into patches, where rows `starts[i]:starts[i + 1]` belong to `pivots[i]`.

    Patch `i` is split into concentric shells whose outer radii are `radii[i]`. A cloud has no
    patches if it is small or its values are outside the safe float32 range. `squares` holds the
    squared norms of the vectors.
    """

    vectors: np.ndarray | DictionaryEncodedMatrix
    squares: np.ndarray
    pivots: np.ndarray
    starts: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build a cloud from `points` and return it with each point's index into its vectors."""
        unique_idx, inverse = _distinct_rows(points)
        vectors = points.take(unique_idx, axis=0)
        with np.errstate(over="ignore"):
            sq_norms = np.vecdot(vectors, vectors)
        if len(unique_idx) < _PATCH_VECTORS or not fits_float32(vectors):
            no_patches = vectors[:0], np.zeros(1, np.int64), np.empty((0, SHELLS))
            return cls(vectors, sq_norms, *no_patches), inverse
        pivots = _select_pivots(vectors, len(unique_idx) // _PATCH_VECTORS)
        patch_ids, dist2 = _approx_nearest_pivots(vectors, pivots)
        order = dist2.argsort()
        order = order[patch_ids[order].argsort(kind="stable")]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        sizes = np.bincount(patch_ids, minlength=len(pivots))
        starts = np.append(0, sizes[sizes > 0].cumsum())
        outermost = order[starts[:-1, None] + _shell_bounds(starts)[:, 1:] - 1]
        radii = np.sqrt(dist2[outermost] + FLOAT32_SAFE_MIN)
        patches = pivots[sizes > 0], starts, radii
        return (
            cls(vectors.take(order, axis=0), sq_norms[order], *patches),
            inverse_order[inverse],
        )

    def take(self, indices: np.ndarray) -> Self:
        """Return a cloud of the vectors at `indices`, which must be in ascending order."""
        starts = np.searchsorted(indices, self.starts)
        radii = self.radii[:, [-1] * SHELLS]
        return type(self)(
            self.vectors[indices], self.squares[indices], self.pivots, starts, radii
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-patch value for every vector in that patch."""
        return np.repeat(values, np.diff(self.starts))

    @cached_property
    def origin(self) -> np.ndarray:
        """The coordinate-wise median of the pivots, a centre that is robust to outliers."""
        return np.median(self.pivots, axis=0)

    @cached_property
    def shell_sizes(self) -> np.ndarray:
        """The number of vectors in each shell, flattened in patch order."""
        return np.diff(_shell_bounds(self.starts)).ravel()

    @cached_property
    def offsets(self) -> PivotOffsets:
        """Offsets from the pivots, computed lazily and shared by all searches in a scan."""
        augmented = _float32_offsets(self.vectors, self.pivots, self.starts)
        sq_norms = np.einsum("ij,ij->i", augmented[:, :-1], augmented[:, :-1])
        return PivotOffsets(
            augmented, np.sqrt(sq_norms.astype(np.float64) + FLOAT32_SAFE_MIN)
        )

    @cached_property
    def shifts(self) -> np.ndarray:
        """Each vector's squared distance to `origin`, minus that of its pivot."""
        factors = (2 * (self.pivots - self.origin)).astype(np.float32)
        patch_offsets = np.split(self.offsets.extended[:, :-1], self.starts[1:-1])
        return self.offsets.lengths**2 + np.concatenate(
            list(map(np.matmul, patch_offsets, factors))
        )


def fits_float32(vectors: np.ndarray) -> bool:
    """Return whether `vectors` can be scored in float32 without overflow."""
    return bool(-FLOAT32_SAFE_MAX < vectors.min() and vectors.max() < FLOAT32_SAFE_MAX)


def float32_error_bound(dim: int) -> float:
    """Return twice the maximum error of a float32 score, relative to the magnitude of its terms."""
    return (dim + 4) * float(np.finfo(np.float32).eps)


def _shell_bounds(starts: np.ndarray) -> np.ndarray:
    return -(-np.diff(starts)[:, None] * _SHELL_BOUNDS // 100)


def _float32_offsets(
    vectors: np.ndarray, centres: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    augmented = np.empty((len(vectors), vectors.shape[1] + 1), np.float32)
    for centre, (start, end) in zip(centres, pairwise(starts)):
        patch_vectors = vectors[start:end]
        out = augmented[start:end]
        for chunk in row_slices(*patch_vectors.shape, 1 << 15):
            out[chunk, :-1] = patch_vectors[chunk] - centre
            out[chunk, -1] = 1
    return augmented


def _distinct_rows(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate `points`, returning the retained row indices and the inverse mapping.

    Rows are grouped by hash and merged only if they are bitwise equal.
    """
    bits = np.ascontiguousarray(points).view(np.uint64)
    multipliers = np.random.default_rng(0).integers(
        1 << 63, size=bits.shape[1], dtype=np.uint64
    )
    chunks = (bits[chunk] for chunk in row_slices(*bits.shape))
    hashes = np.concatenate(
        [(chunk ^ (chunk >> 32)) @ (multipliers | 1) for chunk in chunks]
    )
    _, unique_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    duplicates = np.flatnonzero(unique_idx[inverse] != np.arange(len(inverse)))
    collisions = duplicates[
        (bits[duplicates] != bits[unique_idx[inverse[duplicates]]]).any(axis=1)
    ]
    inverse[collisions] = len(unique_idx) + np.arange(len(collisions))
    return np.append(unique_idx, collisions), inverse


def _select_pivots(vectors: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return about `n_pivots` cluster means of a sample, seeded by distance-weighted sampling."""
    sample = vectors[:: max(1, len(vectors) // (n_pivots * _SAMPLE_PER_PATCH))]
    n_per_round = -(-n_pivots // _PIVOT_DRAWS)
    pivots, weights = sample[:0], np.ones(len(sample))
    while len(pivots) < n_pivots:
        cum_weights = weights.cumsum()
        indices = np.searchsorted(
            cum_weights, (np.arange(n_per_round) + 0.5) / n_per_round * cum_weights[-1]
        )
        pivots = np.concatenate([pivots, sample[indices]])
        patch_ids, dist2 = NearestSearch(pivots)(sample)
        weights = np.sqrt(dist2)
        weights = np.minimum(weights, 4 * np.median(weights))
    sizes = np.bincount(patch_ids, minlength=len(pivots))
    return (
        sum_by_cluster(sample, patch_ids, len(pivots))[sizes > 0]
        / sizes[sizes > 0, None]
    )


def _approx_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's approximate nearest pivot and the exact squared distance to it."""
    origin = np.median(pivots, axis=0)
    centred_pivots = (pivots - origin).astype(np.float32)
    factors = -2 * centred_pivots.T
    sq_norms = np.vecdot(centred_pivots, centred_pivots)
    patch_ids = np.empty(len(vectors), np.uint16)
    dist2 = np.empty(len(vectors))
    for chunk in row_slices(*vectors.shape, 1 << 14):
        scores = (vectors[chunk] - origin).astype(np.float32) @ factors
        scores += sq_norms
        patch_ids[chunk] = scores.argmin(axis=1)
        dist2[chunk] = paired_dist2(
            vectors[chunk], pivots.take(patch_ids[chunk], axis=0)
        )
    return patch_ids, dist2
