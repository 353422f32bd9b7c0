"""Compute each cluster's count, weight, cost and vector sum over a point cloud.

A shell that lies entirely inside one cluster contributes its precomputed totals, so its vectors are
not scored. Other vectors are scored only against centroids whose clusters may overlap their patch.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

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
    sum_by_cluster,
)
from clusterframe.functions.rings import RingSearch

# Up to this many centroids, two matrix products are faster than searching and then aggregating.
_FEW_CENTROIDS = 128

_VALUES_PER_SLICE = 1 << 15

# Number of shells in a patch's core, which overlaps far fewer clusters than the patch's outliers.
_CORE_SHELLS = 4

# To limit cancellation error, derive a cost from sums only if they are at most this multiple of it.
_MAX_CANCELLATION = 1 << 10

# A batch with less than this fraction of a cloud's vectors is scored as a separate cloud.
_SPARSE_FRACTION = 0.2

# Minimum model count and fraction of stable vectors at which reusing assignments is worthwhile.
_LEAST_SERIES, _LEAST_STEADY_SHARE = 4, 0.6


class VectorWeights(NamedTuple):
    """Point count and total weight per vector, with optional `shell_totals`."""

    counts: np.ndarray
    weights: np.ndarray
    shells: np.ndarray | None = None


def shell_totals(cloud: PointCloud, weights: np.ndarray) -> np.ndarray:
    """Compute each shell's weighted sum of squared norms and weighted vector sum."""
    totals = np.zeros((cloud.radii.size, 1 + cloud.vectors.shape[1]))
    if len(totals) and fits_float32(weights):
        ends = cloud.shell_sizes.cumsum().tolist()
        squares = cloud.squares
        for total, shell in zip(totals, map(slice, [0, *ends], ends)):
            total[0], total[1:] = (
                weights[shell] @ squares[shell],
                weights[shell] @ cloud.vectors[shell],
            )
    return totals


def compute_cluster_stats(
    search: RingSearch,
    cloud: PointCloud,
    vector_weights: VectorWeights,
    with_sums: bool,
) -> np.ndarray:
    """Return one row per centroid with its point count, weight, cost and optional vector sum."""
    can_use_float32 = (
        len(cloud.pivots) and search.is_narrow and fits_float32(vector_weights.weights)
    )
    use_matmul = can_use_float32 and search.k <= _FEW_CENTROIDS
    if vector_weights.shells is None:
        rows = np.flatnonzero(vector_weights.counts > 0)
        if len(rows) < len(vector_weights.counts) * (
            _SPARSE_FRACTION if use_matmul else 1
        ):
            cloud, vector_weights = cloud.take(rows), VectorWeights(
                vector_weights.counts[rows], vector_weights.weights[rows]
            )
    if use_matmul:
        labels, costs, sums = _aggregate_by_shells(search, cloud, vector_weights)
    else:
        labels, costs, sums = _aggregate_by_search(
            search, cloud, vector_weights.weights, with_sums
        )
    columns = [
        np.bincount(labels, values, search.k)
        for values in (vector_weights.counts, vector_weights.weights)
    ]
    return np.column_stack([*columns, costs, sums] if with_sums else [*columns, costs])


def compute_cluster_stats_series(
    models: np.ndarray,
    searches: Sequence[RingSearch],
    cloud: PointCloud,
    vector_weights: VectorWeights,
) -> np.ndarray:
    """Return `compute_cluster_stats` without sums for each version of a model, stacked vertically.

    A vector assigned to the same cluster in every version is scored and aggregated only once.
    """
    can_use_float32 = len(cloud.pivots) and all(search.is_narrow for search in searches)
    k, labels = searches[0].k, np.full(len(cloud.vectors), -1)
    too_few_models = len(searches) < _LEAST_SERIES
    if (
        can_use_float32
        and k <= _FEW_CENTROIDS
        and fits_float32(vector_weights.weights)
        and not too_few_models
    ):
        labels, squares, sums = _aggregate_stable_assignments(
            models, cloud, vector_weights.weights
        )
    is_stable, labels = labels >= 0, labels.clip(0)
    if is_stable.mean() < _LEAST_STEADY_SHARE:
        return np.concatenate(
            [
                compute_cluster_stats(search, cloud, vector_weights, False)
                for search in searches
            ]
        )
    weights = vector_weights.weights * is_stable
    rows = np.flatnonzero(~is_stable)
    sizes = [
        np.bincount(labels, values, k)
        for values in (vector_weights.counts * is_stable, weights)
    ]
    unstable_inputs = (
        cloud.take(rows),
        VectorWeights(vector_weights.counts[rows], vector_weights.weights[rows]),
    )
    stats = []
    for search, model in zip(searches, models):
        stable_stats = np.column_stack(
            [*sizes, _compute_costs(model, cloud, weights, labels, squares, sums)]
        )
        stats.append(
            stable_stats + compute_cluster_stats(search, *unstable_inputs, False)
            if len(rows)
            else stable_stats
        )
    return np.concatenate(stats)


def _aggregate_stable_assignments(
    models: np.ndarray, cloud: PointCloud, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return labels (-1 if models may disagree) and the stable vectors' sums of squares and sums.

    Between the first model and any other, a vector's score changes by the same amount as its
    pivot's, to within twice the centroid's displacement times the radius of the vector's shell.
    """
    (k, dim), squared_norms = models[0].shape, np.vecdot(models, models)[:, :, None]
    pivot_scores = squared_norms - 2 * (models @ cloud.pivots.T)
    score_deltas = (pivot_scores - pivot_scores[0])[..., None]
    displacements = np.sqrt(np.vecdot(models - models[0], models - models[0]))[
        :, :, None, None
    ]
    extents = np.vecdot(cloud.pivots, cloud.pivots)[:, None] + cloud.radii**2
    errors = (
        4 * float64_error_bound(dim) * (squared_norms.max(axis=0)[..., None] + extents)
        + FLOAT32_SAFE_MIN
    )
    margins = 2 * displacements * cloud.radii
    lower_bounds = ((score_deltas - margins).min(axis=0) - errors).reshape(
        k, -1
    ) + squared_norms[0]
    upper_bounds = ((score_deltas + margins).max(axis=0) + errors).reshape(
        k, -1
    ) + squared_norms[0]
    shell_ids = np.repeat(np.arange(cloud.radii.size), cloud.shell_sizes)
    factors = -2 * models[0]
    one_based_ids = np.arange(1, k + 1, dtype=np.uint8)[:, None]
    labels = np.empty(len(shell_ids), np.intp)
    squares = np.zeros(k)
    sums = np.zeros((k, dim))
    for chunk in row_slices(len(shell_ids), max(k, dim), _VALUES_PER_SLICE):
        vectors = cloud.vectors[chunk]
        scores = factors @ vectors.T
        min_upper_bound = (scores + upper_bounds.take(shell_ids[chunk], axis=1)).min(
            axis=0
        )
        candidate_mask = (
            scores + lower_bounds.take(shell_ids[chunk], axis=1) <= min_upper_bound
        ).view(np.uint8)
        candidate_mask *= candidate_mask.sum(axis=0, dtype=np.uint8) == 1
        labels[chunk] = (candidate_mask * one_based_ids).max(axis=0)
        [active] = candidate_mask.max(axis=1).nonzero()
        assigned_weights = candidate_mask[active] * weights[chunk]
        squares[active] += assigned_weights @ np.vecdot(vectors, vectors)
        sums[active] += assigned_weights @ vectors
    return labels - 1, squares, sums


def _aggregate_by_search(
    search: RingSearch, cloud: PointCloud, weights: np.ndarray, with_sums: bool
) -> tuple[np.ndarray, ...]:
    """Compute labels and per-cluster costs and sums with a nearest-centroid search."""
    labels, dist2 = search(cloud)
    sums = np.zeros((search.k, search.dim))
    for chunk in row_slices(
        len(labels) * with_sums, search.dim, max(_VALUES_PER_SLICE, sums.size)
    ):
        sums += sum_by_cluster(
            cloud.vectors[chunk] * weights[chunk, None], labels[chunk], search.k
        )
    return labels, np.bincount(labels, weights * dist2, search.k), sums


def _aggregate_by_shells(
    search: RingSearch, cloud: PointCloud, vector_weights: VectorWeights
) -> tuple[np.ndarray, ...]:
    """Compute labels, costs and sums from shell totals, scoring vectors near a cluster boundary."""
    (cluster_ids, centroids), weights = search.plain.distinct, vector_weights.weights
    nearest, safe_radii = _compute_safe_radii(centroids, cloud)
    labels = cloud.spread(cluster_ids[nearest])
    totals = np.zeros((search.k, 1 + search.dim))
    if vector_weights.shells is None:
        rows = np.flatnonzero(vector_weights.counts)
    else:
        is_inside = cloud.radii < safe_radii.min(axis=1, keepdims=True)
        inner_totals = (
            is_inside[:, None, :]
            * 1.0
            @ vector_weights.shells.reshape(*is_inside.shape, -1)
        )
        totals += sum_by_cluster(inner_totals[:, 0], cluster_ids[nearest], search.k)
        rows = np.flatnonzero(np.repeat(~is_inside, cloud.shell_sizes))
    rows, zones, can_win = _group_by_zone(cloud, rows, nearest, safe_radii)
    labels[rows], sums = _score(search, cloud, weights, rows, zones, can_win)
    sums += totals[:, 1:]
    squares = np.bincount(labels[rows], weights[rows] * cloud.squares[rows], search.k)
    model = np.zeros(sums.shape)
    model[cluster_ids] = centroids
    return (
        labels,
        _compute_costs(model, cloud, weights, labels, totals[:, 0] + squares, sums),
        sums,
    )


def _compute_safe_radii(
    centroids: np.ndarray, cloud: PointCloud
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pivot's nearest centroid and its safe radius against every other centroid.

    Within that radius of the pivot, the nearest centroid is guaranteed to be the closer of the two.
    """
    squared_norms = np.vecdot(centroids, centroids)
    error = float64_error_bound(centroids.shape[1])
    scores = squared_norms - 2 * (cloud.pivots @ centroids.T)
    nearest = scores.argmin(axis=1)
    norm_sums = squared_norms[nearest, None] + squared_norms
    extents = (np.vecdot(cloud.pivots, cloud.pivots) + cloud.radii[:, -1] ** 2)[:, None]
    margins = (
        scores
        - scores.min(axis=1, keepdims=True)
        - error * (norm_sums + extents)
        - FLOAT32_SAFE_MIN
    )
    centroid_distances = np.sqrt(
        norm_sums * (1 + error)
        - 2 * (centroids[nearest] @ centroids.T)
        + FLOAT32_SAFE_MIN
    )
    safe_radii = margins / (2 * centroid_distances)
    safe_radii[np.arange(len(nearest)), nearest] = np.inf
    return nearest, safe_radii


def _group_by_zone(
    cloud: PointCloud, rows: np.ndarray, nearest: np.ndarray, safe_radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return rows sorted by zone (cores first), their zones and each zone's candidate mask."""
    can_win = safe_radii <= cloud.radii.T[[_CORE_SHELLS - 1, -1], :, None]
    can_win[:, np.arange(len(nearest)), nearest] = True
    patch_ids, shell_ids = np.indices(cloud.radii.shape)
    zones = np.repeat(
        patch_ids + len(nearest) * (shell_ids >= _CORE_SHELLS), cloud.shell_sizes
    )
    is_core = zones[rows] < len(nearest)
    rows = np.concatenate([rows[is_core], rows[~is_core]])
    return rows, zones[rows], np.concatenate(can_win)


def _score(
    search: RingSearch,
    cloud: PointCloud,
    weights: np.ndarray,
    rows: np.ndarray,
    zones: np.ndarray,
    can_win: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster labels of the selected vectors and their weighted sums per cluster.

    Scores are computed in float32; ties within rounding error fall back to `search.plain`.
    """
    (cluster_ids, centroids), error = search.plain.distinct, 6 * float32_error_bound(
        search.dim
    )
    # With few centroids, the matrix product is faster if they are stored as columns.
    factors = (-2 * centroids.T).astype(np.float32, "C")
    squared_norms = np.vecdot(centroids, centroids).astype(np.float32)[:, None]
    margins = (2 * error * cloud.squares[rows] + FLOAT32_SAFE_MIN).astype(np.float32)
    weights = weights[rows]
    cluster_ids_uint8 = cluster_ids.astype(np.uint8)[:, None]
    labels = np.empty(len(rows), np.intp)
    is_resolved = np.empty(len(rows), bool)
    sums = np.zeros((search.k, search.dim))
    for chunk in row_slices(
        len(rows), max(search.dim, search.k // 2), _VALUES_PER_SLICE
    ):
        vectors = cloud.vectors.take(rows[chunk], axis=0)
        indices = zones[chunk]
        [candidates] = can_win[indices[0] : indices[-1] + 1].any(axis=0).nonzero()
        scores = factors.take(candidates, axis=1).T @ vectors.astype(np.float32).T
        scores += squared_norms[candidates]
        candidate_mask = (
            scores <= scores.min(axis=0) * (1 + error) + margins[chunk]
        ).view(np.uint8)
        is_resolved[chunk] = candidate_mask.sum(axis=0, dtype=np.uint8) == 1
        labels[chunk] = (candidate_mask * cluster_ids_uint8[candidates]).max(axis=0)
        assigned_weights = weights[chunk] * is_resolved[chunk]
        if len(candidates) > search.dim:
            sums += sum_by_cluster(
                vectors * assigned_weights[:, None], labels[chunk], search.k
            )
        else:
            [active] = candidate_mask.max(axis=1).nonzero()
            sums[cluster_ids[candidates[active]]] += (
                candidate_mask[active] * assigned_weights
            ) @ vectors
    unresolved = np.flatnonzero(~is_resolved)
    for chunk in row_slices(len(unresolved), search.dim):
        indices = unresolved[chunk]
        vectors = cloud.vectors[rows[indices]]
        labels[indices], _ = search.plain(vectors)
        sums += sum_by_cluster(
            vectors * weights[indices, None], labels[indices], search.k
        )
    return labels, sums


def _compute_costs(
    model: np.ndarray,
    cloud: PointCloud,
    weights: np.ndarray,
    labels: np.ndarray,
    squares: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Compute costs from sums, or from coordinate differences where cancellation is too severe."""
    k, dim = model.shape
    squares = squares + np.bincount(labels, weights, k) * np.vecdot(model, model)
    costs = squares - 2 * np.vecdot(model, sums)
    needs_recompute = squares > _MAX_CANCELLATION * costs
    if needs_recompute.any():
        costs[needs_recompute] = 0
        members = np.flatnonzero(needs_recompute[labels])
        for chunk in row_slices(len(members), dim, _VALUES_PER_SLICE):
            rows = members[chunk]
            dist2 = paired_dist2(cloud.vectors[rows], model[labels[rows]])
            costs += np.bincount(labels[rows], weights[rows] * dist2, k)
    return costs
