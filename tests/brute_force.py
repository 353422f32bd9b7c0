"""Brute-force reference implementations used to verify the distributed algorithms."""

import numpy as np

from clusterframe.functions.draws import DEFAULT_SEED, uniform_array
from clusterframe.operators.updates import batch_seed
from tests.compare import assert_close


def nearest(points, centroids):
    labels = np.zeros(len(points), int)
    min_dist2 = np.full(len(points), np.inf)
    for cluster, centroid in enumerate(np.asarray(centroids)):
        dist2 = ((points - centroid) ** 2).sum(axis=1)
        labels[dist2 < min_dist2] = cluster
        min_dist2 = np.minimum(min_dist2, dist2)
    return labels, min_dist2


def cost(points, centroids) -> float:
    return nearest(points, centroids)[1].mean()


def sizes(points, centroids):
    return np.bincount(nearest(points, centroids)[0], minlength=len(centroids))


def lloyd(points, centroids, budget=1000):
    """Run Lloyd's algorithm and return the final centroids and the number of iterations."""
    centroids = np.array(centroids, float)
    labels, dist2 = nearest(points, centroids)
    for iteration in range(1, budget + 1):
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        old_cost = dist2.mean()
        labels, dist2 = nearest(points, centroids)
        if (old_cost - dist2.mean()) / max(old_cost, 1e-12) <= 1e-4:
            return centroids, iteration
    return centroids, budget


def minibatch(ids, points, centroids, fraction, iterations):
    """Yield the centroids and cumulative point counts per cluster after each mini-batch."""
    centroids, counts = np.array(centroids, float), np.zeros(len(centroids), int)
    for iteration in range(1, iterations + 1):
        batch = points[
            uniform_array(ids, batch_seed(DEFAULT_SEED, iteration)) < fraction
        ]
        labels, _ = nearest(batch, centroids)
        for cluster, count in zip(*np.unique(labels, return_counts=True)):
            counts[cluster] += count
            delta = batch[labels == cluster].mean(axis=0) - centroids[cluster]
            centroids[cluster] += delta / (counts[cluster] + 1) ** 0.5
        yield centroids.copy(), counts.copy()


def assert_trained(
    points, seeds, centroids, iterations=None, final_cost=None, budget=1000
):
    """Assert that Lloyd's algorithm initialized with `seeds` produces `centroids`."""
    expected, expected_iterations = lloyd(points, seeds, budget)
    assert_close(centroids, expected)
    assert iterations in (None, expected_iterations)
    if final_cost is not None:
        assert_close(final_cost, cost(points, expected))


def assert_vectors_in_points(vectors, points):
    """Assert that every vector matches one of `points` within tolerance."""
    for vector in vectors:
        assert np.abs(points - vector).max(axis=1).min() < 1e-9
