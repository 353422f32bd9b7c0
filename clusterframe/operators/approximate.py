"""Approximate cluster assignment for thousands of centroids, with a per-row error bound."""

from functools import partial

from pyspark.sql import DataFrame

from clusterframe.errors import require
from clusterframe.functions.cells import pruned_search
from clusterframe.model import Centroids
from clusterframe.operators.scoring import assign_clusters


def approx_assign_clusters(
    points: DataFrame,
    centroids: DataFrame | Centroids,
    max_extra_cost: float = 0.0,
    features_col: str = "features",
) -> DataFrame:
    """Add `cluster_id` and the exact `dist2` to that centroid, using a pruned search.

    A group of centroids is pruned only if a lower bound proves that the point's `dist2` is within
    a relative error of `max_extra_cost` of the minimum. The bound is not calibrated on a sample,
    so it also holds for outliers. It does not limit how many points have a slightly closer
    centroid; if that count matters, keep the default, which gives exact assignments.
    """
    require(max_extra_cost >= 0, "the allowed error cannot be negative")
    search = partial(pruned_search, slack=max_extra_cost)
    return assign_clusters(points, centroids, features_col, searcher=search)
