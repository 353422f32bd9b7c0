"""Compare stored versions of a model. All versions are scored in a single scan of the points."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    avg,
    bool_and,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType

from clusterframe.errors import require
from clusterframe.functions.arrays import nondeterministic_arrow_udf, to_matrix
from clusterframe.functions.distances import NearestSearch
from clusterframe.functions.draws import DEFAULT_SEED, derive_seed, sample_rows
from clusterframe.model import (
    COST_FLOOR,
    MOVEMENT_ATOL,
    MOVEMENT_RTOL,
    Centroids,
    StopRule,
    model_dim,
    require_same_dim,
)
from clusterframe.operators.ordering import spread
from clusterframe.operators.scoring import (
    LARGE_MODEL_THRESHOLD,
    MATCH_SCHEMA,
    assign_clusters,
    match_array,
)
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import collect_model, max_broadcast_rows

STOP_ON_COST_OR_MOVEMENT = StopRule(on_movement=True)


def cost_history(
    points: DataFrame,
    models: DataFrame,
    version_col: str = "iteration",
    features_col: str = "features",
) -> DataFrame:
    """Return (version, k, cost) for a model table of (version, cluster_id, centroid)."""
    versions = _ModelVersions(models, version_col)
    costs = versions.distances(points, features_col).agg(avg("dist2").alias("cost"))
    return versions.index.join(costs, "place", "left").select(version_col, "k", "cost")


def estimate_costs(
    points: DataFrame,
    models: DataFrame,
    fraction: float,
    version_col: str = "iteration",
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Return (version, n_sampled, cost_estimate, std_error) using one shared random sample."""
    versions = _ModelVersions(models, version_col)
    sample = sample_rows(points, id_col, fraction, derive_seed(seed, "cost estimate"))
    estimates = versions.distances(sample, features_col).agg(
        count("*").alias("n_sampled"),
        avg("dist2").alias("cost_estimate"),
        (stddev_samp("dist2") / sqrt(count("*"))).alias("std_error"),
    )
    return (
        versions.index.join(estimates, "place", "left")
        .fillna(0, "n_sampled")
        .select(version_col, "n_sampled", "cost_estimate", "std_error")
    )


def assignment_changes(
    points: DataFrame,
    models: DataFrame,
    version_col: str = "iteration",
    features_col: str = "features",
) -> DataFrame:
    """Count cluster assignment transitions between consecutive versions.

    Returns (version, from_cluster, to_cluster, n).
    """
    versions = _ModelVersions(models, version_col)
    transitions = (
        versions.matches(points, features_col)
        .select(col("matches.cluster_id").alias("clusters"))
        .select("clusters", posexplode("clusters").alias("place", "to_cluster"))
        .filter("place > 0")
        .groupBy(
            "place", expr("clusters[place - 1]").alias("from_cluster"), "to_cluster"
        )
        .agg(count("*").alias("n"))
    )
    return versions.index.join(transitions, "place").drop("place", "k")


def check_convergence(
    points: DataFrame,
    models: DataFrame,
    rule: StopRule = STOP_ON_COST_OR_MOVEMENT,
    version_col: str = "iteration",
    features_col: str = "features",
) -> DataFrame:
    """Check convergence between consecutive versions by cost and by centroid movement.

    Returns (version, prev_cost, cost, rel_improvement, by_cost, max_shift, by_movement,
    converged). A check is false if `rule` disables it or does not schedule it for that version.
    """
    versions = _ModelVersions(models, version_col)
    costs = versions.distances(points, features_col).agg(avg("dist2").alias("cost"))
    # The unpartitioned window is safe: there is only one row per version.
    costs = costs.withColumn("prev_cost", lag("cost").over(Window.orderBy("place")))
    improvement = (col("prev_cost") - col("cost")) / greatest(
        "prev_cost", lit(COST_FLOOR)
    )
    cost_check_indices = [
        idx for idx in range(len(versions.numbers)) if rule.tests_cost(idx)
    ]
    return (
        versions.movements()
        .join(costs, "place", "left")
        .select(
            version_col,
            "prev_cost",
            "cost",
            improvement.alias("rel_improvement"),
            (col("place").isin(cost_check_indices) & (improvement <= rule.tol)).alias(
                "by_cost"
            ),
            "max_shift",
            (col("is_still") & rule.on_movement).alias("by_movement"),
        )
        .withColumn("converged", col("by_cost") | col("by_movement"))
    )


class _ModelVersions:
    """The versions in a model table.

    `index` holds each version's `k` and its zero-based position in ascending order (`place`).
    """

    def __init__(self, models: DataFrame, version_col: str):
        self._models = models.select(version_col, "cluster_id", "centroid")
        self._version_col = version_col
        sizes = models.groupBy(version_col).agg(count("*").cast("int").alias("k"))
        index = collect_model(sizes, "model versions").sort_by(version_col)
        require(index.num_rows > 0, "there are no models to score")
        self.numbers = index[version_col].to_pylist()
        self._centroids = sum(index["k"].to_pylist())
        positions = pa.array(range(index.num_rows), pa.int32())
        self.index = models.sparkSession.createDataFrame(
            index.append_column("place", positions)
        )

    def matches(self, points: DataFrame, features_col: str) -> DataFrame:
        """Return each point's nearest centroid in every version as the array column `matches`."""
        points = points.select(features_col)
        row_width = model_dim(self._models) + 2
        if self._centroids > max_broadcast_rows(points.sparkSession, row_width):
            return self._match_one_by_one(points, features_col)
        models = Centroids.by_key(self._models, self._version_col)
        points = spread(points) if self._centroids >= LARGE_MODEL_THRESHOLD else points
        return points.select(
            _match_all_versions(list(models.values()), features_col).alias("matches")
        )

    def distances(self, points: DataFrame, features_col: str) -> GroupedData:
        """Return each point's `dist2` in every version, grouped by version position (`place`)."""
        exploded_dist2 = posexplode("matches.dist2").alias("place", "dist2")
        return (
            self.matches(points, features_col).select(exploded_dist2).groupBy("place")
        )

    def movements(self) -> DataFrame:
        """Return `max_shift` and `is_still` for each version after the first.

        Centroids are joined to those of the previous version on `cluster_id`.
        """
        indexed_models = self._models.join(self.index, self._version_col)
        previous = indexed_models.selectExpr(
            "place + 1 AS place", "cluster_id", "centroid AS old"
        )
        current = indexed_models.selectExpr("place", "cluster_id", "centroid AS new")
        shifts = zip_with("old", "new", lambda a, b: F.abs(b - a))
        within_tolerance = zip_with(
            "old",
            "new",
            lambda a, b: F.abs(b - a) <= MOVEMENT_ATOL + MOVEMENT_RTOL * F.abs(a),
        )
        return (
            previous.join(current, ["place", "cluster_id"], "full")
            .groupBy("place")
            .agg(
                F.max(array_max(shifts)).alias("max_shift"),
                bool_and(array_min(within_tolerance).eqNullSafe(True)).alias(
                    "is_still"
                ),
            )
            .join(self.index.filter("place > 0"), "place")
        )

    def _match_one_by_one(self, points: DataFrame, features_col: str) -> DataFrame:
        """Score one version per pass when the versions are too large to broadcast together."""
        points = points.withColumn("matches", array().cast(ArrayType(MATCH_SCHEMA)))
        for version in self.numbers:
            model = self._models.filter(col(self._version_col) == version)
            matches = array_append("matches", struct("dist2", "cluster_id")).alias(
                "matches"
            )
            scored = assign_clusters(points, model, features_col)
            points = checkpoint_dataframe(scored.select(features_col, matches))
        return points


def _match_all_versions(models: Sequence[Centroids], features_col: str) -> Column:
    searches = [NearestSearch(model.vectors) for model in models]
    ids_by_version = [model.ids for model in models]

    @nondeterministic_arrow_udf(ArrayType(MATCH_SCHEMA))
    def find_nearest_per_version(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        dist2 = np.empty((len(points), len(searches)))
        cluster_ids = np.empty(dist2.shape, np.int64)
        for version_idx, search in enumerate(searches):
            require_same_dim(points.shape[1], search.dim)
            nearest_idx, dist2[:, version_idx] = search(points)
            cluster_ids[:, version_idx] = ids_by_version[version_idx][nearest_idx]
        offsets = np.arange(0, dist2.size + 1, len(searches), np.int32)
        return pa.ListArray.from_arrays(
            offsets, match_array(dist2.ravel(), cluster_ids.ravel())
        )

    return find_nearest_per_version(features_col)
