"""In-memory centroid models and convergence criteria for training."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from clusterframe.errors import TooFewPoints, require
from clusterframe.functions.arrays import from_matrix, to_matrix
from clusterframe.sources.small import collect_if_small, collect_model

# In practice, training converges well before this limit.
DEFAULT_MAX_ITERATIONS = 1000

# The lower bound on the denominator of the relative cost improvement, and the absolute and relative
# (to the old value) tolerances within which a coordinate is considered unchanged.
COST_FLOOR = 1e-12
MOVEMENT_ATOL = 1e-8
MOVEMENT_RTOL = 1e-5


@dataclass(frozen=True, eq=False)
class Centroids:
    """An in-memory table of (cluster_id, centroid), sorted by cluster id."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        require(len(self.ids) > 0, "the model has no centroids")
        require(
            bool((self.ids[1:] > self.ids[:-1]).all()),
            "cluster ids must be unique and sorted",
        )

    @classmethod
    def of(cls, centroids: DataFrame | Self) -> Self:
        """Collect a centroid DataFrame to the driver, enforcing the model size limit."""
        if not isinstance(centroids, DataFrame):
            return centroids
        table = collect_model(centroids.select("cluster_id", "centroid"), "centroids")
        return cls.from_arrow(table)

    @classmethod
    def by_key(cls, centroids: DataFrame, key_col: str) -> dict[int, Self]:
        """Collect one model per value of `key_col` into a dict ordered by key."""
        table = collect_model(
            centroids.select(key_col, "cluster_id", "centroid"), "centroids"
        )
        table = table.sort_by(key_col)
        groups = np.unique(
            table[key_col].to_numpy(), return_index=True, return_counts=True
        )
        return {
            int(key): cls.from_arrow(table.slice(start, k))
            for key, start, k in zip(*groups)
        }

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Self:
        """Build a model from the `cluster_id` and `centroid` columns of an Arrow table."""
        table = table.sort_by("cluster_id")
        return cls(
            table["cluster_id"].to_numpy().astype(np.int64),
            to_matrix(table["centroid"]),
        )

    @classmethod
    def numbered(cls, vectors) -> Self:
        """Build a model from `vectors`, with sequential cluster ids starting at 0."""
        return cls(np.arange(len(vectors)), np.asarray(vectors, np.float64))

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def dim(self) -> int:
        return self.vectors.shape[1]

    def moved_to(self, vectors: np.ndarray) -> Self:
        """Return a new model with the same cluster ids and `vectors` as its centroids."""
        return type(self)(self.ids, vectors)

    def to_frame(self, spark: SparkSession, **columns) -> DataFrame:
        """Convert to a DataFrame. Each extra column is a scalar or has one value per cluster."""
        data = {"cluster_id": self.ids, "centroid": self.vectors, **columns}
        return spark.createDataFrame(
            pa.table({name: self._column(values) for name, values in data.items()})
        )

    def _column(self, values) -> pa.Array:
        if isinstance(values, int):
            return pa.array([values] * self.k, pa.int32())
        if isinstance(values, float | str):
            return pa.array([values] * self.k)
        return from_matrix(values) if np.ndim(values) == 2 else pa.array(values)


def centroid_frame(spark: SparkSession, centroids: DataFrame | Centroids) -> DataFrame:
    """Return the centroids as a DataFrame, converting an in-memory model if needed."""
    return centroids if isinstance(centroids, DataFrame) else centroids.to_frame(spark)


def held_if_small(centroids: DataFrame | Centroids) -> DataFrame | Centroids:
    """Collect a model within the broadcast limit, or return its DataFrame to score in slices."""
    if isinstance(centroids, Centroids):
        return centroids
    centroids_df = centroids.select("cluster_id", "centroid")
    collected = collect_if_small(centroids_df)
    return centroids_df if collected is None else Centroids.from_arrow(collected)


def model_dim(centroids: DataFrame | Centroids) -> int:
    """Return the dimension of an in-memory model or a centroid DataFrame."""
    return (
        centroids.dim
        if isinstance(centroids, Centroids)
        else vector_dim(centroids, "centroid")
    )


def vector_dim(rows: DataFrame, col: str) -> int:
    """Infer the dimension of the vectors in `col` from the first row."""
    first_row = rows.select(array_size(col)).first()
    if first_row is None:
        raise TooFewPoints(f"column {col!r} holds no vectors")
    require(bool(first_row[0]), f"column {col!r} holds a null or empty vector")
    return first_row[0]


def require_same_dim(point_dim: int, centroid_dim: int) -> None:
    """Raise an error if the point and centroid dimensions differ."""
    require(
        point_dim == centroid_dim,
        f"the points have {point_dim} dimensions, the model has {centroid_dim}",
    )


@dataclass(frozen=True)
class StopRule:
    """Convergence criteria for training.

    The cost criterion is checked every `check_every` iterations and is met when the relative
    improvement is at most `tol`, which includes any increase in cost. Set `tol=0` to disable it.
    The movement criterion is enabled by `on_movement` and is met when every centroid coordinate is
    unchanged within tolerance.
    """

    tol: float = 1e-4
    on_movement: bool = False
    check_every: int = 1

    def __post_init__(self):
        require(self.check_every >= 1, "check_every must be at least 1")

    def tests_cost(self, iterations: int) -> bool:
        """Return whether the cost criterion should be checked after this many iterations."""
        return self.tol > 0 and iterations % self.check_every == 0

    def by_cost(self, iterations: int, old_cost, new_cost):
        """Evaluate the cost criterion for a pair of costs, or element-wise for arrays of costs."""
        if not self.tests_cost(iterations):
            return np.zeros(np.shape(new_cost), bool)
        return (old_cost - new_cost) / np.maximum(old_cost, COST_FLOOR) <= self.tol

    def by_movement(self, old: np.ndarray, new: np.ndarray):
        """Evaluate the movement criterion for a pair of centroid matrices, or stacks of them."""
        if not self.on_movement:
            return np.zeros(new.shape[:-2], bool)
        return np.isclose(new, old, MOVEMENT_RTOL, MOVEMENT_ATOL).all(axis=(-2, -1))

    def reason(
        self,
        iterations: int,
        old: np.ndarray,
        new: np.ndarray,
        old_cost: float,
        new_cost: float,
    ) -> str | None:
        """Return the criterion that was met (`movement` or `cost`), or None if not converged."""
        if self.by_movement(old, new):
            return "movement"
        return "cost" if self.by_cost(iterations, old_cost, new_cost) else None


STOP_ON_COST = StopRule()
STOP_ON_MOVEMENT = StopRule(tol=0.0, on_movement=True)
NO_EARLY_STOPPING = StopRule(tol=0.0)
