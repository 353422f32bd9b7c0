"""Standardize vectors to mean 0 and variance 1 in every dimension."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    count,
    posexplode,
    raise_error,
    stddev_pop,
    when,
)

from clusterframe.errors import TooFewPoints, require
from clusterframe.functions.vectors import (
    collect_vector,
    quoted,
    scaled_vector,
    vector_by_axis,
)
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import broadcast_if_small, collect_model


@dataclass(frozen=True, eq=False)
class Scaler:
    """The mean and scale of each dimension, fitted on `n` points."""

    n: int
    mean: np.ndarray
    scale: np.ndarray

    def __post_init__(self):
        finite = np.isfinite(self.mean) & np.isfinite(self.scale)
        require(
            finite.all(),
            f"dimensions {np.flatnonzero(~finite)} overflow double precision",
        )

    @classmethod
    def of(cls, scaler: DataFrame | Self) -> Self:
        """Collect a (dim, n, mean, scale) DataFrame, or return an existing scaler unchanged."""
        if not isinstance(scaler, DataFrame):
            return scaler
        return cls.from_arrow(collect_model(scaler, "dimensions"))

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Self:
        """Build a scaler from an Arrow table of (dim, n, mean, scale)."""
        if not table.num_rows:
            raise TooFewPoints("there are no points to learn a scaler from")
        table = table.sort_by("dim")
        return cls(
            table["n"][0].as_py(), table["mean"].to_numpy(), table["scale"].to_numpy()
        )

    @classmethod
    def identity(cls, n: int, dim: int) -> Self:
        """Return a no-op scaler with mean 0 and scale 1."""
        return cls(n, np.zeros(dim), np.ones(dim))

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Standardize in-memory vectors, such as a model's centroids."""
        return (vectors - self.mean) / self.scale


def fit_scaler(
    points: DataFrame, by: Sequence[str] = (), features_col: str = "features"
) -> DataFrame:
    """Compute (dim, n, mean, scale) per dimension and `by` group. Supports streaming input.

    The scale is the population standard deviation, or 1 where all values are equal.
    """
    is_constant = F.min("_value") == F.max("_value")
    stddev = stddev_pop("_value")
    return (
        points.select(*by, posexplode(features_col).alias("dim", "_value"))
        .groupBy(*by, "dim")
        .agg(
            count("*").alias("n"),
            when(is_constant, F.min("_value")).otherwise(avg("_value")).alias("mean"),
            when(is_constant | (stddev == 0), 1.0).otherwise(stddev).alias("scale"),
        )
    )


def standardize(
    rows: DataFrame, scaler: DataFrame | Scaler, col: str = "features"
) -> DataFrame:
    """Replace the vectors in `col` with (value - mean) / scale, without a shuffle."""
    scaler = Scaler.of(scaler)
    dim = len(scaler.mean)
    scaled = scaled_vector(col, scaler.mean, scaler.scale)
    dim_error = raise_error(f"a vector does not have the scaler's {dim} dimensions")
    return rows.withColumn(
        col, when(array_size(col) == dim, scaled).otherwise(dim_error)
    )


@dataclass(frozen=True)
class GroupScaler:
    """One scaler per value of `group_col`, stored in a DataFrame to allow any number of groups."""

    table: DataFrame
    group_col: str
    dim: int

    @classmethod
    def fit(
        cls, points: DataFrame, group_col: str, dim: int, features_col: str = "features"
    ) -> Self:
        """Fit the scalers for all groups in one scan."""
        stats_df = (
            fit_scaler(points, [group_col], features_col)
            .groupBy(group_col)
            .agg(
                collect_vector("mean").alias("_mean"),
                collect_vector("scale").alias("_scale"),
            )
        )
        return cls(broadcast_if_small(checkpoint_dataframe(stats_df)), group_col, dim)

    def standardize(self, rows: DataFrame, col: str = "features") -> DataFrame:
        """Standardize each row with its group's scaler, dropping rows from unknown groups."""
        scaled = vector_by_axis(
            self.dim,
            lambda axis: f"({quoted(col)}[{axis}] - _mean[{axis}]) / _scale[{axis}]",
        )
        return (
            rows.join(self.table, self.group_col)
            .withColumn(col, scaled)
            .select(*rows.columns)
        )
