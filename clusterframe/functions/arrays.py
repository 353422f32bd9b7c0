"""Helpers for Arrow UDFs and for converting between list columns and NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from clusterframe.errors import require

_VALIDATION_HINT = "; pass the table through valid_points first"


def nondeterministic_arrow_udf(return_type: DataType | str) -> Callable:
    """Return a decorator for an Arrow UDF that Spark must evaluate only once per row.

    The optimizer duplicates a deterministic UDF into every filter on its result, including the
    null checks that it infers from joins. Marking the UDF nondeterministic prevents that.
    """
    return lambda func: arrow_udf(func, return_type).asNondeterministic()


def to_matrix(vectors: pa.Array | pa.ChunkedArray, finite: bool = True) -> np.ndarray:
    """Convert a list column to a float64 matrix with one row per vector, zero-copy if possible.

    Raises `InvalidInput` for null, empty or ragged vectors. If `finite` is true, null, NaN and
    infinite elements are also rejected.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.empty((0, 0))
    require(vectors.null_count == 0, "found a null vector" + _VALIDATION_HINT)
    lengths = np.diff(vectors.offsets.to_numpy())
    require(
        0 < lengths.min() == lengths.max(),
        "found empty or unequally long vectors" + _VALIDATION_HINT,
    )
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    require(
        not finite or np.isfinite(values).all(),
        "found a null or non-finite element" + _VALIDATION_HINT,
    )
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = pa.array(np.arange(n_rows + 1) * n_cols, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))
