"""Integer vector utilities: quantisation and exact arithmetic at any magnitude."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, greatest, least, lit, transform

from clusterframe.llm.support.batches import flat
from clusterframe.llm.support.tables import column

LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1

# Quantised components are clamped to this magnitude so that their differences fit in 64 bits.
MAX_COMPONENT = 2**62 - 1


def quantise_vectors(
    rows: DataFrame, id_col: str, vector_col: str, scale: float, **extra_cols: Column
) -> DataFrame:
    """Return `(id, vector, *extra_cols)` with each component quantised to `floor(scale * x)`.

    Drops rows whose vector is null or contains a null or non-finite component.
    """

    def quantise(value: Column) -> Column:
        floored = floor(value.cast("double") * scale)
        return greatest(lit(-MAX_COMPONENT), least(lit(MAX_COMPONENT), floored))

    selected = rows.select(
        column(id_col).cast("long"), column(vector_col), *extra_cols.values()
    )
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_rows = selected.toDF("id", "vector", *extra_cols).filter(is_finite)
    return valid_rows.withColumn("vector", transform("vector", quantise))


def bucket_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group rows into power-of-two buckets by `vector` length."""
    buckets = np.frexp(batch["vector"].value_lengths().to_numpy())[1]
    for bucket in np.unique(buckets):
        yield batch.filter(buckets == bucket)


def pad_vectors(vectors: pa.Array, multiple_of: int = 1) -> np.ndarray:
    """Zero-pad vectors into a matrix whose width is a positive multiple of `multiple_of`."""
    lengths = vectors.value_lengths().to_numpy()
    width = -(-lengths.max(initial=1) // multiple_of) * multiple_of
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = flat(vectors)
    return matrix


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def select_exact_dtype(bound: int) -> type:
    """Return the fastest dtype with exact addition and multiplication for integers up to `bound`."""
    if bound < 2**24:
        return np.float32
    if bound < 2**53:
        return np.float64
    return np.int64 if bound <= GREATEST_LONG else object


def clamp_to_int64(values: np.ndarray) -> np.ndarray:
    """Cast values of a `select_exact_dtype` dtype to int64, clamping any that are out of range."""
    if values.dtype == object:
        values = np.clip(values, LEAST_LONG, GREATEST_LONG)
    return values.astype(np.int64)
