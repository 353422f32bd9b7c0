"""Helpers for building small test inputs and inspecting results and query plans."""

import contextlib
import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clusterframe.functions import packing
from clusterframe.functions.arrays import from_matrix


def make_points_df(spark, vectors, **columns) -> DataFrame:
    """Build an (id, features, ...) DataFrame with sequential ids starting at 0."""
    features = pa.array(
        [list(map(float, vector)) for vector in vectors], pa.list_(pa.float64())
    )
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(features)), "features": features, **columns})
    )


def make_blobs(n: int, dim: int = 3, k: int = 5, seed: int = 0) -> np.ndarray:
    """Generate `n` points around `k` well-separated centres."""
    rng = np.random.default_rng(seed)
    return rng.normal(0, 10, (k, dim))[rng.integers(0, k, n)] + rng.normal(
        size=(n, dim)
    )


def make_blocks(vectors: np.ndarray, **columns) -> list[packing.Block]:
    """Pack points into blocks as a task would, in batches of 10,000 with ids starting at 0."""
    table = pa.table(
        {"vector": from_matrix(vectors), "id": np.arange(len(vectors)), **columns}
    )
    rows = packing.iter_packed_rows(
        packing.pack_batches(iter(table.to_batches(10_000)))
    )
    return list(map(packing.unpack, rows))


def collect_columns(rows: DataFrame, *order: str) -> dict[str, np.ndarray]:
    """Collect each column as an array, sorted by `order`. Vectors become matrices if possible."""
    table = rows.toArrow()
    table = table.sort_by([(name, "ascending") for name in order]) if order else table
    return {name: _as_array(values) for name, values in table.to_pydict().items()}


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


@contextlib.contextmanager
def session_setting(spark, name: str, value):
    """Temporarily override a Spark session setting."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def _as_array(values: list) -> np.ndarray:
    try:
        return np.array(values)
    except ValueError:
        return np.fromiter(values, object)


def get_shuffle_row_counts(rows: DataFrame, col: str) -> list[int]:
    """Return the row count of each shuffle that includes `col`. Collect `rows` before calling."""
    counts = []
    stack = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange" and col in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts
