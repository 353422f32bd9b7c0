"""Helpers for comparing tables with floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_close(actual, expected, message: str = "") -> None:
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=message)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    The non-float, non-list columns are the sort key, so they must uniquely identify a row.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    key_cols = [field.name for field in actual.schema if _is_exact_type(field.type)]
    if key_cols:
        sort_keys = [(name, "ascending") for name in key_cols]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(actual[name], expected[name], name)


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(rows.toArrow(), connection.sql(sql).to_arrow_table())


def _is_exact_type(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))


def _assert_same_column(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        assert_close(actual.to_numpy(), expected.to_numpy(), name)
    else:
        assert actual.to_pylist() == expected.to_pylist(), name
