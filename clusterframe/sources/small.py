"""Collect or broadcast small tables after checking them against row and byte limits."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from clusterframe.errors import ModelTooLarge
from clusterframe.functions.vectors import quoted

# Row and byte limits for a model, dictionary or lookup table held in a single process.
MAX_ROWS_SETTING = "spark.clusterframe.maxBroadcastRows"
MAX_BYTES_SETTING = "spark.clusterframe.maxBroadcastBytes"
DEFAULT_MAX_ROWS = 200_000
DEFAULT_MAX_BYTES = 128 << 20

_BYTES_PER_NUMBER = 8
_VARIABLE_SIZE_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's byte limit for collected or broadcast data."""
    return int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))


def max_broadcast_rows(spark: SparkSession, width: int = 1) -> int:
    """Return the session's collect and broadcast row limit for rows of `width` numeric values."""
    max_rows = int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    return min(
        max_rows, max(1, max_broadcast_bytes(spark) // (_BYTES_PER_NUMBER * width))
    )


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if the row or byte limit is exceeded.

    DataFrames with variable-size columns, such as strings or arrays, are evaluated twice: once
    to estimate their size and once to collect them.
    """
    spark = rows.sparkSession
    max_rows = max_broadcast_rows(spark, len(rows.columns))
    if any(isinstance(field.dataType, _VARIABLE_SIZE_TYPES) for field in rows.schema):
        size_expr = sum(
            _estimate_value_bytes(col(quoted(field.name)), field.dataType)
            for field in rows.schema
        )
        row_sizes = (
            rows.select(size_expr).limit(max_rows + 1).toArrow().column(0).to_numpy()
        )
        within_limits = len(
            row_sizes
        ) <= max_rows and row_sizes.sum() <= max_broadcast_bytes(spark)
        return rows.toArrow() if within_limits else None
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_model(rows: DataFrame, description: str) -> pa.Table:
    """Collect `rows`, or raise ModelTooLarge with `description` if they exceed the size limits."""
    table = collect_if_small(rows)
    if table is None:
        raise _model_too_large_error(rows.sparkSession, description)
    return table


def require_within_broadcast_limit(
    spark: SparkSession, rows: int, description: str, width: int = 1
) -> None:
    """Raise ModelTooLarge if `rows` exceeds the limit for rows of `width` numeric values."""
    if rows > max_broadcast_rows(spark, width):
        raise _model_too_large_error(spark, description)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast `lookup_df` if it is within the size limits, else leave it for a shuffle join."""
    table = collect_if_small(lookup_df)
    if table is None:
        return lookup_df
    return broadcast(lookup_df.sparkSession.createDataFrame(table, lookup_df.schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, ignoring keys that are not in the schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def _model_too_large_error(spark: SparkSession, description: str) -> ModelTooLarge:
    return ModelTooLarge(
        f"more than {max_broadcast_rows(spark)} {description}, or over {max_broadcast_bytes(spark)} bytes "
        f"of them; {MAX_ROWS_SETTING} and {MAX_BYTES_SETTING} set these bounds"
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if not isinstance(data_type, _VARIABLE_SIZE_TYPES):
        return lit(_BYTES_PER_NUMBER)
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, _VARIABLE_SIZE_TYPES
    ):
        size_expr = array_size(value).cast("long") * _BYTES_PER_NUMBER
    else:
        size_expr = octet_length(value.cast("string")).cast("long")
    return coalesce(size_expr, lit(0))
