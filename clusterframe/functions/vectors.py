"""Column expressions over dense vectors, stored as arrays of doubles.

Wide expressions are built as one SQL string, which takes a single JVM call; the Column API needs
several per coordinate. Short vectors are unrolled because Spark generates code for plain
expressions but interprets lambdas per element. Unrolling long vectors would overload the planner.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    collect_list,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_MAX_UNROLLED_DIM = 96


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Build a literal string array. Values must not contain newlines."""
    return split(lit("\n".join(values)), "\n")


def vector_of(exprs: Iterable[str]) -> Column:
    """Build a vector of doubles from one SQL expression per coordinate."""
    return F.expr(f"array({', '.join(f'double({expr})' for expr in exprs)})")


def vector_by_axis(dim: int, coordinate_sql: Callable[[str], str]) -> Column:
    """Build a vector of doubles; `coordinate_sql` maps a 0-based axis to its value, both as SQL."""
    if dim > _MAX_UNROLLED_DIM:
        return F.expr(
            f"transform(sequence(0, {dim - 1}), axis -> double({coordinate_sql('axis')}))"
        )
    return without_whole_stage_codegen(
        vector_of(coordinate_sql(str(axis)) for axis in range(dim))
    )


def scaled_terms(
    exprs: Iterable[str], means: Sequence[float], scales: Sequence[float]
) -> Column:
    """Build a vector of (expr - mean) / scale for each SQL expression."""
    scaled = vector_of(
        f"(double({expr}) - {_double_literal(mean)}) / {_double_literal(scale)}"
        for expr, mean, scale in zip(exprs, means, scales, strict=True)
    )
    return without_whole_stage_codegen(scaled)


def scaled_vector(col: str, means: Sequence[float], scales: Sequence[float]) -> Column:
    """Standardize each coordinate of a vector column, as in `scaled_terms`."""
    if len(means) <= _MAX_UNROLLED_DIM:
        return scaled_terms(_coordinates(col, len(means)), means, scales)
    centred = zip_with(
        col, vector_of(map(_double_literal, means)), lambda value, mean: value - mean
    )
    return zip_with(
        centred,
        vector_of(map(_double_literal, scales)),
        lambda value, scale: value / scale,
    )


def without_whole_stage_codegen(expr: Column) -> Column:
    """Exclude an expression from whole-stage codegen without changing its value.

    Whole-stage codegen fuses a scan, its filters and a projection into one method. The JVM does not
    JIT-compile methods over 8,000 bytes, so they run ten times slower; 40 scaled columns reach that
    limit. A trivial lambda makes Spark generate the projection separately, in small methods.
    """
    return when(F.expr("exists(array(true), always -> always)"), expr)


def collect_vector(value_col: str, position_col: str = "dim") -> Column:
    """Aggregate one row per coordinate into a vector (the inverse of `posexplode`)."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]


def vector_sum(col: str, dim: int) -> Column:
    """Aggregate vectors into their element-wise sum."""
    if dim > _MAX_UNROLLED_DIM:
        return vector_to_array(Summarizer.sum(array_to_vector(F.col(col))))
    return vector_of(f"sum({expr})" for expr in _coordinates(col, dim))


def vector_mean(sum_col: str, count_col: str) -> Column:
    """Divide a vector sum by its count, returning null if the count is 0."""
    count = F.col(count_col)
    return when(count > 0, transform(sum_col, lambda total: total / count))


def dist2(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two vector columns."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def is_valid_vector(col: str, dim: int) -> Column:
    """Return true if `col` has exactly `dim` non-null, finite elements, otherwise false or null."""
    # array_contains returns null if nothing matches and an element is null; NaN sorts above inf.
    name = quoted(col)
    return F.expr(
        f"array_size({name}) = {dim} AND NOT array_contains({name}, float('-inf'))"
        f" AND array_max({name}) < float('inf')"
    )


def vector_validation_error(col: str, dim: int) -> Column:
    """Return the first validation error for the vector in `col`, or null if it is valid."""
    vector = F.col(quoted(col))
    return (
        when(is_valid_vector(col, dim), lit(None).cast("string"))
        .when(vector.isNull(), "null_vector")
        .when(array_size(vector) != dim, "wrong_length")
        .when(sort_array(vector)[0].isNull(), "null_element")
        .otherwise("not_finite")
    )


def _coordinates(col: str, dim: int) -> list[str]:
    return [f"{quoted(col)}[{axis}]" for axis in range(dim)]


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"
