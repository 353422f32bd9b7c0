"""Separating usable rows from those that would corrupt distances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, desc, expr, lit, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from clusterframe.errors import TooFewPoints, require
from clusterframe.functions.vectors import (
    without_whole_stage_codegen,
    is_valid_vector,
    quoted,
    string_array,
    vector_validation_error,
)


def valid_points(
    rows: DataFrame, dim: int, features_col: str = "features"
) -> DataFrame:
    """The rows whose vector has exactly `dim` non-null, finite elements."""
    return rows.filter(is_valid_vector(features_col, dim))


def invalid_points(
    rows: DataFrame, dim: int, features_col: str = "features"
) -> DataFrame:
    """All other rows, whole, with the `reason` and their number of elements in `n_values`."""
    verdict = {
        "reason": vector_validation_error(features_col, dim),
        "n_values": array_size(features_col),
    }
    return rows.filter(
        ~is_valid_vector(features_col, dim).eqNullSafe(True)
    ).withColumns(verdict)


def most_common_dim(rows: DataFrame, features_col: str = "features") -> int:
    """The length that most of the non-empty vectors have, the shortest on a tie."""
    lengths = rows.select(array_size(features_col).alias("dim")).filter("dim > 0")
    commonest = lengths.groupBy("dim").count().orderBy(desc("count"), "dim").first()
    if commonest is None:
        raise TooFewPoints(f"column {features_col!r} holds no vectors")
    return commonest.dim


def text_features(records: DataFrame, features: Sequence[str]) -> list[str]:
    """The features that the schema declares as text or bytes. All others must be numbers."""
    types = {field.name: field.dataType for field in records.schema}
    usable = StringType | BinaryType | NumericType | BooleanType
    unusable = [name for name in features if not isinstance(types.get(name), usable)]
    require(len(features) > 0, "name at least one feature")
    require(
        not unusable,
        f"these features are missing, or neither text nor numbers: {unusable}",
    )
    return [
        name for name in features if isinstance(types[name], StringType | BinaryType)
    ]


def is_complete(records: DataFrame, features: Sequence[str]) -> Column:
    """True where every feature is non-null and, if numeric, finite. Never null."""
    return expr(_conjunction([_is_usable_sql(records, name) for name in features]))


def count_missing_features(records: DataFrame, features: Sequence[str]) -> Column:
    """The number of features that are null or, if numeric, not finite."""
    verdicts = ", ".join(_is_usable_sql(records, name) for name in features)
    return expr(f"size(filter(array({verdicts}), usable -> NOT usable))")


def incomplete_records(records: DataFrame, features: Sequence[str]) -> DataFrame:
    """The records that are not complete, whole, with the `reason` and the first `bad_feature`."""
    branches = " ".join(
        f"WHEN NOT {_is_usable_sql(records, name)} THEN {position}"
        for position, name in enumerate(features)
    )
    bad_feature = string_array(features)[expr(f"CASE {branches} END")]
    return records.filter(~is_complete(records, features)).withColumns(
        {
            "reason": lit("incomplete"),
            "bad_feature": without_whole_stage_codegen(bad_feature),
        }
    )


def sanitize_weight(weight_col: str) -> Column:
    """The weight as a double; a null, negative or non-finite weight counts as 0."""
    weight = col(weight_col).cast("double")
    return when((weight > 0) & (weight < float("inf")), weight).otherwise(0.0)


def _is_usable_sql(records: DataFrame, name: str) -> str:
    column = quoted(name)
    if isinstance(records.schema[name].dataType, FloatType | DoubleType):
        return f"({column} IS NOT NULL AND abs({column}) < double('inf'))"
    return f"({column} IS NOT NULL)"


def _conjunction(conditions: list[str]) -> str:
    """AND as a balanced tree, which the analyzer can walk for thousands of columns."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return (
        f"({_conjunction(conditions[:middle])} AND {_conjunction(conditions[middle:])})"
    )
