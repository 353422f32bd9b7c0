"""Parse lines of comma-separated text into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    expr,
    octet_length,
    split,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType, StructType

from clusterframe.functions.vectors import without_whole_stage_codegen

# An optional minus sign, ASCII digits and an optional fractional part.
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+"
_TEXT_PATTERN = r"[^,]*+"

# Minimum number of digits needed to overflow a double. Shorter lines cannot overflow.
_OVERFLOW_DIGITS = 309


def parse_lines(
    lines: DataFrame, layout: StructType, label_col: str = "label"
) -> DataFrame:
    """Parse `raw_line` using the schema `layout` and add a `status` column with the outcome.

    `status` is the first match among `empty`, `field_count`, `bad_number` and `ok`. Parsed fields
    are null unless it is `ok`. One trailing carriage return is stripped; there is no quote
    handling or whitespace trimming. Numeric fields are cast to double regardless of their
    declared type, because the text can contain any number. One trailing period is stripped from
    the label, and a label that is then empty becomes null.
    """
    fields = [
        _parse_field(layout, position, label_col) for position in range(len(layout))
    ]
    fields[0] = without_whole_stage_codegen(fields[0])
    return (
        lines.withColumn("status", _status(layout))
        .withColumn("_fields", when(col("status") == "ok", split("raw_line", ",")))
        .withColumns(dict(zip(layout.names, fields)))
        .drop("_fields")
    )


def _status(layout: StructType) -> Column:
    """Build the parse status expression.

    A valid line needs one regex match. Only malformed or very long lines get further checks.
    """
    line = col("raw_line")
    numeric_mask = [isinstance(field.dataType, NumericType) for field in layout]
    pattern = ",".join(
        _NUMBER_PATTERN if is_numeric else _TEXT_PATTERN for is_numeric in numeric_mask
    )
    fields = split(line, ",", len(layout) + 1)
    overflow_mask = zip_with(
        fields,
        expr(f"array({', '.join(map(str, numeric_mask))})"),
        lambda field, is_numeric: is_numeric
        & (F.abs(field.try_cast("double")) == float("inf")),
    )
    has_overflow = (octet_length(line) >= _OVERFLOW_DIGITS) & array_contains(
        overflow_mask, True
    )
    return (
        when(line.isNull() | line.isin("", "\r"), "empty")
        .when(
            line.rlike(rf"\A{pattern}\r?\z"),
            when(has_overflow, "bad_number").otherwise("ok"),
        )
        .when(array_size(fields) != len(layout), "field_count")
        .otherwise("bad_number")
    )


def _parse_field(layout: StructType, position: int, label_col: str) -> Column:
    field = layout[position]
    value_sql = f"_fields[{position}]"
    if position == len(layout) - 1:
        value_sql = rf"regexp_replace({value_sql}, r'\r\z', '')"
    if isinstance(field.dataType, NumericType):
        value_sql = f"try_cast({value_sql} AS double)"
    elif field.name == label_col:
        value_sql = rf"nullif(regexp_replace({value_sql}, r'\.\z', ''), '')"
    return expr(value_sql)
