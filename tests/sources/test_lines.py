from pyspark.sql.types import StructType

from clusterframe.sources.lines import parse_lines

# Synthetic input lines, most of them deliberately malformed.
VALID_LINES = {
    "1,tcp,normal.": ("ok", 1.0, "tcp", "normal"),
    "-0.50, a ,x..\r": ("ok", -0.5, " a ", "x."),
    "007,,.": ("ok", 7.0, "", None),
    "1," + "9" * 400 + ",x": ("ok", 1.0, "9" * 400, "x"),
    "1,a,b.\n": ("ok", 1.0, "a", "b.\n"),
}
INVALID_LINES = {
    "empty": [None, "", "\r"],
    "field_count": ["\r\r", "1,a", "1,a,b,", '1,"a,b",c'],
    "bad_number": [
        f"{value},a,b" for value in ("", "?", " 1", "+1", "1e3", "1.", "NaN", "9" * 400)
    ],
}


def test_parse_lines_returns_fields_or_first_rejection_reason(spark):
    expected = VALID_LINES | {
        line: (status, None, None, None)
        for status, lines in INVALID_LINES.items()
        for line in lines
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "raw_line string")
    parsed_df = parse_lines(
        lines_df, StructType.fromDDL("size int, kind string, label string")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected
