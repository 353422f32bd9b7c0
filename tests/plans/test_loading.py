from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from clusterframe import TooFewPoints
from clusterframe.plans.loading import (
    ingest_lines,
    prepare_records,
    validate_points,
    write_shuffled,
)
from clusterframe.sources import lines as line_source
from clusterframe.sources.schemas import CONNECTION_FEATURES, CONNECTION_LINE_SCHEMA
from clusterframe.sources.tables import read_table


def read_column_in_file_order(folder, table, column):
    files = sorted(Path(folder.path().removeprefix("file:"), table).glob("part-*"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_repeated_ingestion_adds_only_new_lines(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "connection_lines")
    for batch_df in (lines.filter("line_id < 20"), lines, lines):
        output = ingest_lines(batch_df, CONNECTION_LINE_SCHEMA, str(tmp_path))
    records = output.read_all("records")
    rejected_df = output.read_all("quarantine")
    assert records.count() + rejected_df.count() == lines.distinct().count()
    assert records.columns == ["line_id", "file_name", *CONNECTION_LINE_SCHEMA.names]
    assert rejected_df.drop("reason").subtract(lines).isEmpty()


def test_each_line_is_parsed_once_for_both_outputs(
    spark, odd_dir, tmp_path, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    original_status = line_source._status
    counting_udf = udf(lambda line_status: parse_count.add(1) or line_status)
    monkeypatch.setattr(
        line_source, "_status", lambda schema: counting_udf(original_status(schema))
    )
    lines = read_table(spark, odd_dir, "connection_lines")
    ingest_lines(lines, CONNECTION_LINE_SCHEMA, str(tmp_path))
    assert parse_count.value == lines.distinct().count()


def test_every_row_is_accepted_or_quarantined_unchanged(spark, odd_dir, tmp_path):
    input_df = read_table(spark, odd_dir, "mixture_points")
    output = validate_points(input_df, 15, str(tmp_path))
    combined_df = output.read("points").union(
        output.read("quarantine").select(input_df.columns)
    )
    assert (
        combined_df.count() == input_df.count()
        and input_df.subtract(combined_df).isEmpty()
    )


def test_no_valid_points_raises_but_writes_quarantine(spark, tiny, tmp_path):
    with pytest.raises(TooFewPoints):
        validate_points(tiny, 3, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/*/quarantine")
    assert rejected_df.filter("reason = 'wrong_length'").count() == 5


def test_prepared_vectors_are_stored_in_shuffled_order(odd_archive, tmp_path):
    prepared = prepare_records(
        odd_archive.records, CONNECTION_FEATURES, "conn_id", "label", str(tmp_path)
    )
    keys = read_column_in_file_order(prepared, "vectors", "shuffle_key")
    assert keys == sorted(keys) and len(keys) == odd_archive.encoder.scaler.n
    assert sorted(read_column_in_file_order(prepared, "quarantine", "conn_id")) == [
        102,
        103,
        104,
        105,
    ]
    assert (
        prepared.read("scaler").count() == 41
        and prepared.read("dictionary").count() == 12
    )


def test_full_records_are_stored_in_shuffled_order(odd_archive, tmp_path):
    records = odd_archive.records
    shuffled = write_shuffled(records, "conn_id", str(tmp_path))
    assert read_column_in_file_order(shuffled, "records", "shuffle_pos") == list(
        range(records.count())
    )
    assert records.subtract(shuffled.read("records").drop("shuffle_pos")).isEmpty()
