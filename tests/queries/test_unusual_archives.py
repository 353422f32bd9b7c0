"""Test jobs on valid edge-case archives: high-cardinality labels and huge or missing values."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_repeat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from clusterframe.queries import preparation, scoring, serving
from clusterframe.queries.inputs import archive, load_connections, feed
from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_CATEGORICAL_COLS,
)
from tests.compare import assert_close
from tests.frames import collect_columns

NUM_LABELS = 20_000


def write_archive(df, output_dir) -> str:
    df.write.parquet(f"{output_dir}/net_connections.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def many_labels(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("labels")
    feed(spark, data_dir).write.parquet(f"{output_dir}/connection_feed.parquet")
    sample_df = archive(spark, data_dir).points.drop("features").limit(1000)
    replicated_df = sample_df.withColumn(
        "copy", explode(array_repeat(lit(0), 24))
    ).drop("copy")
    indexed_df = replicated_df.coalesce(1).withColumn(
        "conn_id", monotonically_increasing_id()
    )
    return write_archive(
        indexed_df.withColumn("label", expr(f"string(conn_id % {NUM_LABELS})")),
        output_dir,
    )


def test_preparation_and_class_means_support_high_cardinality_labels(
    spark, many_labels
):
    raw = collect_columns(load_connections(spark, many_labels), "conn_id")
    for name in CONNECTION_CATEGORICAL_COLS:
        raw[name] = np.unique(raw[name], return_inverse=True)[1]
    values = np.column_stack([raw[name] for name in CONNECTION_FEATURES])
    scales = np.where(np.ptp(values, axis=0), values.std(axis=0), 1)
    vectors = (values - values.mean(axis=0)) / scales
    prepared = collect_columns(
        preparation.prepare_connections(spark, many_labels), "conn_id"
    )
    assert_close(prepared["features"], vectors)

    labels, label_indices, counts = np.unique(
        raw["label"], return_inverse=True, return_counts=True
    )
    means = np.zeros((NUM_LABELS, len(CONNECTION_FEATURES)))
    np.add.at(means, label_indices, vectors / counts[label_indices, None])
    result = collect_columns(scoring.label_centroids(spark, many_labels), "cluster_id")
    assert (result["label"] == labels).all() and (result["n"] == counts).all()
    assert_close(result["centroid"], means)

    dataset = archive(spark, many_labels)
    assert dataset.classes is None
    assert_close(dataset.class_means.vectors, means)


def test_cluster_labelling_supports_high_cardinality_labels(spark, many_labels):
    result = collect_columns(serving.classify_feed_by_cluster(spark, many_labels))
    cluster_label_counts = Counter(zip(result["cluster_id"], result["predicted_label"]))
    assert len(cluster_label_counts) == len(set(result["cluster_id"])) > 1


def test_assemble_features_preserves_huge_values(spark, data_dir, tmp_path):
    records = load_connections(spark, data_dir).withColumn(
        "serror_rate", expr("conn_id % 2 * 1e200")
    )
    result = collect_columns(
        preparation.assemble_features(spark, write_archive(records, tmp_path))
    )
    rates = result["features"][:, CONNECTION_FEATURES.index("serror_rate")]
    assert (rates == result["conn_id"] % 2 * 1e200).all() and rates.any()


def test_assemble_features_is_empty_without_complete_records(spark, data_dir, tmp_path):
    records = load_connections(spark, data_dir).withColumn(
        "serror_rate", lit(float("nan"))
    )
    assert preparation.assemble_features(
        spark, write_archive(records, tmp_path)
    ).isEmpty()
