import pytest

from clusterframe import Centroids
from clusterframe.operators.inspection import (
    cluster_drift,
    cluster_exemplars,
    distance_at_place,
)
from clusterframe.operators.quality import (
    cluster_silhouette,
    label_agreement,
    majority_labels,
)
from tests.compare import assert_close
from tests.frames import collect_columns, make_points_df


def make_labelled_df(spark, *clusters):
    rows = [
        (cluster_id, label)
        for cluster_id, labels in enumerate(clusters)
        for label in labels
    ]
    return spark.createDataFrame(rows, "cluster_id long, label string")


@pytest.mark.parametrize(
    ("clusters", "purity", "nmi"),
    [
        (["aa", "bbb"], 1, 1),
        (["ab", "ab"], 0.5, 0),
        (["aab"], 2 / 3, 0),
        (["aa", [None]], 1, 1),
    ],
)
def test_label_agreement_computes_purity_and_nmi(spark, clusters, purity, nmi):
    assert_close(
        tuple(label_agreement(make_labelled_df(spark, *clusters)).first()),
        (purity, nmi),
    )


def test_majority_label_ties_are_broken_by_sort_order(spark):
    result = majority_labels(make_labelled_df(spark, "bbaa", ["z", None, None], [None]))
    assert sorted(map(tuple, result.collect())) == [(0, "a"), (1, "z")]


def test_silhouette_is_zero_for_singleton_cluster_and_single_cluster_model(spark):
    points = make_points_df(spark, [[0], [1], [10]])
    two_cluster_scores = collect_columns(
        cluster_silhouette(points, Centroids.numbered([[0], [10], [99]])), "cluster_id"
    )
    assert_close(two_cluster_scores["silhouette"], [(99 / 100 + 80 / 81) / 2, 0])
    assert tuple(cluster_silhouette(points, Centroids.numbered([[0]])).first()) == (
        0,
        3,
        0,
    )


def test_exemplars_count_duplicates_across_partitions(spark):
    assigned = spark.range(0, 1000, 1, 7).selectExpr(
        "id", "0L AS cluster_id", "id % 10 - 4 AS size", "pow(id % 10 - 4, 2) AS dist2"
    )
    result = collect_columns(cluster_exemplars(assigned, ["size"], 2), "place")
    assert result["id"].tolist() == [4, 3] and result["copies"].tolist() == [100, 100]


@pytest.mark.parametrize("place", [1, 33_334, 33_335, 99_000, 100_000])
def test_finds_distance_at_exact_rank(spark, place):
    assigned = spark.range(0, 100_000, 1, 7).selectExpr(
        "sqrt(id * sign(id % 3)) AS dist2"
    )
    expected = sorted(collect_columns(assigned)["dist2"])[place - 1]
    assert distance_at_place(assigned, place, 100_000) == expected


def test_drift_handles_empty_period(spark):
    assigned = spark.createDataFrame(
        [(0, 2.0), (0, 4.0)], "cluster_id long, dist2 double"
    )
    report = cluster_drift(
        spark.range(2).toDF("cluster_id"), old=assigned, new=assigned.limit(0)
    )
    rows = sorted(map(tuple, report.collect()))
    assert rows == [(0, 2, 1, 3, 0, 0, None), (1, 0, 0, None, 0, 0, None)]
