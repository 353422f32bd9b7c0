import numpy as np
import pytest

from clusterframe import cluster_each_group
from tests import brute_force
from tests.compare import assert_same_table
from tests.frames import make_blobs, collect_columns, make_points_df, session_setting

GROUP_SIZES = {"hot": 300, "warm": 80, "a": 16, "b": 16, "c": 21, "pair": 2, "one": 1}
GROUP_SIZES |= {"copies": 60, None: 5}
GROUPS = np.repeat(list(GROUP_SIZES), list(GROUP_SIZES.values()))
VECTORS = np.where((GROUPS == "copies")[:, None], 0.1, make_blobs(len(GROUPS)))


@pytest.fixture(scope="module")
def points(spark):
    return make_points_df(spark, VECTORS, host=GROUPS)


def test_cluster_count_is_capped_by_distinct_points_per_group(points):
    models = collect_columns(
        cluster_each_group(points, "host", 3), "host", "cluster_id"
    )
    expected = {
        "hot": 3,
        "warm": 3,
        "a": 3,
        "b": 3,
        "c": 3,
        "pair": 2,
        "one": 1,
        "copies": 1,
    }
    assert dict(zip(*np.unique(models["host"], return_counts=True))) == expected
    for host in expected:
        group_vectors = VECTORS[GROUPS == host]
        seed_ids = models["seed_id"][models["host"] == host]
        assert (GROUPS[seed_ids] == host).all()
        centroids = models["centroid"][models["host"] == host]
        brute_force.assert_trained(
            group_vectors, VECTORS[seed_ids], centroids, budget=10
        )


def test_distributed_training_of_large_groups_matches_single_task(points):
    distributed = cluster_each_group(points, "host", 3, max_task_rows=50)
    assert_same_table(
        distributed.toArrow(), cluster_each_group(points, "host", 3).toArrow()
    )


def test_many_large_groups_are_trained_in_batches(points, broadcast_bound):
    valid_points = points.filter("host != 'warm'")
    with broadcast_bound(2):
        batched = cluster_each_group(
            valid_points, "host", 2, 1, max_task_rows=50, sized_by=points
        )
    assert_same_table(
        batched.toArrow(), cluster_each_group(valid_points, "host", 2, 1).toArrow()
    )


def test_input_is_computed_once_with_both_small_and_large_groups(spark, points):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    instrumented = points.mapInArrow(count_rows, points.schema)
    cluster_each_group(
        instrumented, "host", 2, 1, max_task_rows=50, sized_by=points
    ).collect()
    assert row_counter.value == len(GROUPS)


def test_handles_no_valid_points_in_any_large_group(points):
    valid_points = points.filter("host = 'a'")
    models = cluster_each_group(
        valid_points, "host", 2, 1, max_task_rows=50, sized_by=points
    )
    assert_same_table(
        models.toArrow(), cluster_each_group(valid_points, "host", 2, 1).toArrow()
    )


def test_groups_can_span_arrow_batches(spark, points):
    expected = cluster_each_group(points, "host", 3).toArrow()
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 16):
        assert_same_table(cluster_each_group(points, "host", 3).toArrow(), expected)
