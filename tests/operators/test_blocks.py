from unittest.mock import patch

import numpy as np
import pytest

from clusterframe import Centroids
from clusterframe.operators.blocks import PointBlocks
from tests import brute_force
from tests.frames import collect_columns, make_points_df, session_setting

GRID_VECTORS = np.random.default_rng(0).integers(0, 12, (12_000, 3)).astype(float)


@pytest.fixture
def grid_blocks(spark):
    points = make_points_df(spark, GRID_VECTORS)
    with PointBlocks.pack(points, keep=["id"], partitions=1) as blocks:
        yield blocks


def test_assigns_all_points_with_duplicate_vectors(grid_blocks):
    result = collect_columns(
        grid_blocks.assign(Centroids.numbered(GRID_VECTORS[:30])), "id"
    )
    cluster_ids, dist2 = brute_force.nearest(GRID_VECTORS, GRID_VECTORS[:30])
    assert np.array_equal(result["cluster_id"], cluster_ids) and np.array_equal(
        result["dist2"], dist2
    )
    [block_row] = grid_blocks.frame.select("n_vectors").collect()
    assert block_row.n_vectors == len(np.unique(GRID_VECTORS, axis=0))


def test_cross_tabulate_counts_duplicates(grid_blocks):
    models = [
        Centroids(np.arange(5) * 10 - 20, GRID_VECTORS[start:][:5])
        for start in (0, 5, 10)
    ]
    assignments = [
        model.ids[brute_force.nearest(GRID_VECTORS, model.vectors)[0]]
        for model in models
    ]
    combinations, counts = np.unique(
        np.column_stack(assignments), axis=0, return_counts=True
    )
    result = sorted(map(tuple, grid_blocks.cross_tabulate(models).collect()))
    assert result == list(zip(combinations.tolist(), counts.tolist()))
    assert grid_blocks.frame.count() == 1


def test_small_splits_are_coalesced_to_one_task_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "points")
    make_points_df(spark, GRID_VECTORS[:1000]).repartition(3 * cores).write.parquet(
        path
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        with patch("clusterframe.operators.ordering._SPARK_MIN_SPLIT_BYTES", 1):
            blocks = PointBlocks.pack(spark.read.parquet(path))
        with blocks:
            assert (blocks.sizes, blocks.tasks) == ({0: 1000}, cores)
