"""Check that data generation, shuffling and estimation jobs stay within their error bounds."""

import numpy as np

from clusterframe.queries import inspection, preparation, scoring
from clusterframe.queries.inputs_sql import ARCHIVE_CTES
from tests import brute_force
from tests.compare import assert_close
from tests.frames import collect_columns


def test_generated_points_are_normally_distributed_around_centres(
    spark, data_dir, select
):
    result = collect_columns(
        preparation.generate_gaussian_mixture(spark, data_dir), "point_id"
    )
    cluster_size = -(-select("SELECT count(*) AS n FROM mixture_points")["n"][0] // 50)
    assert result["point_id"].tolist() == list(range(50 * cluster_size))
    assert (result["component"] == result["point_id"] // cluster_size).all()
    noise = (result["features"] - result["centre"]).ravel()
    centres = np.unique(result["centre"], axis=0)
    std_error = noise.size**-0.5
    assert abs(noise.mean()) < 6 * std_error
    assert abs(noise.var() - 1) < 9 * std_error
    assert abs((np.abs(noise) < 1).mean() - 0.682689) < 3 * std_error
    assert centres.shape == (50, 15) and 7 < (centres**2).mean() < 13
    assert len(np.unique(result["features"], axis=0)) == 50 * cluster_size


def test_shuffled_order_is_permutation_uncorrelated_with_ids(spark, data_dir, select):
    result = collect_columns(
        preparation.shuffle_connections(spark, data_dir), "conn_id"
    )
    source = select("SELECT conn_id, label FROM net_connections ORDER BY conn_id")
    assert (result["conn_id"] == source["conn_id"]).all() and (
        result["label"] == source["label"]
    ).all()
    positions = result["shuffle_pos"]
    n = len(source["conn_id"])
    assert sorted(positions) == list(range(n))
    assert abs(np.corrcoef(positions, np.arange(n))[0, 1]) < 6 / n**0.5
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 6 / n**0.5


def test_approximate_assignment_has_high_recall(spark, data_dir, select, points):
    result = collect_columns(
        scoring.approx_assign_clusters(spark, data_dir), "point_id"
    )
    model = select("FROM fine_centroids ORDER BY cluster_id")
    assigned_centroids = model["centroid"][
        np.searchsorted(model["cluster_id"], result["cluster_id"])
    ]
    _, min_dist2 = brute_force.nearest(points["x"], model["centroid"])
    assert (result["point_id"] == points["point_id"]).all()
    assert_close(result["dist2"], ((points["x"] - assigned_centroids) ** 2).sum(axis=1))
    assert (result["dist2"] <= min_dist2 + 1e-9).mean() >= 0.95
    assert result["dist2"].sum() <= 1.02 * min_dist2.sum()


def test_sampled_costs_are_within_error_bounds(spark, data_dir, select, points):
    snapshots = select("FROM centroid_snapshots")
    n = len(points["x"])
    rows = scoring.estimate_cost_from_sample(spark, data_dir).collect()
    assert {row.snapshot_no for row in rows} == set(snapshots["snapshot_no"])
    for row in rows:
        centroids = snapshots["centroid"][snapshots["snapshot_no"] == row.snapshot_no]
        _, dist2 = brute_force.nearest(points["x"], centroids)
        std_error = dist2.std() / row.n_sampled**0.5
        assert (
            row.n_sampled == rows[0].n_sampled
            and abs(row.n_sampled - n / 10) <= 2 * n**0.5
        )
        assert abs(row.cost_estimate - dist2.mean()) <= 5 * std_error
        assert std_error / 2 <= row.std_error <= 2 * std_error


def test_distance_quantiles_have_bounded_rank_error(
    spark, data_dir, archive, class_means
):
    assignments, dist2 = brute_force.nearest(archive["x"], class_means)
    rows = inspection.cluster_distance_quantiles(spark, data_dir).collect()
    assert {row.cluster_id for row in rows} == set(assignments)
    for row in rows:
        cluster_dist2 = np.sort(dist2[assignments == row.cluster_id])
        assert row.n == len(cluster_dist2)
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            rank_bounds = np.floor((quantile - 0.002) * row.n), np.ceil(
                (quantile + 0.002) * row.n + 1
            )
            low, high = cluster_dist2[np.clip(rank_bounds, 1, row.n).astype(int) - 1]
            assert low * (1 - 1e-9) - 1e-9 <= value <= high * (1 + 1e-9) + 1e-9


def test_distinct_vectors_are_estimated_within_five_percent(spark, data_dir, select):
    result = collect_columns(
        inspection.approx_distinct_vectors(spark, data_dir), "label"
    )
    exact = select(
        f"WITH {ARCHIVE_CTES} SELECT label, count(*) AS n, count(DISTINCT raw) AS different "
        "FROM coded GROUP BY label ORDER BY label"
    )
    assert (result["label"] == exact["label"]).all() and (
        result["n"] == exact["n"]
    ).all()
    tolerance = np.maximum(2, 0.05 * exact["different"])
    assert (np.abs(result["distinct_vectors"] - exact["different"]) <= tolerance).all()
