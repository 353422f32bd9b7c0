"""Check jobs that train, save, reload and replace models against a brute-force reference."""

from itertools import permutations

import numpy as np

from clusterframe.queries import experiments, serving, training
from clusterframe.sources.files import glob_paths
from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_NUMERIC_COLS,
    CONNECTION_CATEGORICAL_COLS,
)
from clusterframe.sources.versioned import VersionedFolder
from tests import brute_force
from tests.compare import assert_close
from tests.frames import collect_columns

COMPLETE_ROW_PREDICATE = " AND ".join(
    [f"isfinite({name})" for name in CONNECTION_NUMERIC_COLS]
    + [f"{name} IS NOT NULL" for name in CONNECTION_CATEGORICAL_COLS]
)


def run_and_capture_output(job, spark, data_dir, output_dir, monkeypatch):
    """Run a job and return its result and the single versioned folder it writes."""
    monkeypatch.setattr(
        "clusterframe.sources.versioned.new_folder", lambda *_: f"{output_dir}/saved"
    )
    result = job(spark, data_dir)
    [path] = glob_paths(spark, str(output_dir), "*")
    return result, VersionedFolder(spark, path)


def encode(records, like):
    """Encode and standardize `records` using the category codes and statistics of `like`.

    Return the feature vectors and a mask of the records with no unseen categories.
    """
    known_mask = np.ones(len(records["conn_id"]), bool)
    columns = []
    for name in CONNECTION_FEATURES:
        values, reference = records[name], like[name]
        if name in CONNECTION_CATEGORICAL_COLS:
            categories, reference = np.unique(reference, return_inverse=True)
            known_mask &= np.isin(values, categories)
            values = np.searchsorted(categories, values)
        columns.append(
            (values - reference.mean()) / (reference.std() if np.ptp(reference) else 1)
        )
    return np.column_stack(columns), known_mask


def test_vector_table_trains_with_every_seeding_method(spark, data_dir, points, start):
    clusters_df = training.cluster_vector_table(spark, data_dir)
    for seeding in ("random", "plus_plus", "parallel", "supplied"):
        result = collect_columns(
            clusters_df.filter(clusters_df.seeding == seeding), "cluster_id"
        )
        brute_force.assert_trained(
            points["x"], result["seed"], result["centroid"], result["updates"][0]
        )
        assignments, dist2 = brute_force.nearest(points["x"], result["centroid"])
        assert (result["n"] == np.bincount(assignments, minlength=50)).all()
        assert_close(result["total_cost"], np.bincount(assignments, dist2, 50))
        if seeding == "supplied":
            assert (result["seed"] == start).all()
        elif seeding != "parallel":
            brute_force.assert_vectors_in_points(result["seed"], points["x"])


def test_stability_is_mean_best_jaccard_similarity(
    spark, data_dir, archive, class_means
):
    result = collect_columns(
        experiments.cluster_stability(spark, data_dir), "run_no", "cluster_id"
    )
    k, memberships = len(class_means), []
    seeds, centroids = (result[name].reshape(3, k, -1) for name in ("seed", "centroid"))
    for run_seeds, run_centroids in zip(seeds, centroids):
        brute_force.assert_trained(archive["x"], run_seeds, run_centroids)
        memberships.append(
            np.eye(k)[brute_force.nearest(archive["x"], run_centroids)[0]]
        )
    expected = np.zeros((3, k))
    for run, other in permutations(range(3), 2):
        assert (seeds[run] != seeds[other]).any()
        intersection = memberships[run].T @ memberships[other]
        union = (
            memberships[run].sum(axis=0)[:, None]
            + memberships[other].sum(axis=0)
            - intersection
        )
        expected[run] += (intersection / union.clip(1)).max(axis=1) / 2
    assert (result["n"] == np.sum(memberships, axis=1).ravel()).all()
    assert_close(
        result["stability"].astype(float),
        np.where(result["n"], expected.ravel(), np.nan),
    )


def test_records_are_scored_with_saved_model(spark, data_dir, select, messages):
    model_df = training.cluster_connections_lloyd(spark, data_dir)
    centroids = collect_columns(model_df, "cluster_id")["centroid"]
    scores_df = serving.score_connection_records(spark, data_dir)
    scored = collect_columns(scores_df.filter("status = 'ok'"), "msg_id")
    assignments, dist2 = brute_force.nearest(messages["x"], centroids)
    assert (scored["msg_id"] == messages["msg_id"]).all()
    assert (scored["cluster_id"] == assignments).all()
    assert_close(scored["dist2"], dist2)
    assert_close(scored["centroid"], centroids[assignments])

    reason_expr = (
        f"if({COMPLETE_ROW_PREDICATE}, 'unseen_category', 'incomplete') AS reason"
    )
    feed = select(
        f"SELECT DISTINCT msg_id, conn_id, {reason_expr} FROM connection_feed ORDER BY msg_id"
    )
    rejected = (row for row in zip(*feed.values()) if row[0] not in scored["msg_id"])
    expected = [(*row, None, None, None) for row in rejected]
    assert (
        list(map(tuple, scores_df.filter("status != 'ok'").orderBy("msg_id").collect()))
        == expected
    )


def test_rebuilt_model_assigns_every_current_record(
    spark, data_dir, select, class_means
):
    historical = select(f"FROM net_connections WHERE {COMPLETE_ROW_PREDICATE}")
    current = select(f"""
        FROM (FROM net_connections UNION ALL BY NAME FROM connection_feed) WHERE {COMPLETE_ROW_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY received_at DESC, msg_id DESC) = 1
        ORDER BY conn_id
    """)
    old_vectors, known_mask = encode(current, like=historical)
    old_assignments, _ = brute_force.nearest(old_vectors, class_means)
    vectors, _ = encode(current, like=current)
    cluster_ids = np.unique(old_assignments[known_mask])
    means = [
        vectors[known_mask & (old_assignments == cluster_id)].mean(axis=0)
        for cluster_id in cluster_ids
    ]
    centroids, _ = brute_force.lloyd(vectors, means)
    assignments, dist2 = brute_force.nearest(vectors, centroids)

    result = collect_columns(
        serving.rebuild_connection_model(spark, data_dir), "conn_id"
    )
    assert list(result) == [
        "conn_id",
        "msg_id",
        "old_cluster_id",
        "cluster_id",
        "dist2",
    ]
    assert (result["conn_id"] == current["conn_id"]).all()
    assert (result["msg_id"] == current["msg_id"]).all()
    assert (
        result["old_cluster_id"] == np.where(known_mask, old_assignments, None)
    ).all() and not known_mask.all()
    assert (result["cluster_id"] == cluster_ids[assignments]).all()
    assert_close(result["dist2"], dist2)


def test_lowest_cost_restart_is_saved(spark, data_dir, tmp_path, monkeypatch):
    runs_df, output = run_and_capture_output(
        experiments.best_of_restarts, spark, data_dir, tmp_path, monkeypatch
    )
    centroids = collect_columns(output.read("centroids"), "cluster_id")["centroid"]
    assert centroids.tolist() == runs_df.orderBy("cost").first().centroids


def test_each_run_is_timed_on_separate_scans(
    spark, odd_dir, tmp_path, monkeypatch, scan_log
):
    # The fake clock advances one second per scan, so a run's duration equals its scan count.
    monkeypatch.setattr(
        "clusterframe.plans.experiments.seedings.perf_counter", scan_log.clock
    )
    job = experiments.compare_seeding_connections
    timings = (
        run_and_capture_output(job, spark, odd_dir, tmp_path, monkeypatch)[1]
        .read("results")
        .collect()
    )
    assert [row.update_seconds for row in timings] == [
        row.updates + 1 for row in timings
    ]
    assert {row.method: row.init_seconds for row in timings}["random"] == 1
    assert (
        sum(row.init_seconds + row.update_seconds for row in timings)
        == len(scan_log) - 1
    )
