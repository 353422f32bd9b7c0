"""Check the output of jobs that train on random seeds or batches against a brute-force reference."""

import numpy as np

from clusterframe.queries import serving, training
from tests import brute_force
from tests.compare import assert_close
from tests.frames import collect_columns


def test_minibatch_step_moves_centroids_towards_unbiased_batch_mean(
    spark, data_dir, points, start
):
    assignments, _ = brute_force.nearest(points["x"], start)
    rows = training.minibatch_step(spark, data_dir).orderBy("cluster_id").collect()
    for cluster_index, (row, old_centroid) in enumerate(zip(rows, start, strict=True)):
        members = points["x"][assignments == cluster_index]
        assert (
            row.n_seen <= len(members)
            and abs(row.n_seen - len(members) / 10) <= 2 * len(members) ** 0.5 + 3
        )
        if row.n_seen:
            learning_rate = (row.n_seen + 1) ** -0.5
            assert_close(
                row.centroid,
                (1 - learning_rate) * old_centroid
                + learning_rate * np.array(row.batch_mean),
            )
            squared_error = ((row.batch_mean - members.mean(axis=0)) ** 2).sum()
            assert squared_error <= 100 * members.var(axis=0).sum() / row.n_seen + 1e-9
        else:
            assert row.batch_mean is None and row.centroid == old_centroid.tolist()


def test_minibatch_training_reduces_cost(spark, data_dir, points, start):
    result = collect_columns(training.fit_minibatch(spark, data_dir), "cluster_id")
    expected_rows = result["updates"][0] * len(points["x"]) / 10
    assert 5 <= result["updates"][0] <= 10
    assert abs(result["n_seen"].sum() - expected_rows) <= 6 * expected_rows**0.5
    assert_close(result["cost"], brute_force.cost(points["x"], result["centroid"]))
    assert result["cost"][0] < brute_force.cost(points["x"], start)


def test_minibatch_cost_history_matches_reference(spark, data_dir, points, start):
    costs = collect_columns(
        training.minibatch_cost_history(spark, data_dir), "iteration"
    )["cost"]
    steps = brute_force.minibatch(points["point_id"], points["x"], start, 0.1, 10)
    models = [start, *(centroids for centroids, _ in steps)]
    assert_close(costs, [brute_force.cost(points["x"], model) for model in models])


def test_small_batch_training_stops_when_cost_converges(spark, data_dir, points, start):
    result = collect_columns(training.fit_small_batches(spark, data_dir), "cluster_id")
    models, seen_counts = zip(
        *brute_force.minibatch(points["point_id"], points["x"], start, 0.01, 40)
    )

    def has_converged(n_updates):
        previous_cost = brute_force.cost(
            points["x"], np.mean(models[n_updates - 4 : n_updates], axis=0)
        )
        return (
            1 - brute_force.cost(points["x"], models[n_updates - 1]) / previous_cost
            <= 1e-4
        )

    n_updates = next(filter(has_converged, (10, 20, 30)), 40)
    assert (result["updates"] == n_updates).all() and (
        result["n_seen"] == seen_counts[n_updates - 1]
    ).all()
    assert_close(result["centroid"], models[n_updates - 1])
    assert_close(result["cost"], brute_force.cost(points["x"], result["centroid"]))


def test_model_trained_on_sample_is_scored_on_all_points(
    spark, data_dir, points, start
):
    result = collect_columns(training.fit_on_tenth(spark, data_dir), "cluster_id")
    n = len(points["x"])
    assignments, dist2 = brute_force.nearest(points["x"], result["centroid"])
    assert (result["n"] == np.bincount(assignments, minlength=50)).all()
    assert_close(result["total_cost"], np.bincount(assignments, dist2, 50))
    assert (result["n_sampled"] <= result["n"]).all()
    assert abs(result["n_sampled"].sum() - n / 10) <= 2 * n**0.5
    assert dist2.mean() < brute_force.cost(points["x"], start)


def test_lloyd_job_cost_is_comparable_to_class_means_baseline(
    spark, data_dir, archive, class_means
):
    result = collect_columns(
        training.cluster_connections_lloyd(spark, data_dir), "cluster_id"
    )
    assert result["cluster_id"].tolist() == list(range(len(class_means)))
    fit_summary = result["centroid"], result["updates"][0], result["cost"][0]
    brute_force.assert_trained(archive["x"], result["seed"], *fit_summary)
    assert (result["n"] == brute_force.sizes(archive["x"], result["centroid"])).all()
    assert result["cost"][0] <= 1.25 * brute_force.cost(archive["x"], class_means)


def test_minibatch_job_trains_for_about_one_epoch(spark, data_dir, archive):
    result = collect_columns(
        training.cluster_connections_minibatch(spark, data_dir), "cluster_id"
    )
    n = len(archive["x"])
    never_updated = result["n_seen"] == 0
    assert abs(result["n_seen"].sum() - n) <= 6 * n**0.5
    assert (result["centroid"][never_updated] == result["seed"][never_updated]).all()
    assert (result["n"] == brute_force.sizes(archive["x"], result["centroid"])).all()
    assert_close(result["cost"], brute_force.cost(archive["x"], result["centroid"]))
    max_cost_ratio = 1 if n >= 100_000 else 1.25
    assert result["cost"][0] < max_cost_ratio * brute_force.cost(
        archive["x"], result["seed"]
    )


def test_each_host_model_is_trained_on_its_own_records(spark, data_dir, archive):
    result = collect_columns(
        training.cluster_each_host(spark, data_dir), "host_id", "cluster_id"
    )
    host_ids = archive["host_id"].astype(float)
    assert set(result["host_id"]) == set(archive["host_id"]) - {None}
    for host_id in set(result["host_id"]):
        host_vectors = archive["x"][host_ids == host_id]
        host_mask = result["host_id"] == host_id
        seed_indices = np.searchsorted(
            archive["conn_id"], result["seed_conn_id"][host_mask]
        )
        assert (host_ids[seed_indices] == host_id).all()
        assert len(np.unique(archive["x"][seed_indices], axis=0)) == min(
            3, len(np.unique(host_vectors, axis=0))
        )
        brute_force.assert_trained(
            host_vectors,
            archive["x"][seed_indices],
            result["centroid"][host_mask],
            budget=10,
        )
        assert (
            result["n"][host_mask]
            == brute_force.sizes(host_vectors, result["centroid"][host_mask])
        ).all()


def test_hosts_are_segmented_by_class_distribution(
    spark, data_dir, archive, class_means
):
    result = collect_columns(training.segment_hosts(spark, data_dir), "host_id")
    has_host = np.not_equal(archive["host_id"], None)
    host_ids, host_indices = np.unique(
        archive["host_id"][has_host], return_inverse=True
    )
    counts = np.zeros((len(host_ids), len(class_means)))
    np.add.at(
        counts,
        (host_indices, brute_force.nearest(archive["x"][has_host], class_means)[0]),
        1,
    )
    assert (result["host_id"] == host_ids).all() and (
        result["n"] == counts.sum(axis=1)
    ).all()
    assert_close(result["profile"], counts / result["n"][:, None])

    seeds = [
        result["profile"][result["seed_of"] == segment_id].squeeze(0)
        for segment_id in range(10)
    ]
    centroids, _ = brute_force.lloyd(result["profile"], seeds)
    assignments, dist2 = brute_force.nearest(result["profile"], centroids)
    assert (
        len(np.unique(seeds, axis=0)) == 10
        and (result["segment_id"] == assignments).all()
    )
    assert_close(result["centroid"], centroids[assignments])
    assert_close(result["dist2"], dist2)


def test_cluster_labels_classify_feed_messages(spark, data_dir, archive, messages):
    result = collect_columns(
        serving.classify_feed_by_cluster(spark, data_dir), "msg_id"
    )
    assert (result["msg_id"] == messages["msg_id"]).all()
    archive_labels = set(archive["label"]) - {None}
    has_known_label = np.array([label in archive_labels for label in messages["label"]])
    accuracy = (result["predicted_label"] == messages["label"])[has_known_label].mean()
    assert accuracy >= (0.9 if has_known_label.sum() > 1000 else 0.8)


def test_attacks_are_flagged_and_normal_traffic_is_not(spark, data_dir, messages):
    result = collect_columns(
        serving.flag_unusual_connections(spark, data_dir), "msg_id"
    )
    assert (result["msg_id"] == messages["msg_id"]).all() and len(
        set(result["threshold"])
    ) == 1
    assert (result["unusual"] == (result["dist2"] > result["threshold"])).all()
    is_attack = [label not in (None, "normal") for label in messages["label"]]
    assert result["unusual"][messages["label"] == "normal"].mean() <= 0.15
    assert result["unusual"][is_attack].mean() >= 0.6
