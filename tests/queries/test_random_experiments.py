"""Check every run reported by the experiment jobs against a brute-force reference."""

import numpy as np

from clusterframe.queries import experiments
from tests import brute_force
from tests.compare import assert_close


def test_seeding_methods_on_mixtures(spark, data_dir, mixtures):
    rows = experiments.compare_seeding_mixtures(spark, data_dir).collect()
    assert len({(row.mixture, row.method) for row in rows}) == len(rows) == 12
    for row in rows:
        assert_comparison(
            row, mixtures[row.mixture, "point"], mixtures[row.mixture, "centre"]
        )
    well_separated = [row for row in rows if row.mixture == 100]
    assert max(well_separated, key=lambda row: row.seed_cost).method == "random"


def test_seeding_methods_on_connections(spark, data_dir, archive, class_means):
    rows = experiments.compare_seeding_connections(spark, data_dir).collect()
    assert len({row.method for row in rows}) == len(rows) == 5
    for row in rows:
        assert_comparison(row, archive["x"], class_means)
        assert row.method == "random" or row.final_cost <= 1.25 * row.true_cost


def test_oversampling_sweep_on_mixtures(spark, data_dir, mixtures):
    rows = experiments.sweep_oversampling_mixtures(spark, data_dir).collect()
    assert len({row[:4] for row in rows}) == len(rows) == 108
    for row in rows:
        assert_sweep_cell(row, mixtures[row.mixture, "point"], 50)
    costs = [row.final_cost for row in rows if row.mixture == 100 and row.rounds]
    assert np.median(costs) <= 4 * brute_force.cost(
        mixtures[100, "point"], mixtures[100, "centre"]
    )


def test_oversampling_sweep_on_connections(spark, data_dir, archive, class_means):
    rows = experiments.sweep_oversampling_connections(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 21
    for row in rows:
        assert_sweep_cell(row, archive["x"], len(class_means))
    costs = [row.final_cost for row in rows if row.rounds]
    assert np.median(costs) < brute_force.cost(archive["x"], class_means)


def test_trainer_histories_start_from_same_seeds(spark, data_dir, archive):
    rows = (
        experiments.compare_updates_connections(spark, data_dir)
        .orderBy("iteration")
        .collect()
    )
    n = len(archive["x"])
    for fraction in (1, 0.001, 0.01, 0.1, 0.5):
        history = [row for row in rows if row.batch_fraction == fraction]
        assert [row.iteration for row in history] == list(range(51))
        assert history[0].centroids == rows[0].centroids and history[0].batch_rows == 0
        n_sampled = sum(row.batch_rows for row in history)
        expected = 50 * n * fraction
        assert abs(n_sampled - expected) <= 6 * (expected * (1 - fraction)) ** 0.5
        assert n < 100_000 or history[-1].cost < history[0].cost
        for previous, row in zip(history, history[1:]):
            assert_close(row.cost, brute_force.cost(archive["x"], row.centroids))
            assert row.batch_rows or row.centroids == previous.centroids
            assert row.trainer == "minibatch" or row.cost <= previous.cost * (1 + 1e-12)


def test_cost_decreases_as_k_increases(spark, data_dir, points):
    rows = experiments.cost_by_k(spark, data_dir).orderBy("k").collect()
    assert (
        [len(row.seeds) for row in rows]
        == [row.k for row in rows]
        == [10, 25, 50, 100, 200]
    )
    assert (np.diff([row.cost for row in rows]) < 0).all()
    for row in rows:
        brute_force.assert_trained(
            points["x"], row.seeds, row.centroids, row.updates, row.cost
        )


def test_lowest_cost_restart_is_marked_best(spark, data_dir, points):
    rows = experiments.best_of_restarts(spark, data_dir).orderBy("cost").collect()
    assert [row.is_best for row in rows] == [True, False, False]
    assert len({str(row.seeds) for row in rows}) == 3
    for row in rows:
        brute_force.assert_vectors_in_points(row.seeds, points["x"])
        brute_force.assert_trained(
            points["x"], row.seeds, row.centroids, row.updates, row.cost
        )


def test_well_separated_centres_are_recovered(spark, data_dir, mixtures):
    rows = experiments.centre_recovery(spark, data_dir).orderBy("centre_id").collect()
    for mixture in (1, 10, 100):
        centres = mixtures[mixture, "centre"]
        mixture_rows = [row for row in rows if row.mixture == mixture]
        for row, centre in zip(mixture_rows, centres, strict=True):
            assert_close(row.gap2, np.sort(((centres - centre) ** 2).sum(axis=1))[1])
            assert_close(row.dist2, ((centre - row.centroid) ** 2).sum())
            assert row.recovered == (row.dist2 < row.gap2 / 4)
    assert np.mean([row.recovered for row in rows if row.mixture == 100]) >= 0.8


def assert_comparison(row, vectors, true_centres):
    assert len(row.seeds) == len(true_centres)
    brute_force.assert_trained(
        vectors, row.seeds, row.centroids, row.updates, row.final_cost
    )
    assert_close(row.seed_cost, brute_force.cost(vectors, row.seeds))
    assert_close(row.true_cost, brute_force.cost(vectors, true_centres))
    if row.method in ("random", "plus_plus"):
        brute_force.assert_vectors_in_points(row.seeds, vectors)


def assert_sweep_cell(row, vectors, k):
    if row.method == "parallel" and not row.rounds:
        assert len(row.seeds) == 1 and row.seeds == row.centroids
        brute_force.assert_vectors_in_points(row.seeds, vectors)
        assert_close(row.final_cost, brute_force.cost(vectors, row.seeds))
    else:
        assert len(row.seeds) == k
        brute_force.assert_trained(
            vectors, row.seeds, row.centroids, final_cost=row.final_cost
        )
