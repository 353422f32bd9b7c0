"""Check that the seeding jobs sample from the expected probability distributions."""

import math

import numpy as np
import pytest

from clusterframe.queries import seeding
from tests import brute_force
from tests.compare import assert_close
from tests.frames import collect_columns


def test_random_seeds_are_distinct_points_sampled_across_table(spark, data_dir, points):
    result = collect_columns(seeding.init_random(spark, data_dir), "cluster_id")
    seed_indices = np.searchsorted(points["point_id"], result["point_id"])
    assert (
        result["cluster_id"].tolist() == list(range(50))
        and len(set(seed_indices)) == 50
    )
    assert (result["centroid"] == points["x"][seed_indices]).all()
    assert 0.3 < seed_indices.mean() / len(points["x"]) < 0.7


@pytest.mark.parametrize("weighted", [False, True])
def test_plus_plus_samples_in_proportion_to_mass(spark, data_dir, points, weighted):
    job = seeding.init_plus_plus_weighted if weighted else seeding.init_plus_plus
    result = collect_columns(job(spark, data_dir), "cluster_id")
    reported_masses = result["mass" if weighted else "dist2"]
    seed_indices = np.searchsorted(points["point_id"], result["point_id"])
    assert (result["centroid"] == points["x"][seed_indices]).all()
    assert (
        len(np.unique(result["centroid"], axis=0)) == 50 and reported_masses[0] is None
    )
    cdf_values, dist2 = [], np.inf
    for step in range(1, 50):
        dist2 = np.minimum(
            dist2, ((points["x"] - result["centroid"][step - 1]) ** 2).sum(axis=1)
        )
        masses = dist2 * (points["weight"] if weighted else 1)
        seed_mass = masses[seed_indices[step]]
        assert_close(reported_masses[step], seed_mass)
        cumulative_mass = (
            masses[masses < seed_mass].sum() + masses[masses == seed_mass].sum() / 2
        )
        cdf_values.append(cumulative_mass / masses.sum())
    assert 0.3 < np.mean(cdf_values) < 0.7


def test_oversampling_selects_points_with_expected_probability(
    spark, data_dir, points, start
):
    result = collect_columns(seeding.oversample_round(spark, data_dir), "point_id")
    _, dist2 = brute_force.nearest(points["x"], start)
    probability = np.minimum(1, 100 * dist2 / dist2.sum())
    assert_close(result["dist2"], dist2)
    assert_close(result["probability"], probability)
    for mask in (probability >= 0, probability < np.median(probability)):
        expected = probability[mask].sum()
        assert abs(result["kept"][mask].sum() - expected) <= 5 * expected**0.5 + 3


def test_seed_candidates_have_expected_weights_and_counts(spark, data_dir, points):
    result = collect_columns(seeding.seed_candidates(spark, data_dir), "cluster_id")
    assert_candidates(result, points["x"], oversampling=100)
    assert result["round_no"].max() == 5


def test_auto_round_count_is_log_of_initial_cost(spark, data_dir, archive, class_means):
    result = collect_columns(
        seeding.seed_candidates_auto_rounds(spark, data_dir), "cluster_id"
    )
    assert_candidates(result, archive["x"], oversampling=10 * len(class_means))
    initial_cost = brute_force.nearest(
        archive["x"], result["centroid"][result["round_no"] == 0]
    )[1].sum()
    all_are_candidates = len(result["weight"]) == len(np.unique(archive["x"], axis=0))
    assert all_are_candidates or result["round_no"].max() == math.ceil(
        math.log(initial_cost)
    )


def test_parallel_seeds_have_low_cost(spark, data_dir, points):
    result = collect_columns(seeding.init_parallel(spark, data_dir), "cluster_id")
    assignments, dist2 = brute_force.nearest(points["x"], result["centroid"])
    assert result["cluster_id"].tolist() == list(range(50))
    assert (result["n"] == np.bincount(assignments, minlength=50)).all()
    assert_close(result["total_cost"], np.bincount(assignments, dist2, 50))
    assert dist2.mean() <= 0.3 * points["x"].var(axis=0).sum()


def assert_candidates(result, vectors, oversampling):
    candidates = [tuple(vector) for vector in result["centroid"]]
    assert candidates == sorted(set(candidates))
    assert (result["round_no"] == 0).sum() == 1
    assert (result["weight"] > 0).all() and result["weight"].sum() == len(vectors)
    # Points on a grid can be equidistant from two candidates, so rounding error breaks the tie.
    n_reassigned = (
        np.abs(result["weight"] - brute_force.sizes(vectors, result["centroid"])).sum()
        / 2
    )
    assert n_reassigned <= count_near_ties(vectors, result["centroid"])
    distinct_vectors, counts = np.unique(vectors, axis=0, return_counts=True)
    dist2 = np.inf
    for round_no in range(1, result["round_no"].max() + 1):
        previous_candidates = result["centroid"][result["round_no"] == round_no - 1]
        dist2 = np.minimum(
            dist2, brute_force.nearest(distinct_vectors, previous_candidates)[1]
        )
        probability = np.minimum(1, oversampling * dist2 / (counts @ dist2))
        n_added = (result["round_no"] == round_no).sum()
        assert (
            n_added
            and abs(n_added - (1 - (1 - probability) ** counts).sum())
            <= 5 * oversampling**0.5
        )


def count_near_ties(vectors, centroids):
    _, min_dist2 = brute_force.nearest(vectors, centroids)
    n_nearest = sum(
        ((vectors - centroid) ** 2).sum(axis=1) <= min_dist2 * (1 + 1e-9)
        for centroid in centroids
    )
    return (n_nearest > 1).sum()
