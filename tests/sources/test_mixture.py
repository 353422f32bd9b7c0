import numpy as np

from clusterframe import baseline_cost, fit_lloyd, gaussian_mixture
from tests.compare import assert_close
from tests.frames import collect_columns, get_physical_plan


def test_centres_are_standardized_with_point_statistics(spark):
    raw, scaled = (
        gaussian_mixture(spark, 40, 5, 4, standardize=flag) for flag in (False, True)
    )
    points = collect_columns(raw.points, "id")["features"]
    mean = points.mean(axis=0)
    scale = points.std(axis=0)
    assert_close(
        collect_columns(scaled.points, "id")["features"], (points - mean) / scale
    )
    before, after = (
        collect_columns(mixture.centres, "cluster_id")["centroid"]
        for mixture in (raw, scaled)
    )
    assert_close(after, (before - mean) / scale)


def test_baseline_cost_is_about_one_per_dimension_and_bounds_trained_cost(spark):
    points, centres = gaussian_mixture(spark, variance=100, standardize=False)
    baseline = baseline_cost(points, centres=centres).first()
    assert (baseline.k, baseline.n) == (10, 500) and 14 < baseline.true_cost < 16
    assert fit_lloyd(points, centres).cost <= baseline.true_cost


def test_generation_is_deterministic_per_seed_and_avoids_shuffle(spark):
    mixtures = [
        gaussian_mixture(spark, 3, 2, 2, standardize=False, seed=seed)
        for seed in (1, 1, 2)
    ]
    first, same_seed, other_seed = (
        collect_columns(mixture.points, "id")["features"] for mixture in mixtures
    )
    assert (first == same_seed).all() and not np.isin(first, other_seed).any()
    assert "Exchange hashpartitioning" not in get_physical_plan(mixtures[0].points)
