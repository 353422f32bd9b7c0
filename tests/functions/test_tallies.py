import numpy as np
import pytest

from clusterframe.functions import tallies
from clusterframe.functions.draws import uniform_array
from clusterframe.operators.totals import ClusterTotals
from tests import brute_force
from tests.compare import assert_close
from tests.frames import make_blobs, make_blocks


@pytest.fixture
def rivals_met(monkeypatch):
    """Record the number of candidate centroids in the zone of each scored vector."""
    candidate_counts = []
    original_score = tallies._score

    def score_spy(search, cloud, weights, rows, zones, candidate_mask):
        candidate_counts.extend(candidate_mask[zones].sum(axis=1))
        return original_score(search, cloud, weights, rows, zones, candidate_mask)

    monkeypatch.setattr(tallies, "_score", score_spy)
    return candidate_counts


def compute_totals(block, centroids, **kwargs):
    return ClusterTotals.read(
        ClusterTotals.measure(block.group, centroids, **kwargs).compute(block)
    )


def test_minibatch_scores_each_distinct_vector_once(rivals_met):
    points = np.tile(make_blobs(1000), (20, 1))
    batch = points[uniform_array(np.arange(20_000), 3) < 0.1]
    totals = compute_totals(*make_blocks(points), points[:7], fraction=0.1, seed=3)
    assert len(rivals_met) == len(np.unique(batch, axis=0))
    assert (totals.counts == brute_force.sizes(batch, points[:7])).all()
    assert_close(totals.cost, brute_force.cost(batch, points[:7]))


@pytest.mark.parametrize("scales", [1, [1e6, 1, 1e-2]], ids=["even", "uneven"])
def test_cluster_interior_points_are_not_scored(rivals_met, scales):
    centres = np.outer(np.arange(-2.0, 3), [20, 20, 20])
    points = np.tile(centres, (4000, 1)) + np.random.default_rng(0).normal(
        size=(20_000, 3)
    )
    points = points * scales
    centres = centres * scales
    totals = compute_totals(*make_blocks(points), centres)
    assert len(rivals_met) < 200 and totals.counts.tolist() == [4000] * 5
    assert_close(totals.cost, brute_force.cost(points, centres))
    assert_close(totals.sums, points.reshape(4000, 5, 3).sum(axis=0))


def test_boundary_points_are_scored_only_against_nearby_centroids(rivals_met):
    points = make_blobs(20_000, dim=15, k=10)
    totals = compute_totals(*make_blocks(points), points[:40])
    assert np.mean(rivals_met) < 10
    assert (totals.counts == brute_force.sizes(points, points[:40])).all()


def test_duplicate_points_are_counted_separately_per_group(rivals_met):
    points = np.tile(make_blobs(1001), (15, 1))
    groups = np.arange(15_015) % 5 // 4
    for block in make_blocks(points, group=groups):
        group_points = points[groups == block.group]
        totals = compute_totals(block, points[:7])
        assert (totals.counts == brute_force.sizes(group_points, points[:7])).all()
        assert_close(totals.cost, brute_force.cost(group_points, points[:7]))
    assert 0 < len(rivals_met) <= 2 * 1001


def test_similar_model_versions_avoid_rescoring_most_points(rivals_met):
    points = make_blobs(20_000, dim=15, k=3)
    deltas = np.random.default_rng(0).normal(0, 1e-3, (16, 20, 15))
    models = points[:20] + deltas.cumsum(axis=0)
    series = ClusterTotals.read(
        ClusterTotals.measure_series(0, models).compute(*make_blocks(points))
    )
    assert 0 < len(rivals_met) < len(points)
    for model, totals in zip(models, series.split(16), strict=True):
        assert (totals.counts == brute_force.sizes(points, model)).all()
        assert_close(totals.cost, brute_force.cost(points, model))
