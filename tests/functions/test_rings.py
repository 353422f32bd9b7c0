import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe.functions import rings
from clusterframe.functions.clouds import PointCloud
from clusterframe.functions.distances import NearestSearch, sum_by_cluster
from clusterframe.functions.draws import uniform_array
from clusterframe.functions.rings import RingSearch
from clusterframe.operators.totals import ClusterTotals
from tests.frames import make_blobs, make_blocks


@st.composite
def points_and_centroids(draw, outliers=(1, 1e7)):
    """Generate blobs, or grids with many ties and duplicates, at varying scales and offsets."""
    rng = np.random.default_rng(draw(st.integers(0, 999)))
    dim = draw(st.sampled_from([1, 4, 20]))
    k = draw(st.sampled_from([1, 2, 23, 128, 200, 700]))
    if draw(st.booleans()):
        values = rng.integers(-3, 4, (3000 + k, dim)) * 1.0
    else:
        values = make_blobs(3000 + k, dim, seed=rng.integers(999))
    values += draw(st.sampled_from([0, 100, 1e9]))
    values *= draw(st.sampled_from([1, 0.1, 1e-11, 1e-30, 1e5]))
    values[::70] *= draw(st.sampled_from(outliers))
    return values[:3000], values[2990:-10]


@given(points_and_centroids(outliers=(1, 1e7, 1e160)))
@settings(deadline=None)
def test_ring_search_matches_full_search(case):
    points, centroids = case
    cloud, inverse_indices = PointCloud.of(points)
    actual = [values[inverse_indices] for values in RingSearch(centroids)(cloud)]
    np.testing.assert_array_equal(cloud.vectors[inverse_indices], points)
    np.testing.assert_array_equal(actual, NearestSearch(centroids)(points))


@given(points_and_centroids(), st.sampled_from([1.0, 0.3, 1e-12]), st.booleans())
@settings(deadline=None)
def test_totals_match_per_point_aggregation(case, fraction, is_weighted):
    (points, centroids), ids = case, np.arange(3000)
    weights = ids % 4 * 0.75 if is_weighted else np.ones(3000)
    k = len(centroids)
    [block] = make_blocks(points, weight=weights)
    actual = ClusterTotals.read(
        ClusterTotals.measure(0, centroids, True, fraction, 7).compute(block)
    )
    in_batch = uniform_array(ids, 7) < fraction
    (labels, dist2), weights = (
        NearestSearch(centroids)(points[in_batch]),
        weights[in_batch],
    )
    weighted_points = points[in_batch] * weights[:, None]
    np.testing.assert_array_equal(actual.counts, np.bincount(labels, minlength=k))
    np.testing.assert_array_equal(actual.weights, np.bincount(labels, weights, k))
    np.testing.assert_allclose(
        actual.costs, np.bincount(labels, weights * dist2, k), rtol=1e-10
    )
    errors = np.abs(actual.sums - sum_by_cluster(weighted_points, labels, k))
    assert (errors <= 1e-12 * sum_by_cluster(np.abs(weighted_points), labels, k)).all()


@given(points_and_centroids(), st.sampled_from([0, 1e-15, 1e-3, 0.3]))
@settings(deadline=None, max_examples=50)
def test_series_totals_match_per_model_totals(case, step):
    (points, centroids), weights = case, np.arange(3000) % 4 * 0.75
    k = len(centroids)
    models = [centroids + i * step * (points[:k] - centroids) for i in range(4)]
    [block] = make_blocks(points, weight=weights)
    series = ClusterTotals.read(ClusterTotals.measure_series(0, models).compute(block))
    for model, actual in zip(models, series.split(4), strict=True):
        labels, dist2 = NearestSearch(model)(points)
        np.testing.assert_array_equal(actual.counts, np.bincount(labels, minlength=k))
        np.testing.assert_array_equal(actual.weights, np.bincount(labels, weights, k))
        np.testing.assert_allclose(
            actual.costs, np.bincount(labels, weights * dist2, k), rtol=1e-10
        )


@pytest.fixture
def scores_made(monkeypatch):
    score_counts = []
    lowest_scores = rings._lowest_scores

    def lowest_scores_spy(offsets, factors, *args):
        score_counts.append(len(offsets) * len(factors))
        return lowest_scores(offsets, factors, *args)

    monkeypatch.setattr(rings, "_lowest_scores", lowest_scores_spy)
    return score_counts


def test_duplicate_points_across_batches_are_scored_once(scores_made):
    vectors = make_blobs(2000)
    [block] = make_blocks(np.tile(vectors, (15, 1)))
    RingSearch(vectors[:10])(block.cloud)
    assert len(block.ids) == 30_000 and sum(scores_made) == 2000 * 10


def test_ring_search_prunes_most_candidates(scores_made):
    points, candidates = np.split(make_blobs(44_000, dim=15, k=40), [40_000])
    [block] = make_blocks(points)
    RingSearch(candidates)(block.cloud)
    assert 0 < sum(scores_made) < 0.1 * len(points) * len(candidates)
