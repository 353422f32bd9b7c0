import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe.functions import newcomers
from clusterframe.functions.distances import NearestSearch, paired_dist2
from clusterframe.functions.newcomers import NewcomerSearch
from tests.frames import make_blobs, make_blocks
from tests.functions.test_rings import points_and_centroids


@given(points_and_centroids(outliers=(1, 1e7, 1e160)), st.sampled_from([0.01, 0.7, 1]))
@settings(deadline=None)
def test_incremental_search_matches_full_search(case, initial_fraction):
    points, centroids = case
    [block], n_initial = make_blocks(points), max(
        1, int(initial_fraction * len(centroids))
    )
    ranks = np.random.default_rng(0).permutation(len(centroids))
    previous = NewcomerSearch(centroids[:n_initial], ranks[:n_initial], 0)(
        block.cloud, None
    )
    positions, dist2 = NewcomerSearch(centroids, ranks, n_initial)(
        block.cloud, previous
    )
    actual = ranks[positions[block.places]], dist2[block.places]
    np.testing.assert_array_equal(
        actual, NearestSearch(centroids[ranks.argsort()])(points)
    )


def test_computes_distances_only_for_reassignment_candidates(monkeypatch):
    points, centroids = np.split(make_blobs(22_000, dim=15), [20_000])
    [block], ranks, distance_counts = make_blocks(points), np.arange(2000), []
    previous = NewcomerSearch(centroids[:1900], ranks[:1900], 0)(block.cloud, None)

    def paired_dist2_spy(vectors, others):
        distance_counts.append(len(vectors))
        return paired_dist2(vectors, others)

    monkeypatch.setattr(newcomers, "paired_dist2", paired_dist2_spy)
    n_reassigned = (
        NewcomerSearch(centroids, ranks, 1900)(block.cloud, previous).positions >= 1900
    ).sum()
    assert 0 < n_reassigned <= sum(distance_counts) < 1.5 * n_reassigned
