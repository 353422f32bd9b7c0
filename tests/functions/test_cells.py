import pickle

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe.functions.cells import CellSearch
from clusterframe.functions.distances import NearestSearch
from tests import brute_force
from tests.frames import make_blobs


@given(
    st.integers(1, 400),
    st.integers(1, 6),
    st.sampled_from([0, 1e9]),
    st.sampled_from([1, 1e7, 1e160]),
    st.integers(0, 999),
)
@settings(deadline=None)
def test_cell_pruning_matches_full_search_with_ties_and_outliers(
    k, dim, offset, outlier, seed
):
    rng = np.random.default_rng(seed)
    centroids, points = (offset + rng.integers(-5, 6, (n, dim)) * 1.0 for n in (k, 300))
    centroids[::50] *= outlier
    points[::70] *= outlier
    np.testing.assert_array_equal(
        CellSearch(centroids)(points), NearestSearch(centroids)(points)
    )


def test_slack_bounds_approximation_error_per_point():
    points, centroids = np.random.default_rng(0).normal(size=(2, 3000, 3))
    ratios = (
        CellSearch(centroids, slack=1.0)(points)[1]
        / brute_force.nearest(points, centroids)[1]
    )
    assert 1.01 < ratios.max() <= 2


def test_prunes_most_cells_for_well_separated_clusters():
    points, centroids = np.split(make_blobs(8000, dim=15, k=60), 2)
    search = CellSearch(centroids)
    visited_fractions = []
    original_visits = search._visits
    search._visits = lambda mask: visited_fractions.append(
        mask.mean()
    ) or original_visits(mask)
    search(points)
    assert sum(visited_fractions) < 0.35


def test_pickled_search_contains_one_copy_of_centroids():
    centroids = make_blobs(2000, dim=200)
    assert len(pickle.dumps(CellSearch(centroids))) < 1.1 * centroids.nbytes
