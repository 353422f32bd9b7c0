import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from clusterframe import InvalidInput
from clusterframe.functions.arrays import from_matrix, to_matrix
from clusterframe.functions.distances import NearestSearch, dist2_matrix, sum_by_cluster
from tests import brute_force


@pytest.fixture(
    scope="module", params=[0, 256], ids=["by point", "by centroid"], autouse=True
)
def score_layout(request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("clusterframe.functions.distances._FEW_CENTROIDS", request.param)
        yield


def matrices(elements):
    return arrays(
        np.float64, st.tuples(st.integers(1, 30), st.just(3)), elements=elements
    )


GRID_MATRICES = matrices(st.integers(-3, 3).map(float))
FINITE_MATRICES = matrices(st.floats(allow_nan=False, allow_infinity=False))


@settings(deadline=None)
@given(GRID_MATRICES, GRID_MATRICES, st.sampled_from([0, 2**30, -(2**45)]))
def test_ties_resolve_to_first_centroid_at_any_offset(points, centroids, offset):
    labels, dist2 = NearestSearch(centroids + offset)(points + offset)
    expected_labels, expected_dist2 = brute_force.nearest(points, centroids)
    assert (labels == expected_labels).all() and (dist2 == expected_dist2).all()


@settings(deadline=None, max_examples=300)
@given(FINITE_MATRICES, FINITE_MATRICES)
def test_search_matches_distance_matrix_at_any_magnitude(points, centroids):
    labels, dist2 = NearestSearch(centroids)(points)
    distances = dist2_matrix(points, centroids)
    assert (labels == distances.argmin(axis=1)).all() and (
        dist2 == distances.min(axis=1)
    ).all()


def test_distinguishes_nearly_equal_centroids():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(0, 100, (20, 41)), 5, axis=0)
    centroids[:, 4] += 1e-9 * np.arange(100)
    labels, dist2 = NearestSearch(centroids)(centroids)
    assert labels.tolist() == list(range(100)) and not dist2.any()


def test_distances_are_independent_of_batching():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(9001, 41))
    search = NearestSearch(rng.normal(size=(23, 41)))
    batch_dist2 = [search(batch)[1] for batch in np.split(points, [0, 1, 4, 4099])]
    assert (np.concatenate(batch_dist2) == search(points)[1]).all()


def test_sum_by_cluster_includes_empty_clusters():
    values = np.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])
    sums = sum_by_cluster(values, np.array([2, 0, 2]), 4)
    assert sums.tolist() == [[3, 4], [0, 0], [6, 8], [0, 0]]


def test_matrix_round_trips_through_sliced_list_column():
    matrix = np.arange(12.0).reshape(4, 3)
    assert (to_matrix(from_matrix(matrix)[1:3]) == matrix[1:3]).all()


@pytest.mark.parametrize(
    "odd", [None, [], [1.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
)
def test_rejects_invalid_vectors(odd):
    with pytest.raises(InvalidInput):
        to_matrix(pa.array([[1.0, 2.0], odd]))
