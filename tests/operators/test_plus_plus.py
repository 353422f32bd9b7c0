import numpy as np

from clusterframe.functions.distances import dist2_matrix
from clusterframe.functions.race import draw_exponential_budgets, time_left
from clusterframe.operators.seeding.plus_plus import _arrival_times, _RaceInterval
from tests.frames import make_blobs, make_blocks


def test_arrival_times_do_not_materialize_vectors_of_large_block():
    vectors = make_blobs(30_000, dim=15)
    [block], intervals = make_blocks(vectors), [
        _RaceInterval(vectors[0], duration=1e-9),
        _RaceInterval(vectors[1]),
    ]
    times, total_dist2 = _arrival_times(intervals, 5, block)
    dist2 = dist2_matrix(vectors, vectors[:2])
    budgets = draw_exponential_budgets(block.ids, 5) - dist2[:, 0] * 1e-9
    assert np.array_equal(times, time_left(budgets, dist2.min(axis=1)))
    assert total_dist2 == dist2.min(axis=1).sum() and "vectors" not in vars(block)
