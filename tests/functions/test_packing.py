import numpy as np
import pytest

from clusterframe.functions.coded import DictionaryEncodedMatrix
from tests.frames import make_blobs, make_blocks


def test_low_cardinality_values_are_dictionary_encoded_losslessly():
    points = np.random.default_rng(0).integers(-50, 50, (5000, 8)) / 100
    points[::7, 0], points[::9, 1] = -0.0, 5e-324
    [block] = make_blocks(points)
    assert block.cloud.vectors.codes.nbytes == points.nbytes // 4
    assert block.vectors.tobytes() == points.tobytes()


@pytest.mark.parametrize("constant_columns", [0, 10])
def test_high_cardinality_values_are_not_dictionary_encoded(constant_columns):
    points = np.column_stack([make_blobs(25_000), np.ones((25_000, constant_columns))])
    [block] = make_blocks(points)
    assert not isinstance(block.cloud.vectors, DictionaryEncodedMatrix)
    assert block.vectors.tobytes() == points.tobytes()
