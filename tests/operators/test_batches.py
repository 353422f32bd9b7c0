import numpy as np
import pyarrow as pa

from clusterframe.functions import packing
from clusterframe.functions.arrays import from_matrix
from clusterframe.functions.draws import uniform_array
from clusterframe.operators.batches import BatchSpec, _sample_points
from tests.frames import make_blobs


def test_large_block_is_sampled_one_batch_at_a_time():
    vectors = np.tile(make_blobs(5000), (4, 1))
    ids = np.arange(20_000)
    points = pa.record_batch({"vector": from_matrix(vectors), "id": ids})
    packed = packing.pack_batches(iter([points]))
    specs = [BatchSpec(0, 0.1, seed) for seed in range(10)]
    for batch_index, batch in zip(
        range(10), _sample_points(specs, packed), strict=True
    ):
        mask = uniform_array(ids, batch_index) < 0.1
        assert np.array_equal(batch[0], vectors[mask]) and np.array_equal(
            batch[1], ids[mask]
        )
        assert (batch[3] == batch_index).all()
