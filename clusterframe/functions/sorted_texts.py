"""A sorted dictionary of distinct byte strings, where each value is encoded as its index.

Each entry needs only its bytes and one offset, about a seventh of its size in a broadcast join's
hash table. Lookups compare full values rather than hashes, so collisions are impossible.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OFFSET_BYTES = 4

# Maximum number of bytes addressable with offsets of that width.
MAX_BYTES = (1 << 31) - 1


def is_strictly_increasing(entries: pa.BinaryArray) -> bool:
    """Check whether every entry is greater than the previous one."""
    return pc.all(pc.less(entries[:-1], entries[1:]), min_count=0).as_py()


def binary_search(entries: pa.BinaryArray, values: pa.Array) -> pa.Int32Array:
    """Return each value's index in the non-empty `entries`, or null if it is null or not found.

    All distinct values are looked up in a single vectorized binary search.
    """
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary
    # Invariant: the last entry that does not exceed a value has an index in [low, low + span).
    low = np.zeros(len(distinct), np.int32)
    span = len(entries)
    while span > 1:
        middle = low + span // 2
        low = np.where(pc.less_equal(entries.take(middle), distinct), middle, low)
        span -= span // 2
    match_indices = pc.if_else(pc.equal(entries.take(low), distinct), low, None)
    return match_indices.take(encoded.indices)
