"""Compress small-integer arrays into one binary value, for shuffles far larger than their input."""

import numpy as np
import pyarrow as pa

# Per-array header: element count, element width in bytes and compressed size.
_HEADER = np.dtype([("length", "<u4"), ("width", "u1"), ("size", "<u4")])


def compress(*arrays: np.ndarray) -> bytes:
    """Split arrays of non-negative integers into byte planes and compress them with zstd."""
    chunks = []
    for values in arrays:
        width = np.min_scalar_type(values.max(initial=0)).itemsize
        byte_planes = (
            values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
        )
        payload = pa.compress(byte_planes, "zstd", asbytes=True)
        chunks += [
            np.array((len(values), width, len(payload)), _HEADER).tobytes(),
            payload,
        ]
    return b"".join(chunks)


def decompress(value: bytes) -> list[np.ndarray]:
    """Restore the arrays passed to `compress`, each in the narrowest unsigned dtype that fits."""
    arrays, remaining = [], memoryview(value)
    while remaining:
        length, width, size = np.frombuffer(remaining, _HEADER, 1).item()
        payload = remaining[_HEADER.itemsize :][:size]
        remaining = remaining[_HEADER.itemsize + size :]
        byte_planes = np.frombuffer(
            pa.decompress(payload, length * width, "zstd"), np.uint8
        )
        arrays.append(byte_planes.reshape(width, length).T.flatten().view(f"<u{width}"))
    return arrays
