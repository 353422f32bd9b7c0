"""Dictionary encoding for low-cardinality matrices, with rows decoded on demand."""

from typing import Self

import numpy as np
import pyarrow as pa

from clusterframe.functions.distances import row_slices

_MAX_VALUES = 1 << 16

# Number of elements to sample when estimating whether dictionary encoding is worthwhile.
_SAMPLE_CELLS = 1 << 13


class DictionaryEncodedMatrix:
    """Lazy view of `values[codes]` that stores counts, rates and categories in 1/4 of the memory.

    Once the total rows requested exceed the row count, the full matrix is decoded and cached.
    """

    def __init__(self, values: np.ndarray, codes: np.ndarray):
        self.values = values
        self.codes = codes
        self.shape = codes.shape
        self._rows_asked = 0
        self._whole: np.ndarray | None = None

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self | None:
        """Losslessly encode a float64 matrix, or return None if its cardinality is too high."""
        bits = matrix.ravel().view(np.uint64)
        sample = matrix[:: max(1, matrix.size // _SAMPLE_CELLS)]
        if 2 * len(np.unique(sample)) > sample.size:
            return None
        encoded = pa.array(bits).dictionary_encode()
        if len(encoded.dictionary) > _MAX_VALUES:
            return None
        codes = encoded.indices.to_numpy().astype(np.uint16).reshape(matrix.shape)
        return cls(encoded.dictionary.to_numpy().view(np.float64), codes)

    def __len__(self) -> int:
        return len(self.codes)

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        return self._decoded(self.codes[rows]) if self._is_lazy() else self._whole[rows]

    def take(self, rows: np.ndarray, axis: int) -> np.ndarray:
        """Return the decoded values at `rows` along `axis`, like `np.ndarray.take`."""
        if self._is_lazy():
            return self._decoded(self.codes.take(rows, axis))
        return self._whole.take(rows, axis)

    def _is_lazy(self) -> bool:
        if self._whole is None and self._rows_asked > len(self):
            self._whole = np.empty(self.shape)
            for chunk in row_slices(*self.shape):
                self.values.take(self.codes[chunk], out=self._whole[chunk], mode="wrap")
        return self._whole is None

    def _decoded(self, codes: np.ndarray) -> np.ndarray:
        self._rows_asked += len(codes)
        # "wrap" is the fastest mode, and is safe because all codes are in range.
        return self.values.take(codes, mode="wrap")
