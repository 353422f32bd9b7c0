"""Shingling and one-permutation MinHash sketches with optimal densification.

The 64-bit shingle hash serves as the permutation: its top byte selects a bin, and the sketch stores
the minimum hash in each bin (Li, Owen and Zhang, 2012). Each empty bin probes the others in its own
random order and copies the value of the first non-empty one (Shrivastava, 2017).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clusterframe.llm.support.words import Words, combine_hashes, mix64, rolling_hashes

BINS = 256

# Compute set intersections in chunks, using incidence matrices of about this many cells.
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield the sorted distinct hashes of each text's `length`-word shingles, lowercasing A-Z.

    A text shorter than `length` words produces a single shingle, or none if it has no words.
    """
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, length)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < length:
            yield combine_hashes(
                rolling_hashes(hashes[start:stop], stop - start),
                np.uint64(stop - start),
            )
        else:
            doc_shingles = np.sort(shingles[start : stop - length + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def rows_per_band(similarity: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band size that meets the false negative limit at `similarity`, or 1."""
    valid_sizes = (
        rows
        for rows in range(BINS, 0, -1)
        if (1 - similarity**rows) ** (BINS // rows) <= max_false_negative_rate
    )
    return next(valid_sizes, 1)


class MinHashSketcher:
    """Builds sketches whose bins match with a probability equal to the Jaccard similarity."""

    def __init__(self):
        self._bins = np.arange(BINS)
        self._floors = self._bins.astype(np.uint64) << 56
        probe_keys = mix64(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(
            BINS, BINS
        )
        np.fill_diagonal(probe_keys, 0)
        # Bin `b` probes itself, then `_probes[b, 1:]`. It probes bin `o` on attempt `_attempts[o, b]`.
        self._probes = np.argsort(probe_keys, axis=1)
        self._attempts = np.argsort(self._probes, axis=1).T.astype(np.uint8, order="C")

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per bin for a sorted shingle set, or all zeros if the set is empty."""
        if not len(shingles):
            return np.zeros(BINS, np.uint64)
        bin_starts = np.searchsorted(shingles, self._floors)
        is_nonempty = bin_starts < np.append(bin_starts[1:], len(shingles))
        source_bins = self._probes[self._bins, self._attempts[is_nonempty].min(axis=0)]
        return shingles[bin_starts[source_bins]]


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """Hash each sketch's LSH bands of `rows` bins, seeded by band index to keep bands distinct."""
    num_bands = BINS // rows
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows):
        keys = combine_hashes(
            keys, sketches[:, row * num_bands : (row + 1) * num_bands]
        )
    return keys


def intersection_sizes(
    left: pa.ListArray, right: pa.ListArray, same: bool
) -> np.ndarray:
    """Return the matrix of intersection sizes between the `left` and `right` sets.

    For a self-comparison (`same` is true), the diagonal excludes elements unique to one set.
    """
    elements = [
        sets.flatten().to_numpy() for sets in ((left,) if same else (left, right))
    ]
    distinct, codes = np.unique(np.concatenate(elements), return_inverse=True)
    codes_by_side = (codes, codes) if same else np.split(codes, [len(elements[0])])
    is_shared = (
        np.minimum(
            *(
                np.bincount(side_codes, minlength=len(distinct))
                for side_codes in codes_by_side
            )
        )
        > same
    )
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    num_shared = int(is_shared.sum())
    chunk_size = _MATRIX_CELLS // (len(left) + len(right)) + 1

    def build_incidence_matrix(
        sets: pa.ListArray, side_codes: np.ndarray, start: int
    ) -> np.ndarray:
        matrix = np.zeros((len(sets), min(chunk_size, num_shared - start)), np.float32)
        chunk_columns = columns[side_codes] - start
        in_chunk = (chunk_columns >= 0) & (chunk_columns < chunk_size)
        matrix[
            sets.value_parent_indices().to_numpy()[in_chunk], chunk_columns[in_chunk]
        ] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_shared, chunk_size):
        left_matrix = build_incidence_matrix(left, codes_by_side[0], start)
        right_matrix = (
            left_matrix
            if same
            else build_incidence_matrix(right, codes_by_side[1], start)
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes
