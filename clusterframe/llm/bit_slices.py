"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001) on one block of rows.

A bitmap stores one bit per row, packed into 64-bit words along its last axis. An integer column is
stored as a stack of bitmaps (its bit slices), least significant first.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np


def to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack zeros and ones along the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(
        np.pad(bits.astype(np.uint8), padding), axis=-1, bitorder="little"
    )
    return np.ascontiguousarray(packed).view("<u8")


def from_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into one boolean per bit, including padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


class BitSlicedAdder:
    """Sums bitmaps weighted by powers of two, using one full adder per bitmap."""

    def __init__(self, shape: tuple[int, ...]):
        self._zero = np.zeros(shape, np.uint64)
        self._waiting: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(self, bitmap: np.ndarray, power: int) -> None:
        """Add `bitmap * 2 ** power`."""
        while len(self._waiting[power]) == 2:
            first, second = self._waiting[power]
            carry = first ^ second
            self._waiting[power] = [carry ^ bitmap]
            carry &= bitmap
            carry |= first & second
            bitmap, power = carry, power + 1
        self._waiting[power].append(bitmap)

    def slices(self) -> list[np.ndarray]:
        """Return the bit slices of the sum."""
        slices = []
        while (power := len(slices)) <= max(self._waiting, default=0):
            if len(self._waiting[power]) != 1:
                self.add(self._zero, power)
            slices += self._waiting[power]
        return slices


@dataclass(frozen=True)
class SlicedBlock:
    """Integer vectors stored as per-dimension minimums (`lows`) plus non-negative offsets.

    `slices` holds the bit-sliced offsets, with axes (dim, slice, word).
    """

    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Build a bit-sliced index over the rows of a matrix."""
        min_values = vectors.min(axis=0)
        offsets = np.ascontiguousarray((vectors - min_values).T)
        bit_width = max(int(offsets.max()).bit_length(), 1)
        return cls(
            min_values,
            np.stack(
                [to_bitmaps(offsets >> bit & 1) for bit in range(bit_width)], axis=1
            ),
        )

    def top_rows(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(query, row, inner product)` for the top `k` of each query's `allowed` rows.

        Ties are broken by lowest row index. Inner products are clamped to the int64 range.
        """
        score_slices = self._weighted_sums(queries)
        query_indices, rows = _select_top_k(score_slices, to_bitmaps(allowed), k)

        max_offset = (1 << self.slices.shape[1]) - 1
        score_bounds = np.abs(queries.astype(float)) @ (
            np.abs(self.lows.astype(float)) + 2.0 * max_offset
        )
        exact_dtype = np.int64 if score_bounds.max() < 2.0**62 else object
        weights = queries.astype(exact_dtype)
        base_scores = (
            weights @ self.lows.astype(exact_dtype)
            + np.minimum(weights, 0).sum(axis=1) * max_offset
        )
        scores = base_scores[query_indices]
        word_indices = rows >> 6
        bit_indices = (rows & 63).astype(np.uint64)
        for power, bitmap in enumerate(score_slices):
            scores += (bitmap[query_indices, word_indices] >> bit_indices & 1).astype(
                exact_dtype
            ) << power
        return (
            query_indices,
            rows,
            np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64),
        )

    def _weighted_sums(self, queries: np.ndarray) -> list[np.ndarray]:
        """Compute the bit slices of each query's scores, up to a per-query additive constant.

        Each set bit of a weight adds a shifted copy of the column's slices. A negative weight adds
        their complement, which differs from the negated column by a constant.
        """
        dim, bit_width, n_words = self.slices.shape
        columns = np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:1])]
        )
        column_indices = np.arange(dim) + dim * (queries < 0)
        magnitudes = np.abs(queries)
        slice_adder = BitSlicedAdder((len(queries), bit_width, n_words))
        for power in range(int(magnitudes.max()).bit_length()):
            is_set = magnitudes >> power & 1
            terms = np.sort(np.where(is_set, column_indices, 2 * dim), axis=1)
            for term in terms.T[: is_set.sum(axis=1).max()]:
                slice_adder.add(columns[term], power)
        total_adder = BitSlicedAdder((len(queries), n_words))
        for power, counts in enumerate(slice_adder.slices()):
            for bit in range(bit_width):
                total_adder.add(counts[:, bit], power + bit)
        return total_adder.slices()


def _select_top_k(
    score_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's top `k` rows.

    Scans from the most significant slice down, tracking selected rows and those tied at the cutoff.
    """
    selected = np.zeros_like(candidates)
    for bitmap in reversed(score_slices):
        higher = candidates & bitmap
        within_k = np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, selected | higher, selected)
        candidates = np.where(within_k, candidates ^ higher, higher)
    selected = from_bitmaps(selected)
    candidates = from_bitmaps(candidates)
    query_indices, rows = np.nonzero(candidates)
    tie_ranks = np.arange(len(query_indices)) - np.searchsorted(
        query_indices, query_indices
    )
    in_top_k = tie_ranks < (k - selected.sum(axis=1))[query_indices]
    selected[query_indices[in_top_k], rows[in_top_k]] = True
    return np.nonzero(selected)
