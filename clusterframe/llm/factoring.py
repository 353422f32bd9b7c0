"""Word-level Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) against one block."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clusterframe.llm.support.batches import run_starts
from clusterframe.llm.support.words import Words, rolling_hashes


class Factor(NamedTuple):
    """A match between words `start:end` of the passage in `row` and the document `source`."""

    row: int
    start: int
    end: int
    source: int


class ReferenceBlock:
    """Documents in ascending id order, indexed by the first occurrence of each `window`-gram."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, window: int):
        words = Words.of(texts)
        self.ids, self.window = ids, window
        self.offsets = words.offsets
        self.hashes = words.hashes()
        starts, _ = words.windows(window)
        keys = rolling_hashes(self.hashes, window)[starts]
        order = np.argsort(keys)
        runs = run_starts(keys[order])
        self.keys = keys[order[runs]]
        self.origins = np.minimum.reduceat(starts[order], runs)

    def factors(self, ids: np.ndarray, passages: pa.Array) -> Iterator[Factor]:
        """Greedily factorize each passage into matches against documents with smaller ids.

        Each seed from the index is extended to the first mismatch. Matches shorter than a window
        stay literal. A standard parse would resume at the end of a factor and miss a match that
        spans that boundary, so the next factor starts at the last seed that spans it.
        """
        words = Words.of(passages)
        hashes = words.hashes()
        seeds, rows, ref_starts, sources = self._seeds(ids, words, hashes)
        idx = 0
        while idx < len(seeds):
            start = seeds[idx]
            row = rows[idx]
            source = sources[idx]
            end = start + _common_prefix_length(
                hashes[start : words.offsets[row + 1]],
                self.hashes[ref_starts[idx] : self.offsets[source + 1]],
            )
            if end - start >= self.window:
                row_offset = words.offsets[row]
                yield Factor(
                    row, start - row_offset, end - row_offset, self.ids[source]
                )
                idx = np.searchsorted(seeds, end, "right") - 1
                idx += seeds[idx] + self.window <= end
            else:
                idx += 1

    def _seeds(
        self, ids: np.ndarray, words: Words, hashes: np.ndarray
    ) -> list[np.ndarray]:
        """Find windows that also occur in a document with a smaller id.

        Returns their start offsets and rows in the passages, then those in the reference block.
        """
        starts, rows = words.windows(self.window)
        keys = rolling_hashes(hashes, self.window)[starts]
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ref_starts = self.origins[indices]
        sources = np.searchsorted(self.offsets, ref_starts, "right") - 1
        is_match = (self.keys[indices] == keys) & (self.ids[sources] < ids[rows])
        return [values[is_match] for values in (starts, rows, ref_starts, sources)]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    limit, start = min(len(left), len(right)), 0
    while start < limit:
        stop = min(limit, 2 * start + 256)
        mismatches = left[start:stop] != right[start:stop]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start = stop
    return limit
