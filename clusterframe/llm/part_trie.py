"""Nearest codebook entry search for many integer vectors, using a trie over their components.

A node at depth `d` represents the vectors that share their first `d` components, and holds the
squared distances from that prefix to all entries. A child adds the term for one more component to
its parent's distances, so a shared prefix is computed once. The trie is implicit: in lexicographic
order the leaves below a node are contiguous rows, and a new node starts where the prefix changes.
"""

from typing import NamedTuple, Self

import numpy as np

from clusterframe.llm.support.integers import select_exact_dtype, max_abs

# Adjacent nodes at the same depth are visited in batches of up to this many distances.
_VISIT_DISTANCES = 1 << 16


class SubvectorTrie(NamedTuple):
    """An implicit trie of distinct `leaves` in lexicographic order.

    `shares` holds the length of each leaf's longest common prefix with the previous leaf.
    """

    leaves: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return the trie for the rows of a non-empty matrix, and the leaf index of each row."""
        order = np.lexsort(rows.T[::-1])
        sorted_rows = rows[order]
        prefix_matches = np.logical_and.accumulate(
            sorted_rows[1:] == sorted_rows[:-1], axis=1
        )
        prefix_lengths = np.append(0, prefix_matches.sum(axis=1))
        is_new = prefix_lengths < rows.shape[1]
        leaf_indices = np.empty(len(rows), np.int64)
        leaf_indices[order] = np.cumsum(is_new) - 1
        return cls(sorted_rows[is_new], prefix_lengths[is_new]), leaf_indices

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's nearest entry index (first on ties) and its exact squared distance."""
        dtype = select_exact_dtype(
            entries.shape[1] * (max_abs(self.leaves) + max_abs(entries)) ** 2
        )
        leaves = self.leaves.astype(dtype)
        columns = entries.T.astype(dtype, order="C")
        codes = np.empty(len(leaves), np.int64)
        distances = np.empty(len(leaves), dtype)
        max_nodes = max(_VISIT_DISTANCES // len(entries), 1)

        # Each item is a batch of nodes: their depth, leaf range bounds and partial distances.
        stack = [(0, np.array([0, len(leaves)]), np.zeros((1, len(entries)), dtype))]
        while stack:
            depth, bounds, sums = stack.pop()
            leaf_range = slice(bounds[0], bounds[-1])
            if len(sums) == leaf_range.stop - leaf_range.start:
                sums = sums + _squared_distances(
                    leaves[leaf_range, depth:], columns[depth:]
                )
                codes[leaf_range], distances[leaf_range] = sums.argmin(
                    axis=1
                ), sums.min(axis=1)
                continue
            starts = leaf_range.start + np.flatnonzero(self.shares[leaf_range] <= depth)
            parents = np.searchsorted(bounds, starts, side="right") - 1
            if len(starts) > max_nodes:
                next_parent = parents[max_nodes]
                stack.append(
                    (
                        depth,
                        np.append(starts[max_nodes], bounds[next_parent + 1 :]),
                        sums[next_parent:],
                    )
                )
            diffs = leaves[starts[:max_nodes], depth, None] - columns[depth]
            child_bounds = np.append(starts, leaf_range.stop)[: max_nodes + 1]
            stack.append(
                (depth + 1, child_bounds, sums[parents[:max_nodes]] + diffs * diffs)
            )
        return codes, distances


def _squared_distances(suffixes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute squared distances for whole suffixes at once, as their paths no longer branch."""
    squared_norms = (suffixes * suffixes).sum(axis=1, keepdims=True)
    return (
        squared_norms - 2 * np.dot(suffixes, columns) + (columns * columns).sum(axis=0)
    )
