"""BK-tree for Hamming distance search over 64-bit values, stored in two flat arrays.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973).
"""

from typing import NamedTuple

import numpy as np

from macrofeeds.llm import ragged

BITS = 64

_SLOTS = BITS + 1


def hamming(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """BK-tree where node i stores `values[i]` and `edges[i] = 65 * parent + distance_to_parent`.

    All values in a child's subtree are at the same distance from the parent. Nodes are numbered in
    breadth-first order, so `edges` is sorted and siblings are contiguous, ordered by distance.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "BKTree":
        """Build a tree from one or more distinct values, with one vectorized pass per level."""
        levels = [(values[:1], np.array([-1]))]
        n_nodes = 1
        remaining = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(remaining):
            parent_values = levels[-1][0]
            edge_keys = (n_nodes - len(parent_values) + parents) * _SLOTS + hamming(
                remaining, parent_values[parents]
            )
            edges, inserted_idx, parents = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            levels.append((remaining[inserted_idx], edges))
            n_nodes += len(edges)
            remaining = np.delete(remaining, inserted_idx)
            parents = np.delete(parents, inserted_idx)
        return cls(*map(np.concatenate, zip(*levels)))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within Hamming distance `radius`, as parallel arrays.

        By the triangle inequality, a query at distance d from a node only needs to follow the edges
        from d - radius to d + radius.
        """
        nodes = np.zeros(len(queries), np.int64)
        matches = [(queries[:0], queries[:0])]
        while len(nodes):
            distances = hamming(queries, self.values[nodes])
            is_match = distances <= radius
            matches.append((queries[is_match], self.values[nodes[is_match]]))
            min_edges = nodes * _SLOTS + np.maximum(distances - radius, 0)
            max_edges = nodes * _SLOTS + np.minimum(distances + radius, BITS)
            starts = np.searchsorted(self.edges, min_edges)
            n_candidates = np.searchsorted(self.edges, max_edges, "right") - starts
            queries = np.repeat(queries, n_candidates)
            nodes = ragged.concat_ranges(starts, n_candidates)
        return tuple(map(np.concatenate, zip(*matches)))
