"""Jaccard self-join of a bounded number of ordered sets, using a single prefix tree traversal."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from macrofeeds.llm import ragged


@dataclass
class _Node:
    """A trie node for the sets [`first`, `end`) in path order, whose paths all contain `edge`."""

    first: int
    end: int
    depth_above: int
    edge: np.ndarray
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


class PrefixTree:
    """A path-compressed trie of sets, given as ascending runs of `tokens` delimited by `bounds`.

    A token that occurs in only one set cannot contribute to an overlap. It counts toward that set's
    size but is omitted from its path, so that near-duplicates share long prefixes.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        _, rank, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = (counts > 1)[rank]
        token_ids = (np.cumsum(counts > 1) - 1)[rank[is_shared]]
        paths = np.split(
            token_ids, np.cumsum(ragged.segment_counts(is_shared, bounds))[:-1]
        )
        sort_order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._numbers = np.array(sort_order)
        self._paths = [paths[set_id] for set_id in sort_order]
        self._sizes = np.diff(bounds)[sort_order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._ends = np.cumsum(self._lengths)
        self._width = int((counts > 1).sum())

        token_ids = np.concatenate(self._paths)
        path_ids = np.repeat(np.arange(len(paths)), self._lengths)
        self._all_steps = path_ids * self._width + token_ids
        self._holders = np.zeros((self._width, len(paths) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            self._holders,
            (token_ids, path_ids >> 3),
            (1 << (path_ids & 7)).astype(np.uint8),
        )
        self._root = self._build()

    def similar_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each similar pair once, in batches of (set index, matching indices, overlaps)."""
        for path_id, matches, overlaps in self._walk(
            threshold, np.arange(len(self._paths))
        ):
            yield self._numbers[path_id], self._numbers[matches], overlaps

    def merged_groups(self, threshold: Fraction, groups: np.ndarray) -> np.ndarray:
        """Merge the `groups` that contain similar sets and return each set's minimum group label.

        Sets already in the same group are not compared, so near-duplicates cost a single descent.
        """
        groups = groups[self._numbers]
        for path_id, matches, _ in self._walk(threshold, groups):
            linked_groups = np.append(groups[matches], groups[path_id])
            groups[np.isin(groups, linked_groups)] = linked_groups.min()
        return groups[np.argsort(self._numbers)]

    def _build(self) -> _Node:
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )

        def make_node(first: int, end: int, parent_depth: int) -> _Node:
            depth = prefix_lengths[first : end - 1].min(initial=self._lengths[first])
            return _Node(
                first, end, parent_depth, self._paths[first][parent_depth:depth]
            )

        root = make_node(0, len(self._paths), 0)
        stack = [root]
        while stack:
            parent = stack.pop()
            depth = parent.depth_above + len(parent.edge)
            splits = (
                np.flatnonzero(prefix_lengths[parent.first : parent.end - 1] == depth)
                + parent.first
            )
            for first, end in pairwise(
                [parent.first, *(splits + 1).tolist(), parent.end]
            ):
                if self._lengths[first] == depth:
                    parent.ending.append(first)
                else:
                    parent.children.append(make_node(first, end, depth))
            stack += parent.children
        return root

    def _walk(
        self, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the tree with all sets as probes, tracking their overlap with the current path.

        Each edge is matched once for its whole subtree. `groups` may be mutated between yields.
        """

        def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlaps >= threshold.numerator * (
                size_sums - overlaps
            )

        all_probes = np.arange(len(self._paths))
        stack = [(self._root, all_probes, np.zeros_like(all_probes))]
        while stack:
            node, probes, overlaps = stack.pop()
            subtree = slice(node.first, node.end)
            is_active = probes > node.first
            if (groups[subtree] == groups[node.first]).all():
                is_active &= groups[probes] != groups[node.first]
            if not is_active.any():
                continue
            probes, overlaps = probes[is_active], overlaps[is_active]
            max_overlaps = overlaps + self._most_to_gain(node, probes)
            is_candidate = meets_threshold(
                max_overlaps, self._sizes[probes] + self._sizes[subtree].min()
            )
            if not is_candidate.any():
                continue
            probes = probes[is_candidate]
            overlaps = overlaps[is_candidate] + self._held(node.edge, probes)
            for path_id in node.ending:
                is_similar = meets_threshold(
                    overlaps, self._sizes[probes] + self._sizes[path_id]
                )
                if (is_match := is_similar & (probes > path_id)).any():
                    yield path_id, probes[is_match], overlaps[is_match]
            stack += [(child, probes, overlaps) for child in reversed(node.children)]

    def _most_to_gain(self, node: _Node, probes: np.ndarray) -> np.ndarray:
        """Bound the remaining overlap by each probe's suffix and the node's longest path suffix."""
        next_token = node.edge[0] if len(node.edge) else 0
        suffix_starts = np.searchsorted(
            self._all_steps, probes * self._width + next_token
        )
        max_length = self._lengths[node.first : node.end].max()
        return np.minimum(
            self._ends[probes] - suffix_starts, max_length - node.depth_above
        )

    def _held(self, edge: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Count how many of the edge's tokens each probe contains."""
        bits = self._holders[edge[:, None], probes >> 3] >> (probes & 7).astype(
            np.uint8
        )
        return (bits & 1).sum(axis=0, dtype=np.int64)
