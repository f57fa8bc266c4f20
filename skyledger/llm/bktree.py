"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, vectorized across many trees.

A node has at most one child per Hamming distance, and every value in that child's subtree is at
that distance from the node. If a query is `d` bits from a node, then by the triangle inequality
its neighbors within `radius` can only be under the edges `d - radius` to `d + radius`.
"""

from collections.abc import Iterator

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges

DISTANCES = 65

# Maximum number of (query, node) pairs processed in one search step.
FRONTIER = 2**15


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance (number of differing bits)."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest:
    """BK-trees stored as flat arrays of node values and tree-relative parent indices.

    The first node of each tree is its root. Values are distinct within a tree.
    """

    def __init__(self, values: np.ndarray, parents: np.ndarray, sizes: np.ndarray):
        self.values, self.parents = values, parents
        self._roots = lengths_to_offsets(sizes)[:-1]
        children = np.delete(np.arange(len(values)), self._roots)
        parent_indices = (parents + np.repeat(self._roots, sizes))[children]
        edges = parent_indices * DISTANCES + hamming(
            values[children], values[parent_indices]
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    @classmethod
    def grow(cls, values: np.ndarray, sizes: np.ndarray) -> "BKForest":
        """Build all trees one level at a time, inserting each tree's values in order."""
        roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        parents = roots.copy()
        pending = np.flatnonzero(roots != np.arange(len(values)))
        while pending.size:
            parent_indices = parents[pending]
            edges = parent_indices * DISTANCES + hamming(
                values[pending], values[parent_indices]
            )
            _, first_indices, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            child = pending[first_indices][inverse]
            should_descend = pending != child
            pending = pending[should_descend]
            parents[pending] = child[should_descend]
        return cls(values, parents - roots, sizes)

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree, yielding query and node indices for matches within `radius`."""
        stack = [(np.arange(len(queries)), self._roots[tree_indices])]
        while stack:
            query_indices, nodes = stack.pop()
            if len(query_indices) > FRONTIER:
                stack.append((query_indices[FRONTIER:], nodes[FRONTIER:]))
                query_indices = query_indices[:FRONTIER]
                nodes = nodes[:FRONTIER]
            distance = hamming(queries[query_indices], self.values[nodes])
            is_match = distance <= radius
            yield query_indices[is_match], nodes[is_match]

            min_edge = nodes * DISTANCES + np.maximum(distance - radius, 0)
            max_edge = nodes * DISTANCES + np.minimum(distance + radius, DISTANCES - 1)
            starts = np.searchsorted(self._edges, min_edge)
            counts = np.searchsorted(self._edges, max_edge, "right") - starts
            if counts.any():
                stack.append(
                    (
                        query_indices[lengths_to_parent_indices(counts)],
                        self._children[ranges(starts, counts)],
                    )
                )
