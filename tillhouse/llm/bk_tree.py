"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), with construction and search vectorized per level.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance d
from a node only needs to search the subtrees under edges d - radius to d + radius.
"""

import numpy as np

# Edges are labelled 0 to 64. Out-of-range labels map to an extra sentinel label that no edge uses.
_UNUSED_LABEL = 65
_LABELS = 66
_NO_NODE = -1


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def build_edges(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's incoming edge, encoding its parent and distance as one integer. Node 0 is the root."""
    edges = np.full(len(fingerprints), _NO_NODE)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros_like(pending)
    while pending.size:
        candidate_edges = parents * _LABELS + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_indices, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_indices]] = unique_edges
        parents = pending[first_indices][inverse]
        pending, parents = pending[parents != pending], parents[parents != pending]
    return edges


class BkTree:
    """A searchable BK-tree built from a non-empty array of fingerprints and their edges from `build_edges`."""

    def __init__(self, fingerprints: np.ndarray, edges: np.ndarray):
        self._fingerprints = fingerprints
        self._children = np.full(len(fingerprints) * _LABELS, _NO_NODE, np.int32)
        self._children[edges[1:]] = np.arange(1, len(fingerprints))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of every pair within Hamming distance `radius`."""
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = [(query_ids[:0], nodes[:0])]
        offsets = np.arange(-radius, radius + 1)
        while query_ids.size:
            distances = hamming_distance(queries[query_ids], self._fingerprints[nodes])
            matches.append((query_ids[distances <= radius], nodes[distances <= radius]))
            labels = distances[:, None] + offsets
            labels[(labels < 0) | (labels > _UNUSED_LABEL)] = _UNUSED_LABEL
            children = self._children[nodes[:, None] * _LABELS + labels].ravel()
            child_indices = np.flatnonzero(children != _NO_NODE)
            query_ids = query_ids[child_indices // len(offsets)]
            nodes = children[child_indices].astype(np.int64)
        return tuple(map(np.concatenate, zip(*matches, strict=True)))
