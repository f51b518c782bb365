"""BK-trees over 64-bit fingerprints, many at once, in numpy.

A BK-tree hangs each value below its parent under the integer Hamming
distance between them. Values within r bits of a query at distance d from a
node can only hang under edges d - r to d + r, so a search follows only those.
All trees of a batch grow and are searched level by level with array
operations instead of one node at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPAN = 128  # an edge is keyed by parent * SPAN + distance


class Forest(NamedTuple):
    """``values`` of all nodes; ``edges`` sorted keys with their ``children``; ``roots`` by group."""

    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray
    roots: np.ndarray


def build(values: np.ndarray, groups: np.ndarray, n_groups: int) -> Forest:
    """One tree for each of ``n_groups`` groups; the root of an empty group is -1."""
    roots = np.full(n_groups, -1)
    present, first = np.unique(groups, return_index=True)
    roots[present] = first
    waiting = np.setdiff1d(np.arange(len(values)), first, assume_unique=True)
    parent = roots[groups[waiting]]
    edges, children = [], []
    while len(waiting):
        key = parent * SPAN + np.bitwise_count(values[waiting] ^ values[parent])
        found, first, which = np.unique(key, return_index=True, return_inverse=True)
        edges.append(found)
        children.append(waiting[first])
        rest = np.ones(len(waiting), bool)
        rest[first] = False
        parent, waiting = waiting[first][which][rest], waiting[rest]
    if not edges:
        return Forest(values, np.empty(0, np.int64), np.empty(0, np.int64), roots)
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    return Forest(values, edge[order], child[order], roots)


def search(forest: Forest, queries: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query index, node index) within ``radius`` bits, searching each query's own group."""
    query = np.flatnonzero(forest.roots[groups] >= 0)
    node = forest.roots[groups[query]]
    hits: list[tuple[np.ndarray, np.ndarray]] = []
    while len(query):
        distance = np.bitwise_count(queries[query] ^ forest.values[node]).astype(np.int64)
        near = distance <= radius
        hits.append((query[near], node[near]))
        low = np.searchsorted(forest.edges, node * SPAN + np.maximum(distance - radius, 0))
        high = np.searchsorted(forest.edges, node * SPAN + distance + radius, side="right")
        width = high - low
        start = np.cumsum(width) - width
        query = np.repeat(query, width)
        node = forest.children[np.arange(len(query)) + np.repeat(low - start, width)]
    if not hits:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([h[0] for h in hits]), np.concatenate([h[1] for h in hits])
