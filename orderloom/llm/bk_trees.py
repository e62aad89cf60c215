"""Vectorized Burkhard-Keller trees (BK-trees) over 64-bit fingerprints.

Each edge is labeled with the Hamming distance between parent and child, and every node in the
child's subtree is at that same distance from the parent. Trees are stored contiguously in flat
arrays, root first, and are built and searched one level at a time.
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.batches import concat_ranges

_DISTANCES = 65


class BKForest(NamedTuple):
    """BK-trees of the given ``sizes``. Parent indices are local to each tree; a root's edge is 0."""

    nodes: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    sizes: np.ndarray


def build_forest(nodes: np.ndarray, sizes: np.ndarray) -> BKForest:
    """Build one tree per consecutive run of distinct fingerprints, with run lengths ``sizes``."""
    roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
    parents = roots.copy()
    edges = np.zeros(len(nodes), np.int8)
    pending = np.flatnonzero(np.arange(len(nodes)) != roots)
    while len(pending):
        edges[pending] = hamming(nodes[pending], nodes[parents[pending]])
        edge_keys = parents[pending] * _DISTANCES + edges[pending]
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return BKForest(nodes, (parents - roots).astype(np.int32), edges, sizes)


def search(
    forest: BKForest, probes: np.ndarray, tree_ids: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, node) pairs within ``radius``; ``tree_ids`` selects each probe's tree.

    By the triangle inequality, only edges within the radius of a probe's distance to the parent
    can lead to a match, so all other edges are pruned.
    """
    roots = np.cumsum(forest.sizes) - forest.sizes
    edge_keys = (
        forest.parents + np.repeat(roots, forest.sizes)
    ) * _DISTANCES + forest.edges
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    frontier = roots[tree_ids]
    matched_probes = [probes[:0]]
    matched_nodes = [probes[:0]]
    while len(probes):
        distance = hamming(probes, forest.nodes[frontier])
        matched_probes.append(probes[distance <= radius])
        matched_nodes.append(forest.nodes[frontier[distance <= radius]])
        start = edge_keys.searchsorted(
            frontier * _DISTANCES + np.maximum(distance - radius, 1)
        )
        end = edge_keys.searchsorted(
            frontier * _DISTANCES + np.minimum(distance + radius + 1, _DISTANCES)
        )
        probes = np.repeat(probes, end - start)
        frontier = children[concat_ranges(start, end - start)]
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)


def hamming(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((first ^ second).view(np.uint64)).astype(np.int64)
