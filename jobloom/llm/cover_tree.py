"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006).

The metric is angular distance. Centres at level l are more than pi / 2^l from their siblings and cover
their points within that radius, and a centre remains a centre at all deeper levels. With the points in
depth-first order, each node is a contiguous range that starts with its centre, so the whole tree can be
stored as one integer per point: the level at which it becomes a centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from jobloom.llm.batches import concat_ranges
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# At this level every point is its own node.
LEAF_LEVEL = 9
# Tolerance in radians for accepting or pruning by bounds. Borderline cases fall back to point-to-point cosines.
EPSILON = 1e-6
_BLOCK_SIZE = 256


def build_tree_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' depth-first order and, in that order, the level at which each becomes a centre."""
    order = np.argsort(-(points @ points.sum(0)), kind="stable")
    depths = np.full(len(points), LEAF_LEVEL, np.int32)
    depths[0] = 0
    for level in range(1, LEAF_LEVEL):
        bounds = np.append(np.flatnonzero(depths < level), len(points))
        for parent in np.flatnonzero(np.diff(bounds) > 1):
            members = order[bounds[parent] : bounds[parent + 1]]
            centres = _assign_centres(points[members], math.cos(math.pi / 2**level))
            members[:] = members[np.argsort(centres, kind="stable")]
            depths[bounds[parent] + 1 + np.flatnonzero(np.diff(np.sort(centres)))] = (
                level
            )
    return order, depths


def _assign_centres(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily assign each point to a centre. A point not covered by an earlier centre becomes a new centre."""
    centres = np.empty(len(points), np.intp)
    uncovered = np.arange(len(points))
    while len(uncovered):
        block = uncovered[:_BLOCK_SIZE]
        covers = points[block] @ points[uncovered].T >= min_cosine
        covers_later = np.triu(covers[:, : len(block)], 1)
        is_centre = np.ones(len(block), bool)
        for candidate in np.flatnonzero(covers_later.any(1)):
            if is_centre[candidate]:
                is_centre &= ~covers_later[candidate]
        is_covered = covers[is_centre].any(0)
        centres[uncovered[is_covered]] = block[is_centre][
            covers[is_centre][:, is_covered].argmax(0)
        ]
        uncovered = uncovered[~is_covered]
    return centres


class CoverTree:
    """A cover tree over points in depth-first order.

    Node i of a level spans `bounds[level][i : i + 2]`, and its points lie within `radii[level][i]` of its centre.
    """

    def __init__(self, points: np.ndarray, depths: np.ndarray):
        self.points = points
        self.bounds = [
            np.append(np.flatnonzero(depths <= level), len(points))
            for level in range(LEAF_LEVEL + 1)
        ]
        self.radii = [self._covering_radii(bounds) for bounds in self.bounds]

    def _covering_radii(self, bounds: np.ndarray) -> np.ndarray:
        centres = np.repeat(bounds[:-1], np.diff(bounds))
        non_centres = np.flatnonzero(centres != np.arange(len(centres)))
        cosines = np.ones(len(centres))
        cosines[non_centres] = np.einsum(
            "ij,ij->i", self.points[non_centres], self.points[centres[non_centres]]
        )
        return np.arccos(np.minimum.reduceat(cosines, bounds[:-1]).clip(-1, 1))

    def spans(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes' point ranges as two rows: start indices and exclusive end indices."""
        return self.bounds[level][np.stack([nodes, nodes + 1])]

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        start, stop = np.searchsorted(self.bounds[level + 1], self.spans(level, nodes))
        return concat_ranges(start, stop - start)


def find_similar_spans(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of span pairs covering exactly the point pairs with cosine >= `min_cosine`, once each.

    A node pair is pruned if the lower bound on its distance (from the centres and radii) exceeds the threshold,
    and emitted whole if the upper bound is within it. All other pairs are expanded into their children.
    """
    max_angle = math.acos(min_cosine)
    stack = [(0, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _BLOCK_SIZE:
            stack.append((level, left_nodes[_BLOCK_SIZE:], right_nodes))
            left_nodes = left_nodes[:_BLOCK_SIZE]
        cosines = (
            left.points[left.bounds[level][left_nodes]]
            @ right.points[right.bounds[level][right_nodes]].T
        )
        search_radii = (
            max_angle
            + left.radii[level][left_nodes]
            + right.radii[level][right_nodes].max()
        )
        rows, columns = np.nonzero(
            cosines >= (np.cos(np.minimum(search_radii, math.pi)) - EPSILON)[:, None]
        )
        left_nodes = left_nodes[rows]
        right_nodes = right_nodes[columns]
        cosines = cosines[rows, columns].clip(-1, 1)
        if left is right:
            cosines[left_nodes == right_nodes] = 1
        left_spans = left.spans(level, left_nodes)
        right_spans = right.spans(level, right_nodes)
        is_point_pair = (left_spans[1] - left_spans[0] == 1) & (
            right_spans[1] - right_spans[0] == 1
        )
        distances = np.arccos(cosines)
        radius_sums = (
            left.radii[level][left_nodes] + right.radii[level][right_nodes] + EPSILON
        )
        is_match = np.where(
            is_point_pair, cosines >= min_cosine, distances + radius_sums <= max_angle
        )
        if is_match.any():
            yield left_spans[:, is_match], right_spans[:, is_match]
        should_expand = (
            ~is_point_pair & ~is_match & (distances - radius_sums <= max_angle)
        )
        nodes, group_starts = np.unique(left_nodes[should_expand], return_index=True)
        for node, candidates in zip(
            nodes[:, None], np.split(right_nodes[should_expand], group_starts[1:])
        ):
            stack.append(
                (
                    level + 1,
                    left.children(level, node),
                    right.children(level, candidates),
                )
            )
