"""Cover tree construction for one bounded cell of unit vectors, and dual-tree traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np

# Precision limit of distances derived from cosine similarities.
DISTANCE_TOLERANCE = 1e-6

# Ensures that a similarity equal to the threshold matches despite floating-point rounding.
_COSINE_TOLERANCE = 1e-14
_LEAVES_PER_NODE = 32
_SMALL_FANOUT = 8
_MATMUL_BATCH_ROWS = 256


def cosine_to_distance(cosine: float) -> float:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return (2 - 2 * cosine) ** 0.5


@dataclass(frozen=True)
class CoverTree:
    """A tree of nested balls whose radii halve per level. Node 0 is the root; a leaf is one point.

    Attributes:
        vectors: The points, one per row.
        centre: The index of each node's centre point, which is also the centre of its first child.
        size: The points of node ``i`` are ``centre[i]:centre[i] + size[i]``.
        radius: The distance from each node's centre to its farthest point.
        first_child: The children of node ``i`` are ``first_child[i]:first_child[i + 1]``.
    """

    vectors: np.ndarray
    centre: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.vectors[self.centre[nodes]]

    def is_crowded(self, nodes: np.ndarray) -> np.ndarray:
        return self.size[nodes] > _LEAVES_PER_NODE

    def child_counts(self, nodes: np.ndarray) -> np.ndarray:
        return self.first_child[nodes + 1] - self.first_child[nodes]

    def leaves_and_balls(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_leaf = self.child_counts(nodes) == 0
        return nodes[is_leaf], nodes[~is_leaf]

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes``, passing leaves through unchanged."""
        leaves, internal = self.leaves_and_balls(nodes)
        counts = self.child_counts(internal)
        offsets = np.repeat(self.first_child[internal + 1] - counts.cumsum(), counts)
        return np.concatenate([leaves, offsets + np.arange(len(offsets))])


def _greedy_cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each row to a centre within ``radius``. Rows not yet covered become new centres."""
    labels = np.full(len(vectors), -1)
    while (unassigned := np.flatnonzero(labels < 0)).size:
        candidates = unassigned[:_MATMUL_BATCH_ROWS]
        within_radius = vectors[candidates] @ vectors[unassigned].T >= 1 - radius**2 / 2
        for candidate, is_covered in zip(candidates, within_radius):
            if labels[candidate] < 0:
                covered = unassigned[is_covered]
                labels[covered[labels[covered] < 0]] = labels[candidate] = candidate
    return labels


def build_cover_tree(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree and return it with each point's original row index in ``vectors``.

    The tree is built top-down. Levels at which a node would have only one child are skipped.
    """
    row_indices = np.arange(len(vectors))
    nodes = [(0, len(row_indices), 2.0)]
    radii, first_child = [], []
    for start, size, level_radius in nodes:
        first_child.append(len(nodes))
        if size == 1:
            radii.append(0.0)
            continue
        members = row_indices[start : start + size]
        points = vectors[members]
        radii.append(np.linalg.norm(points - points[0], axis=1).max())
        level_radius /= 2
        while level_radius >= max(radii[-1], DISTANCE_TOLERANCE):
            level_radius /= 2
        is_last_level = size <= _LEAVES_PER_NODE or level_radius < DISTANCE_TOLERANCE
        labels = (
            np.arange(size) if is_last_level else _greedy_cover(points, level_radius)
        )
        members[:] = members[np.argsort(labels, kind="stable")]
        child_sizes = np.unique(labels, return_counts=True)[1].tolist()
        nodes.extend(
            zip(
                accumulate(child_sizes, initial=start),
                child_sizes,
                repeat(level_radius),
            )
        )
    centre, size, _ = map(np.array, zip(*nodes))
    child_offsets = np.array([*first_child, len(nodes)])
    return (
        CoverTree(vectors[row_indices], centre, size, np.array(radii), child_offsets),
        row_indices,
    )


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) node pairs whose point pairs all have cosine similarity >= ``threshold``.

    Node pairs are yielded in batches, and each matching pair of points belongs to exactly one node
    pair. Both trees are traversed together. A node pair is pruned when its covering radii show that
    no points can match. A pair with a large node is emitted without descending when the radii show
    that all points match, so the cost of a tight cluster of near-duplicates is linear in its size.
    """
    max_distance = cosine_to_distance(threshold)
    root = np.zeros(1, dtype=np.int64)
    stack = [(root, root)]

    def classify_pairs(
        left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(
            np.maximum(
                2 - 2 * (left.centres(left_nodes) @ right.centres(right_nodes).T), 0
            )
        )
        radii = left.radius[left_nodes, None] + (
            right.radius[right_nodes] + DISTANCE_TOLERANCE
        )
        has_large_node = left.is_crowded(left_nodes)[:, None] | right.is_crowded(
            right_nodes
        )
        all_match = has_large_node & (distances + radii <= max_distance)
        return all_match, ~all_match & (distances - radii <= max_distance)

    def emit_pairs(
        left_nodes: np.ndarray, right_nodes: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple]:
        if mask.any():
            rows, columns = np.divmod(np.flatnonzero(mask), len(right_nodes))
            yield left_nodes[rows], right_nodes[columns]

    def push_batches(left_nodes: np.ndarray, right_nodes: np.ndarray) -> None:
        for start in range(
            0, len(left_nodes) if len(right_nodes) else 0, _MATMUL_BATCH_ROWS
        ):
            stack.append((left_nodes[start : start + _MATMUL_BATCH_ROWS], right_nodes))

    while stack:
        left_nodes, right_nodes = stack.pop()
        left_leaves, left_internal = left.leaves_and_balls(left_nodes)
        right_leaves, right_internal = right.leaves_and_balls(right_nodes)
        cosines = left.centres(left_leaves) @ right.centres(right_leaves).T
        yield from emit_pairs(
            left_leaves, right_leaves, cosines >= threshold - _COSINE_TOLERANCE
        )
        if len(left_leaves) and len(right_internal):
            all_match, may_match = classify_pairs(left_leaves, right_internal)
            yield from emit_pairs(left_leaves, right_internal, all_match)
            # Batching a node from a fully matched pair would emit that pair's matches twice.
            batchable = ~all_match.any(axis=0)
            right_children = right.descend(
                right_internal[batchable & may_match.any(axis=0)]
            )
            push_batches(
                left_leaves[may_match[:, batchable].any(axis=1)], right_children
            )
            for node, is_candidate in zip(
                right_internal[~batchable, None], may_match.T[~batchable]
            ):
                push_batches(left_leaves[is_candidate], right.descend(node))
        if len(left_internal):
            all_match, may_match = classify_pairs(left_internal, right_nodes)
            yield from emit_pairs(left_internal, right_nodes, all_match)
            # Batch low-fanout nodes that prune little; visiting them separately is not worth it.
            batchable = (left.child_counts(left_internal) <= _SMALL_FANOUT) & (
                may_match.mean(axis=1) > 0.25
            )
            batchable &= ~all_match.any(axis=1)
            push_batches(
                left.descend(left_internal[batchable]),
                right.descend(right_nodes[may_match[batchable].any(axis=0)]),
            )
            for node, is_candidate in zip(
                left_internal[~batchable, None], may_match[~batchable]
            ):
                push_batches(
                    left.descend(node), right.descend(right_nodes[is_candidate])
                )
