"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and dual-tree traversal for cosine similarity search.

The metric is the chord distance between unit vectors, so a cosine similarity of c is a distance of ``sqrt(2 - 2c)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np

from crashmart.llm.arrays import concat_ranges, run_bounds

# Safety margin for bound checks. It far exceeds the rounding error of a distance derived from a cosine.
DISTANCE_TOLERANCE = 1e-6

_MIN_RADIUS = 1e-5
_NET_STRIDE = 256
_TILE_SIZE = 512


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector so squaring neither overflows nor underflows, using a power of two to avoid rounding."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between corresponding rows of two matrices using the standard formula."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as flat arrays indexed by node.

    Node ``i`` covers ``size[i]`` vectors starting at ``first[i]``, all within ``radius[i]`` of the first (its centre).
    It has ``children[i]`` children starting at ``first_child[i]``. Their centres are more than half the node's scale
    apart, and the first child shares its parent's centre. Levels without a split are omitted. A leaf is its own child.
    """

    vectors: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation applied to the input vectors."""
        unit_vectors = normalize_vectors(vectors)
        order = np.arange(len(vectors))
        spans, nodes = [(0, len(vectors))], []
        for node, (start, stop) in enumerate(spans):
            if stop - start == 1:
                nodes.append((start, 1, 0.0, node, 1))
                continue
            members = unit_vectors[order[start:stop]]
            radius = np.linalg.norm(members - members[0], axis=1).max()
            assignments = _next_level(members, radius)
            by_centre = np.argsort(assignments, kind="stable")
            order[start:stop] = order[start:stop][by_centre]
            child_bounds = (start + run_bounds(assignments[by_centre])).tolist()
            nodes.append(
                (start, stop - start, radius, len(spans), len(child_bounds) - 1)
            )
            spans.extend(pairwise(child_bounds))
        return cls(vectors[order], *map(np.array, zip(*nodes))), order

    def below(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.children[nodes])


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every pair of vectors has a cosine similarity of at least ``threshold``.

    Each matching vector pair belongs to exactly one node pair. Both trees are traversed together. A node pair is
    pruned if its centre distance minus both radii is out of range, accepted if that distance plus both radii is in
    range, and otherwise expanded into its child pairs. Pairs are processed in tiles so that a single matrix product
    computes all their distances.
    """
    max_distance = chord_distance(threshold)
    left_units = normalize_vectors(left.vectors)
    right_units = normalize_vectors(right.vectors)
    root = np.zeros(1, np.int64)
    stack = [_child_tiles(left, right, root, root, np.ones((1, 1), bool))]
    while stack:
        if (tile := next(stack[-1], None)) is None:
            stack.pop()
            continue
        rows, columns, candidate_mask = tile
        similarity = left_units[left.first[rows]] @ right_units[right.first[columns]].T
        if left.size[rows[0]] == right.size[columns[0]] == 1:
            row_indices, column_indices = np.divmod(
                np.flatnonzero(
                    candidate_mask & (similarity >= threshold - DISTANCE_TOLERANCE)
                ),
                len(columns),
            )
            is_match = (
                similarity[row_indices, column_indices]
                >= threshold + DISTANCE_TOLERANCE
            )
            rows = rows[row_indices]
            columns = columns[column_indices]
            if not is_match.all():
                borderline = (
                    left.vectors[left.first[rows[~is_match]]],
                    right.vectors[right.first[columns[~is_match]]],
                )
                is_match[~is_match] = rowwise_cosine(*borderline) >= threshold
            rows, columns = rows[is_match], columns[is_match]
        else:
            excess = chord_distance(similarity) - max_distance
            radii = left.radius[rows, None] + right.radius[columns] + DISTANCE_TOLERANCE
            row_indices, column_indices = np.divmod(
                np.flatnonzero(candidate_mask & (excess < -radii)), len(columns)
            )
            stack.append(
                _child_tiles(
                    left,
                    right,
                    rows,
                    columns,
                    candidate_mask & (np.abs(excess) <= radii),
                )
            )
            rows = rows[row_indices]
            columns = columns[column_indices]
        if len(rows):
            yield rows, columns


def _child_tiles(
    left: CoverTree,
    right: CoverTree,
    rows: np.ndarray,
    columns: np.ndarray,
    candidate_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the children of the candidate pairs in bounded-size tiles, each with a mask of the pairs to evaluate."""
    row_groups = _child_groups(left, rows, candidate_mask.any(axis=1))
    column_groups = _child_groups(right, columns, candidate_mask.any(axis=0))
    for (child_rows, row_parents), (child_columns, column_parents) in product(
        row_groups, column_groups
    ):
        parent_rows = candidate_mask[row_parents[0] : row_parents[-1] + 1]
        mask = parent_rows.take(column_parents, axis=1)[row_parents - row_parents[0]]
        if mask.any():
            yield child_rows, child_columns, mask


def _child_groups(
    tree: CoverTree, nodes: np.ndarray, selected: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the selected nodes' children and parent positions, grouping leaves and internal nodes separately."""
    children = tree.below(nodes[selected])
    parents = np.repeat(np.flatnonzero(selected), tree.children[nodes[selected]])
    is_leaf = tree.size[children] == 1
    for indices in map(np.flatnonzero, (is_leaf, ~is_leaf)):
        for start in range(0, len(indices), _TILE_SIZE):
            group = indices[start : start + _TILE_SIZE]
            yield children[group], parents[group]


def _next_level(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Halve the scale until the points split into multiple clusters, and return each point's centre index."""
    scale = 2.0 ** np.floor(np.log2(max(radius, _MIN_RADIUS)))
    while scale >= _MIN_RADIUS:
        if (assignments := _greedy_net(unit_vectors, scale)).any():
            return assignments
        scale /= 2
    return np.arange(len(unit_vectors))


def _greedy_net(unit_vectors: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point, in order, to an existing centre within ``scale``, or make it a new centre."""
    min_similarity = 1 - scale**2 / 2
    assignments = np.arange(len(unit_vectors))
    centres = np.zeros(1, np.int64)
    for start in range(1, len(unit_vectors), _NET_STRIDE):
        points = np.arange(start, min(start + _NET_STRIDE, len(unit_vectors)))
        similarity = unit_vectors[points] @ unit_vectors[centres].T
        covered = similarity.max(axis=1) >= min_similarity
        assignments[points[covered]] = centres[similarity[covered].argmax(axis=1)]
        points = points[~covered]
        is_neighbour = np.tril(
            unit_vectors[points] @ unit_vectors[points].T >= min_similarity, -1
        )
        for i in np.flatnonzero(is_neighbour.any(axis=1)):
            if len(
                candidates := points[is_neighbour[i] & (assignments[points] == points)]
            ):
                assignments[points[i]] = candidates[0]
        centres = np.append(centres, points[assignments[points] == points])
    return assignments
