"""Cover trees over one block of vectors, and the dual-tree traversal that a task runs on a pair of blocks.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (ICML 2006). Distances are Euclidean between unit
vectors, so a cosine similarity of `c` is a distance of `sqrt(2 - 2c)`. The root covers the sphere with radius 2,
each level halves the radius, and the leaf level has one node per vector. Vectors are stored in depth-first
order: a node is a contiguous range, whose first vector is the centre of both the node and its first child.
"""

from typing import NamedTuple

import numpy as np

from shelfprice.llm.batches import repeat_indices, runs

MAX_LEVEL = 12
# Added to every radius so that floating-point error never prunes or accepts a pair above the leaf level.
ROUNDING_TOLERANCE = 1e-6

_NODES_PER_STEP = 128


class TreeLevel(NamedTuple):
    """The nodes of one level: each node's index range, measured radius and number of input rows."""

    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    copies: np.ndarray


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so that its squared norm cannot overflow or underflow. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree over unit vectors. Return their depth-first order, and the level at which each becomes a centre."""
    order = np.arange(len(points))
    first_levels = np.full(len(points), MAX_LEVEL, np.int8)
    first_levels[0] = 0
    for level in range(1, MAX_LEVEL):
        for start, stop in runs(np.cumsum(first_levels < level)):
            if stop - start > 1:
                centres = _assign_centres(points[order[start:stop]], 2 / 2**level)
                centre_order = np.argsort(centres, kind="stable")
                order[start:stop] = order[start:stop][centre_order]
                first_levels[
                    start + 1 + np.flatnonzero(np.diff(centres[centre_order]))
                ] = level
    return order, first_levels


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre within `radius`, keeping centres more than `radius` apart."""
    centres = np.full(len(points), -1)
    for centre in range(len(points)):
        if centres[centre] < 0:
            remaining = centres[centre:]
            remaining[
                (remaining < 0)
                & (points[centre:] @ points[centre] >= 1 - radius**2 / 2)
            ] = centre
    return centres


class CoverTree:
    """A cover tree over vectors ordered by `build_tree_order`. `copies` is the number of input rows per vector."""

    def __init__(
        self, vectors: np.ndarray, copies: np.ndarray, first_levels: np.ndarray
    ):
        self.vectors = rescale_vectors(vectors)
        self.points = unit(vectors)
        self._copies = copies
        self._first_levels = first_levels
        self._levels: dict[int, TreeLevel] = {}

    def __len__(self) -> int:
        return len(self.points)

    def level(self, depth: int) -> TreeLevel:
        """Return the nodes at `depth`, computing and caching them on first use."""
        if depth not in self._levels:
            starts = np.flatnonzero(self._first_levels <= depth)
            stops = np.append(starts[1:], len(self))
            cosines = np.einsum(
                "ij,ij->i", self.points, self.points[np.repeat(starts, stops - starts)]
            )
            radii = distance(np.minimum.reduceat(cosines, starts)) + ROUNDING_TOLERANCE
            self._levels[depth] = TreeLevel(
                starts, stops, radii, np.add.reduceat(self._copies, starts)
            )
        return self._levels[depth]

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` at `depth`, and the index of each child's parent in `nodes`."""
        level = self.level(depth)
        child_starts = self.level(depth + 1).starts
        first_children = np.searchsorted(child_starts, level.starts[nodes])
        parents, child_offsets = repeat_indices(
            np.searchsorted(child_starts, level.stops[nodes]) - first_children
        )
        return first_children[parents] + child_offsets, parents


class DualTraversal:
    """Link every pair of a `left` and a `right` vector whose cosine similarity is at least `threshold`.

    Both trees are descended together. A node pair is pruned if its covering radii rule out every vector
    pair, and is accepted in bulk if they guarantee that every pair matches. Pairs are never materialized.
    Results use a single index space: the vectors of `left`, followed by those of `right`.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self._reach = distance(threshold)
        size = len(left) + len(right)
        self._roots = np.arange(size)
        self._link_steps, self._fusion_steps = np.zeros((2, size + 1), np.int64)
        self._visit(0, np.zeros(1, int), np.zeros(1, int), np.ones((1, 1), bool))

    def links(self) -> np.ndarray:
        """Return the number of rows in the other tree that each vector is linked to."""
        return np.cumsum(self._link_steps[:-1])

    def roots(self) -> np.ndarray:
        """Return the smallest index in each vector's connected component."""
        linked_to_previous = np.flatnonzero(np.cumsum(self._fusion_steps))
        self._unite(linked_to_previous, linked_to_previous - 1)
        return self._roots

    def _visit(
        self,
        depth: int,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> None:
        """Prune, accept or descend into the node pairs in the `candidates` mask, in chunks of left nodes."""
        if depth == MAX_LEVEL:
            self._compare(left_nodes, right_nodes, candidates)
            return
        left = self._left.level(depth)
        right = self._right.level(depth)
        right_balls = self._balls(self._right, right, right_nodes)
        right_balls[:, -2:] = right_balls[:, [-1, -2]]
        for start in range(0, len(left_nodes), _NODES_PER_STEP):
            chunk = left_nodes[start : start + _NODES_PER_STEP]
            overlap = self._balls(self._left, left, chunk) @ right_balls.T
            may_match = (overlap >= 0) & candidates[start : start + _NODES_PER_STEP]
            rows, columns = np.divmod(np.flatnonzero(may_match), len(right_nodes))
            radius_sums = left.radii[chunk[rows]] + right.radii[right_nodes[columns]]
            accepted = (radius_sums <= self._reach) & (
                overlap[rows, columns] >= 2 * self._reach * radius_sums
            )
            self._accept(depth, chunk[rows[accepted]], right_nodes[columns[accepted]])
            may_match[rows[accepted], columns[accepted]] = False
            if not accepted.all():
                self._descend(depth, chunk, right_nodes, may_match)

    def _balls(
        self, tree: CoverTree, level: TreeLevel, nodes: np.ndarray
    ) -> np.ndarray:
        """Augment centres so that, with one side's last two columns swapped, a dot product tests a node pair.

        The product is `((reach + both radii)**2 - distance**2) / 2`, where `reach` is the distance threshold.
        A negative value means that the nodes contain no matching pair.
        """
        padded_radii = level.radii[nodes] + self._reach / 2
        return np.column_stack(
            [
                tree.points[level.starts[nodes]],
                padded_radii,
                (padded_radii**2 - 1) / 2,
                np.ones(len(nodes)),
            ]
        )

    def _descend(
        self,
        depth: int,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> None:
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        left_children, left_parents = self._left.children(depth, left_nodes[rows])
        right_children, right_parents = self._right.children(
            depth, right_nodes[columns]
        )
        child_candidates = candidates.take(columns[right_parents], axis=1)[
            rows[left_parents]
        ]
        self._visit(depth + 1, left_children, right_children, child_candidates)

    def _compare(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Test candidate leaf pairs by their exact cosine similarity."""
        right_vectors = self._right.vectors[right_nodes]
        squared_norms = (right_vectors**2).sum(axis=1)
        for node, mask in zip(left_nodes, candidates):
            vector = self._left.vectors[node]
            matches = right_nodes[
                mask
                & (
                    right_vectors @ vector / np.sqrt(squared_norms * (vector @ vector))
                    >= self._threshold
                )
            ]
            self._accept(MAX_LEVEL, np.full(len(matches), node), matches)

    def _accept(
        self, depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> None:
        """Link every vector of each left node to every vector of the corresponding right node."""
        if not len(left_nodes):
            return
        left = self._left.level(depth)
        right = self._right.level(depth)
        right_offset = len(self._left)
        starts = np.concatenate(
            [left.starts[left_nodes], right.starts[right_nodes] + right_offset]
        )
        stops = np.concatenate(
            [left.stops[left_nodes], right.stops[right_nodes] + right_offset]
        )
        link_counts = np.concatenate(
            [right.copies[right_nodes], left.copies[left_nodes]]
        )
        np.add.at(self._link_steps, starts, link_counts)
        np.add.at(self._link_steps, stops, -link_counts)
        np.add.at(self._fusion_steps, starts + 1, 1)
        np.add.at(self._fusion_steps, stops, -1)
        self._unite(*np.split(starts, 2))

    def _unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        roots = self._roots
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]
