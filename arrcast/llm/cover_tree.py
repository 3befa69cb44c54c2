"""Cover trees over a bounded number of unit vectors, with dual-tree traversal to find all similar pairs."""

from collections.abc import Iterator

import numpy as np

from arrcast.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# Distances derived from dot products have a floating-point error of about 1e-8. Every bound includes this tolerance.
DISTANCE_TOLERANCE = 1e-6

# Small nodes hold their points directly, since one matrix product is faster than traversing more levels.
LEAF_SIZE = 16
CANDIDATES_PER_BATCH = 128
PAIRS_PER_BATCH = 2**18
MIN_ROWS_PER_BATCH = 64

# At the next radius up, 1, any two balls on the unit sphere intersect, so that level would prune nothing.
MAX_RADIUS = 0.5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length without overflow or underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A tree of nested balls whose radii halve at each level. Node 0 is the root.

    A node's children cover its points at the next level's radius and are separated by more than that
    radius. The first child shares its parent's centre. Levels with no split are skipped, as are those
    above `MAX_RADIUS`. A node's points are `order[start : start + size]`, centre first, and `radius` is
    their actual maximum distance from the centre. A single-point node is its own child.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        capacity = 2 * len(points)
        self.start = np.zeros(capacity, np.int64)
        self.size = np.full(capacity, len(points))
        self.first_child = np.arange(capacity)
        self.child_count = np.ones(capacity, np.int64)
        self.radius = np.zeros(capacity)

        num_nodes = 1
        pending_nodes = [0] if len(points) > 1 else []
        while pending_nodes:
            node = pending_nodes.pop()
            sizes = self._split(node, points)
            children = np.arange(num_nodes, num_nodes + len(sizes))
            self.first_child[node], self.child_count[node] = num_nodes, len(sizes)
            self.start[children], self.size[children] = (
                self.start[node] + lengths_to_offsets(sizes)[:-1],
                sizes,
            )
            pending_nodes.extend(children[sizes > 1])
            num_nodes += len(sizes)
        self.points = points[self.order]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def _split(self, node: int, points: np.ndarray) -> np.ndarray:
        """Compute the node's radius, sort its points by child and return the child sizes."""
        members = self.order[self.start[node] : self.start[node] + self.size[node]]
        node_points = points[members]
        self.radius[node] = radius = cosine_to_distance(
            (node_points @ node_points[0]).min()
        )
        if len(members) <= LEAF_SIZE or radius <= 4 * DISTANCE_TOLERANCE:
            return np.ones(len(members), np.int64)
        centres = _assign_covering_centres(
            node_points,
            min(2.0 ** np.floor(np.log2(radius - DISTANCE_TOLERANCE)), MAX_RADIUS),
        )
        members[:] = members[np.lexsort((centres != np.arange(len(members)), centres))]
        return np.unique(centres, return_counts=True)[1]


def _assign_covering_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within `radius`, greedily choosing uncovered points as centres in order."""
    min_cosine = 1 - radius**2 / 2
    centres = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        remaining_points = points[uncovered]
        covers = (
            remaining_points[:CANDIDATES_PER_BATCH] @ remaining_points.T >= min_cosine
        )
        np.fill_diagonal(covers, True)
        covers_later = np.triu(covers[:, : len(covers)], 1)
        is_centre = np.ones(len(covers), bool)
        for candidate in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[candidate]:
                is_centre &= ~covers_later[candidate]
        covers[~is_centre] = False
        is_covered = covers.any(axis=0)
        centres[uncovered[is_covered]] = uncovered[covers[:, is_covered].argmax(axis=0)]
        uncovered = uncovered[~is_covered]
    return centres


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every left point has cosine similarity of at least `min_cosine` to every right point.

    The node pairs cover each similar pair of points exactly once. Both trees are traversed together.
    A node pair is pruned when the covering radii prove that none of its point pairs are similar, and
    accepted in bulk when they prove that all are. In a self-join (the same tree passed twice), each
    unordered pair is yielded once, and every point is also paired with itself.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    pending_pairs = [(root, root)]
    while pending_pairs:
        left_parent, right_parents = pending_pairs.pop()
        left_nodes = left.children(left_parent)
        right_nodes = right.children(right_parents)
        right_centres = right.centres(right_nodes).T
        batch_size = max(PAIRS_PER_BATCH // len(right_nodes), MIN_ROWS_PER_BATCH)
        max_right_radius = right.radius[right_nodes].max()
        for offset in range(0, len(left_nodes), batch_size):
            left_batch = left_nodes[offset : offset + batch_size]
            cosines = left.centres(left_batch) @ right_centres
            # Prune most pairs with one bound per left node, then check the rest against their per-pair bounds.
            candidates = np.flatnonzero(
                cosines
                >= 1
                - (
                    max_distance
                    + DISTANCE_TOLERANCE
                    + left.radius[left_batch, None]
                    + max_right_radius
                )
                ** 2
                / 2
            )
            a = left_batch[candidates // len(right_nodes)]
            b = right_nodes[candidates % len(right_nodes)]
            cosines = cosines.ravel()[candidates]
            keep_mask = (
                cosines
                >= 1
                - (max_distance + DISTANCE_TOLERANCE + left.radius[a] + right.radius[b])
                ** 2
                / 2
            )
            if left is right:
                keep_mask &= left.start[a] <= left.start[b]
                cosines[a == b] = 1.0
            a = a[keep_mask]
            b = b[keep_mask]
            cosines = cosines[keep_mask]

            is_point_pair = (left.size[a] == 1) & (right.size[b] == 1)
            all_similar = (
                cosine_to_distance(cosines) + left.radius[a] + right.radius[b]
                <= max_distance - DISTANCE_TOLERANCE
            )
            accepted = np.where(is_point_pair, cosines >= min_cosine, all_similar)
            if accepted.any():
                yield a[accepted], b[accepted]

            a = a[~is_point_pair & ~accepted]
            b = b[~is_point_pair & ~accepted]
            run_starts = find_run_starts(a)
            pending_pairs.extend(zip(a[run_starts, None], np.split(b, run_starts[1:])))
