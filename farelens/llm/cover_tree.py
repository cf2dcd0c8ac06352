"""Exact maximum inner product search between two vector blocks by dual cover tree traversal.

The upper bound for a node pair is from Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search"
(2014). Leaf pairs are scored by matrix multiplication.
"""

from functools import cached_property

import numpy as np

LEAF_SIZE = 256
FAN_OUT = 8
MISSING_SCORE = np.iinfo(np.int64).min
NO_LOWER_BOUND = MISSING_SCORE + 1

_BASE = 2.0
_ROUNDING_TOLERANCE = 1e-9


class Node:
    """A cover tree node with all members within ``radius`` of the first. Children are built lazily."""

    def __init__(
        self, points: np.ndarray, members: np.ndarray, leaf_points: int
    ) -> None:
        self.points = points
        self.members = members
        self._leaf_points = leaf_points
        self.centre = points[members[0]]
        self.norm = float(np.linalg.norm(self.centre))
        self.radius = float(distances(points[members], self.centre).max())
        self.is_leaf = len(members) <= leaf_points or self.radius == 0

    @cached_property
    def children(self) -> list["Node"]:
        """Child nodes covering this one at half its radius, or as tightly as ``FAN_OUT`` allows.

        The first child shares this node's centre (nesting). Each later centre is the point farthest
        from all previous ones (separation). Points are assigned to their nearest centre (covering).
        """
        node_points = self.points[self.members]
        centres = [0]
        min_distances = distances(node_points, node_points[0])
        assignments = np.zeros(len(node_points), np.intp)
        while len(centres) < FAN_OUT and min_distances.max() > self.radius / _BASE:
            centres.append(int(min_distances.argmax()))
            new_distances = distances(node_points, node_points[centres[-1]])
            assignments[new_distances < min_distances] = centres[-1]
            min_distances = np.minimum(min_distances, new_distances)
        assignments[centres] = -1
        groups = (
            np.append(centre, np.flatnonzero(assignments == centre))
            for centre in centres
        )
        return [
            Node(self.points, self.members[group], self._leaf_points)
            for group in groups
        ]


class DualTreeSearch:
    """Find each query's top ``k`` data rows by descending integer inner product, then ascending id.

    ``scores`` and ``ids`` have one row per query. Scores are padded with ``MISSING_SCORE`` when
    there are fewer than ``k`` candidates. Rows with the query's own id, or scoring below its lower
    bound in ``floors``, are excluded. ``products`` counts the pairs scored.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
        leaf_points: int = LEAF_SIZE,
        floors: np.ndarray | int = NO_LOWER_BOUND,
    ) -> None:
        sentinel_scores = np.reshape(floors, (-1, 1)) - 1
        self.scores = np.full((len(queries), k), sentinel_scores)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0
        self._query_ids = query_ids
        self._data_ids = data_ids
        roots = [
            Node(m.astype(float), np.arange(len(m)), leaf_points)
            for m in (queries, data)
        ]
        # Doubles multiply much faster than integers and are exact while sums stay below 2 ** 53.
        is_float_exact = _max_norm(roots[0]) * _max_norm(roots[1]) < 2**52
        self._queries, self._data = (
            (root.points for root in roots) if is_float_exact else (queries, data)
        )
        self._walk(*roots)
        self.scores[self.scores == sentinel_scores] = MISSING_SCORE

    def _walk(self, query_root: Node, data_root: Node) -> None:
        stack = [(query_root, data_root)]
        while stack:
            query_node, data_node = stack.pop()
            if (
                _node_pair_upper_bound(query_node, data_node)
                < self.scores[query_node.members, -1].min()
            ):
                continue
            if query_node.is_leaf and data_node.is_leaf:
                self._multiply(self._hopeful(query_node, data_node), data_node.members)
            elif (
                data_node.is_leaf
                or not query_node.is_leaf
                and query_node.radius > data_node.radius
            ):
                stack += [(child, data_node) for child in query_node.children]
            else:
                pairs = [(query_node, child) for child in data_node.children]
                stack += sorted(pairs, key=lambda pair: _node_pair_upper_bound(*pair))

    def _hopeful(self, query_node: Node, data_node: Node) -> np.ndarray:
        """Return the indices of a leaf's queries that the per-query upper bound does not prune."""
        points = query_node.points[query_node.members]
        bounds = inner_product_upper_bounds(
            points, data_node.centre[None], np.array([data_node.radius])
        )[:, 0]
        return query_node.members[bounds >= self.scores[query_node.members, -1]]

    def _multiply(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        for start in range(0, len(query_indices), LEAF_SIZE):
            chunk = query_indices[start : start + LEAF_SIZE]
            ids = self._data_ids[data_indices]
            scores = self._queries[chunk] @ self._data[data_indices].T
            scores = scores.astype(np.int64)
            self.products += scores.size
            scores[self._query_ids[chunk, None] == ids] = MISSING_SCORE
            is_candidate = scores >= self.scores[chunk, -1:]
            query_mask = is_candidate.any(axis=1)
            data_mask = is_candidate.any(axis=0)
            chunk = chunk[query_mask]
            scores = scores[query_mask][:, data_mask]
            ids = np.hstack(
                [self.ids[chunk], np.broadcast_to(ids[data_mask], scores.shape)]
            )
            scores = np.hstack([self.scores[chunk], scores])
            top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
            self.scores[chunk] = np.take_along_axis(scores, top_k, axis=1)
            self.ids[chunk] = np.take_along_axis(ids, top_k, axis=1)


def inner_product_upper_bounds(
    points: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each point's inner product with any member of each ball."""
    padded_radii = radii + _ROUNDING_TOLERANCE * (
        np.linalg.norm(centres, axis=1) + radii
    )
    return points @ centres.T + np.outer(np.linalg.norm(points, axis=1), padded_radii)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's Euclidean distance to a shared centre or to its corresponding centre."""
    differences = points - centres
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _node_pair_upper_bound(query_node: Node, data_node: Node) -> float:
    """Return an upper bound on the inner product of any query and data point in the two nodes."""
    margin = (
        query_node.radius * data_node.norm
        + data_node.radius * query_node.norm
        + query_node.radius * data_node.radius
    )
    return (
        float(query_node.centre @ data_node.centre)
        + margin
        + _ROUNDING_TOLERANCE * _max_norm(query_node) * _max_norm(data_node)
    )


def _max_norm(node: Node) -> float:
    return node.norm + node.radius
