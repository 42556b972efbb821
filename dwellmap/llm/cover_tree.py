"""Cover trees (Beygelzimer et al., 2006) and dual-tree maximum inner product search over
one tile of queries and data (Curtin and Ram, 2014).
"""

from io import BytesIO

import numpy as np

from dwellmap.llm.batches import lengths_to_offsets, ranges

LEAF_SIZE = 256

# A child's covering radius is at most its parent's divided by this factor.
_BASE = 1.3

# Maximum points sampled per node to check for neighbours within a child's radius.
_WITNESSES = 16

# Data points scored per batch. The remaining leaves are then pruned against the tightened bound.
_POINTS_PER_STEP = 2048

# Relative padding for bounds, well above any floating-point rounding error.
_EPSILON = 1e-9

NO_SCORE = np.iinfo(np.int64).min + 1
MAX_SCORE = -(NO_SCORE + 1)


class CoverTree:
    """A cover tree stored as parallel arrays. Node 0 is the root; a node covers ``size`` points from ``start``.

    A node's centre is its first point and also its first child's centre (nesting), its points lie within
    its ``radius`` (covering), and its children's centres are further apart than their radii
    (separation). Small nodes and nodes of identical points are leaves. So are nodes that would split
    into singletons, because bounding a point costs as much as scoring it. A query tree also stores
    ``floors``: per-query lower bounds, taken from kth-best scores already found elsewhere.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        leaf_size: int = LEAF_SIZE,
        floors: np.ndarray | int = NO_SCORE,
    ) -> None:
        order = np.arange(len(points))
        float_points = points.astype(np.float64)
        spans = [(0, len(points))]
        radii = []
        child_ranges = []
        for start, size in spans:
            point_indices = order[start : start + size]
            centred = float_points[point_indices] - float_points[point_indices[0]]
            radii.append(np.linalg.norm(centred, axis=1).max())
            child_sizes = np.zeros(0, np.int64)
            if (
                size > leaf_size
                and radii[-1] > 0
                and _is_dense(centred, radii[-1] / _BASE)
            ):
                labels = _build_greedy_net(centred, radii[-1] / _BASE)
                point_indices[:] = point_indices[np.argsort(labels, kind="stable")]
                child_sizes = np.bincount(labels // 2)
            child_ranges.append((len(spans), len(child_sizes)))
            spans.extend(zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes))
        self.ids, self.points = ids[order], points[order]
        self.start, self.size = np.array(spans).T
        self.first_child, self.n_children = np.array(child_ranges).T
        self.radius = np.array(radii)
        self.centre = float_points[order[self.start]]
        self.floors = np.broadcast_to(floors, len(ids))[order]

    def to_bytes(self) -> bytes:
        """Serialize the tree's arrays, downcasting the points to the smallest integer dtype that fits."""
        min_dtype = np.min_scalar_type(
            min(int(self.points.min()), -1 - int(self.points.max()))
        )
        arrays = {
            name: values for name, values in vars(self).items() if name != "centre"
        }
        np.savez(
            buffer := BytesIO(), **arrays | {"points": self.points.astype(min_dtype)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        """Deserialize a tree from the output of :meth:`to_bytes`."""
        tree = cls.__new__(cls)
        vars(tree).update(np.load(BytesIO(serialized)))
        tree.centre = tree.points[tree.start].astype(np.float64)
        return tree

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the children of the given nodes."""
        return ranges(self.first_child[nodes], self.n_children[nodes])

    def rows(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the row indices of all points covered by the given nodes."""
        return ranges(self.start[nodes], self.size[nodes])


def _is_dense(points: np.ndarray, radius: float) -> bool:
    """Return whether at least a quarter of evenly sampled points have a neighbour within ``radius``."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    sample = slice(None, None, 1 + len(points) // _WITNESSES)
    within_radius = (
        sq_norms[sample, None] + sq_norms - 2 * (points[sample] @ points.T) <= radius**2
    )
    return (within_radius.sum(axis=1) > 1).mean() >= 1 / 4


def _build_greedy_net(
    points: np.ndarray, radius: float, max_centres: float = np.inf
) -> np.ndarray:
    """Pick centres by farthest-first traversal until all points are covered or ``max_centres`` is reached.

    The first point must be at the origin. Centre ``c`` is labelled ``2c`` and its assigned points ``2c + 1``.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    min_sq_dists = sq_norms.copy()
    labels = np.ones(len(points), np.int64)
    centres = [0]
    while (
        len(centres) < max_centres
        and min_sq_dists[farthest := int(min_sq_dists.argmax())] > radius**2
    ):
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        sq_dists[farthest] = 0
        labels[sq_dists < min_sq_dists] = 2 * len(centres) + 1
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        centres.append(farthest)
    labels[centres] = 2 * np.arange(len(centres))
    return labels


def select_separated_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` well-separated centres from the points by farthest-first traversal."""
    unique_points = np.unique(points, axis=0).astype(np.float64)
    return unique_points[
        _build_greedy_net(unique_points - unique_points[0], 0, max_centres) % 2 == 0
    ]


def score_upper_bounds(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product between points in one node and points in each other node."""
    norm = np.linalg.norm(centre)
    norms = np.linalg.norm(centres, axis=1)
    bounds = (
        centres @ centre
        + (norm + radius) * (norms + radii) * (1 + _EPSILON)
        - norm * norms
    )
    return np.maximum(bounds, -MAX_SCORE)


class DualTreeSearch:
    """Finds the ``scores`` and ``ids`` of each query's top ``k`` data points, in query tree order.

    Points are integers, so scores are exact. Ties go to the smaller id, self-matches (same id) are
    excluded, and unfilled slots hold ``NO_SCORE``. ``n_scored`` counts the inner products computed.
    Scores below a query's lower bound in ``floors`` are discarded.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0
        self._kth_at_least = queries.floors.copy()
        score_bound = np.prod(
            [
                np.linalg.norm(tree.centre[0]) + tree.radius[0]
                for tree in (queries, data)
            ]
        )
        self._exact_type = np.float64 if score_bound < 2**52 else np.int64
        self._may_overflow = score_bound >= 2**62
        for leaf in np.flatnonzero(queries.n_children == 0):
            self._seed(leaf)
        self._traverse()
        self.scores[self.scores < self._kth_at_least[:, None]] = NO_SCORE

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        left = self._queries.points[query_rows]
        right = self._data.points[data_rows]
        scores = (
            left.astype(self._exact_type) @ right.astype(self._exact_type).T
        ).astype(np.int64)
        if self._may_overflow:
            magnitude_bounds = (
                np.abs(left.astype(np.float64)) @ np.abs(right.astype(np.float64)).T
            )
            for i, j in np.argwhere(magnitude_bounds >= 2**62):
                exact_score = left[i].astype(object) @ right[j].astype(object)
                scores[i, j] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
        scores[self._queries.ids[query_rows, None] == self._data.ids[data_rows]] = (
            NO_SCORE
        )
        self.n_scored += scores.size
        return scores

    def _seed(self, leaf: int) -> None:
        """Initialize the kth-best score bounds of a leaf's queries by greedy descent of the data tree."""
        data, node = self._data, 0
        while len(
            candidates := (children := data.children([node]))[
                data.size[children] > self._k
            ]
        ):
            node = candidates[
                (data.centre[candidates] @ self._queries.centre[leaf]).argmax()
            ]
        if data.size[node] > self._k:
            query_rows = self._queries.rows([leaf])
            scores = self._products(
                query_rows, data.rows([node])[: self._k + LEAF_SIZE]
            )
            kth_scores = np.partition(scores, -self._k, axis=1)[:, -self._k]
            self._kth_at_least[query_rows] = np.maximum(
                self._kth_at_least[query_rows], kth_scores
            )

    def _unpruned(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that could reach the query node's lowest kth-best score, best first."""
        queries, data = self._queries, self._data
        centre = queries.centre[query_node]
        bounds = score_upper_bounds(
            centre, queries.radius[query_node], data.centre[nodes], data.radius[nodes]
        )
        candidates = nodes[
            bounds >= self._kth_at_least[queries.rows([query_node])].min()
        ]
        return candidates[np.argsort(-(data.centre[candidates] @ centre))]

    def _traverse(self) -> None:
        """Expand the larger-radius node of each unpruned pair until both are leaves, then score them."""
        queries, data = self._queries, self._data
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            if not len(nodes := self._unpruned(query_node, nodes)):
                continue
            has_children = queries.n_children[query_node] > 0
            expand_mask = (data.n_children[nodes] > 0) & (
                data.radius[nodes] >= has_children * queries.radius[query_node]
            )
            if expand_mask.any():
                stack.append(
                    (
                        query_node,
                        np.concatenate(
                            (nodes[~expand_mask], data.children(nodes[expand_mask]))
                        ),
                    )
                )
            elif has_children:
                stack.extend((child, nodes) for child in queries.children([query_node]))
            else:
                n_batch_nodes = 1 + np.searchsorted(
                    np.cumsum(data.size[nodes]), _POINTS_PER_STEP
                )
                self._keep_best(
                    queries.rows([query_node]), data.rows(nodes[:n_batch_nodes])
                )
                stack.append((query_node, nodes[n_batch_nodes:]))

    def _keep_best(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        """Update each query's top ``k`` matches, scoring queries in batches because leaves can be large."""
        n_batches = 1 + len(query_rows) * len(data_rows) // (
            LEAF_SIZE * _POINTS_PER_STEP
        )
        for batch in np.array_split(query_rows, min(n_batches, len(query_rows))):
            products = self._products(batch, data_rows)
            candidates = np.flatnonzero(products >= self._kth_at_least[batch, None])
            query_indices = np.concatenate(
                (
                    np.repeat(np.arange(len(batch)), self._k),
                    candidates // len(data_rows),
                )
            )
            scores = np.append(self.scores[batch], products.ravel()[candidates])
            ids = np.append(
                self.ids[batch], self._data.ids[data_rows[candidates % len(data_rows)]]
            )
            starts = lengths_to_offsets(np.bincount(query_indices))[:-1]
            top_k_indices = np.lexsort((ids, -scores, query_indices))[
                starts[:, None] + np.arange(self._k)
            ]
            self.scores[batch], self.ids[batch] = (
                scores[top_k_indices],
                ids[top_k_indices],
            )
            self._kth_at_least[batch] = np.maximum(
                self._kth_at_least[batch], self.scores[batch, -1]
            )
