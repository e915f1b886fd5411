"""Vantage-point tree for batched k-nearest-neighbor search over one shard of vectors."""

from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import positions_in_sequences

LEAF_SIZE = 64

# Well above the relative rounding error of a distance. Candidates this close to a bound are not pruned.
_DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Node:
    """A leaf holds ``rows``. An internal node holds two children and their (min, max) distances from ``vantage``."""

    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    children: tuple["_Node", ...] = ()
    shells: tuple[tuple[float, float], ...] = ()


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.root = self._grow(np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> "Search":
        """Find each query's ``k`` nearest neighbors, excluding rows with the query's own id.

        A subtree is pruned when the triangle inequality shows that none of its points is ``relaxation``
        times closer than the current k-th neighbor. A relaxation of 1 gives an exact search.
        """
        search = Search(self, query_ids, queries, k, relaxation)
        query_indices = np.arange(len(queries))
        search.visit_home_leaves(self.root, query_indices)
        search.visit_others(self.root, query_indices)
        return search

    def _grow(self, rows: np.ndarray) -> _Node:
        if len(rows) <= LEAF_SIZE:
            return _Node(rows)
        # The last row is the farthest from the parent's vantage point, and boundary points give the best splits.
        vantage = self.vectors[rows[-1]]
        distances = _euclidean_distances(self.vectors[rows], vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = tuple(self._grow(rows[half]) for half in halves)
        return _Node(
            None,
            vantage,
            children,
            tuple((distances[half[0]], distances[half[-1]]) for half in halves),
        )


class Search:
    """Search state: each query's top-k ``distances`` and ``ids``, nearest first, and the number of pairs ``compared``."""

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._squares = np.einsum("ij,ij->i", queries, queries)
        self._homes = np.full(len(queries), -1)
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.is_vacant = np.ones((len(queries), k), bool)
        self.compared = 0

    def visit_home_leaves(self, node: _Node, active: np.ndarray) -> None:
        """Search the leaf that each query falls into to get an initial pruning bound."""
        if not len(active):
            return
        if not node.children:
            self._homes[active] = node.rows[0]
            self._compare(node.rows, active)
            return
        is_inner = (
            _euclidean_distances(self._queries[active], node.vantage)
            <= node.shells[0][1]
        )
        self.visit_home_leaves(node.children[0], active[is_inner])
        self.visit_home_leaves(node.children[1], active[~is_inner])

    def visit_others(self, node: _Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if not node.children:
            self._compare(node.rows, active[self._homes[active] != node.rows[0]])
            return
        vantage_dist = _euclidean_distances(self._queries[active], node.vantage)
        for child, (min_dist, max_dist) in zip(node.children, node.shells):
            lower_bound = np.maximum(
                min_dist - vantage_dist, vantage_dist - max_dist
            ) - _DISTANCE_TOLERANCE * (vantage_dist + max_dist)
            self.visit_others(
                child,
                active[~(lower_bound * self._relaxation > self.distances[active, -1])],
            )

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute exact distances for the remaining candidates."""
        self.compared += len(rows) * len(active)
        vectors = self._tree.vectors[rows]
        ids = self._tree.ids[rows]
        squared_norm_sums = self._squares[active, None] + self._tree.squares[rows]
        too_far = (1 - _DISTANCE_TOLERANCE) * squared_norm_sums - 2 * (
            self._queries[active] @ vectors.T
        ) > self.distances[active, -1:] ** 2
        query_pos, candidate_pos = np.nonzero(
            ~too_far & (self._query_ids[active, None] != ids)
        )
        if len(query_pos):
            self._merge(
                active[query_pos],
                ids[candidate_pos],
                _euclidean_distances(
                    self._queries[active[query_pos]], vectors[candidate_pos]
                ),
            )

    def _merge(
        self, query_indices: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        k = self.ids.shape[1]
        changed, n_new = np.unique(query_indices, return_counts=True)
        is_vacant = np.append(self.is_vacant[changed], np.zeros(len(ids), bool))
        ids = np.append(self.ids[changed], ids)
        distances = np.append(self.distances[changed], distances)
        order = np.lexsort(
            (ids, is_vacant, distances, np.append(np.repeat(changed, k), query_indices))
        )
        top_k = order[positions_in_sequences(n_new + k) < k].reshape(-1, k)
        self.ids[changed], self.distances[changed] = ids[top_k], distances[top_k]
        self.is_vacant[changed] = is_vacant[top_k]


def _euclidean_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - others).sum(axis=-1))
