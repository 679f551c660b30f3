"""A vantage-point tree for batched nearest-neighbour search over one shard of vectors.

The metric is the chord (Euclidean) distance between unit vectors. It ranks neighbours the same way
as cosine distance, but also satisfies the triangle inequality.
"""

from dataclasses import dataclass

import numpy as np

from driftgauge.llm.arrays import enumerate_runs

_ROUNDING_TOLERANCE = 1e-7
"""Exceeds the floating-point error of a chord distance, so that rounding never prunes a tie."""


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored as flat arrays in tree order.

    A node is a range of rows, and is a leaf if it has at most ``leaf_size`` of them. Otherwise its first
    row, ``start``, is the vantage point, the nearer half of the others follows, and ``radii[start]``
    separates the halves. Splitting by rank keeps the tree balanced even when most vectors are equal.
    """

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    leaf_size: int

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        unit_vectors = _l2_normalize(vectors)
        order = np.argsort(ids)
        radii = np.zeros(len(ids))
        rng = np.random.default_rng(0)
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start <= leaf_size:
                continue
            vantage_idx = rng.integers(start, end)
            order[[start, vantage_idx]] = order[[vantage_idx, start]]
            descendants = order[start + 1 : end]
            split = _split_index(start, end)
            distances = _chord_distances(
                unit_vectors[descendants] @ unit_vectors[order[start]]
            )
            nearest_first = np.argsort(distances, kind="stable")
            order[start + 1 : end], radii[start] = (
                descendants[nearest_first],
                distances[nearest_first[split - start - 1]],
            )
            stack += [(start + 1, split), (split, end)]
        return cls(ids[order], vectors[order], radii, leaf_size)


class TreeSearch:
    """Search a tree for the ``k`` nearest neighbours of each query, excluding rows with the query's own id.

    A subtree is pruned when ``factor`` times its triangle-inequality lower bound exceeds the distance
    to the current k-th neighbour. With factor 1 the search is exact; otherwise no neighbour is more
    than ``factor`` times as far as the true neighbour of the same rank.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.factor = factor
        self.units = _l2_normalize(tree.vectors)
        self.query_units = _l2_normalize(queries)
        self.ids = np.zeros((len(queries), k), dtype=np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.comparisons = 0
        # The first pass descends to each query's own leaf, which gives the second pass a bound for pruning.
        for first_pass in (True, False):
            self.first_pass = first_pass
            self._visit(
                0,
                len(tree.ids),
                np.arange(len(queries)),
                np.full(len(queries), -np.inf),
            )

    def neighbours(self) -> dict[str, np.ndarray]:
        """Return ``query_id``, ``vec_id`` and cosine ``score``, nearest first, with ties broken by the smaller id."""
        query_indices, ranks = np.nonzero(np.isfinite(self.scores))
        matches = {
            "vec_id": self.ids[query_indices, ranks],
            "score": self.scores[query_indices, ranks],
        }
        return {"query_id": self.query_ids[query_indices], **matches}

    def _visit(
        self, start: int, end: int, queries: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        """Search a node. ``lower_bounds`` bounds each query's distance to it, and is negative on the query's own path."""
        if self.first_pass:
            should_visit = lower_bounds < 0
        else:
            should_visit = (
                lower_bounds - _ROUNDING_TOLERANCE
            ) * self.factor <= _chord_distances(
                self.scores[queries, -1]
            ) + _ROUNDING_TOLERANCE
        queries = queries[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if start == end or not len(queries):
            return
        is_leaf = end - start <= self.tree.leaf_size
        self._compare(
            start,
            end if is_leaf else start + 1,
            queries[(lower_bounds < 0) == self.first_pass],
        )
        if not is_leaf:
            # A matrix product could round differently in the two passes, and send a query down both subtrees.
            signed_distances = (
                _chord_distances(
                    (self.query_units[queries] * self.units[start]).sum(axis=1)
                )
                - self.tree.radii[start]
            )
            self._visit(
                start + 1,
                _split_index(start, end),
                queries,
                np.maximum(lower_bounds, signed_distances),
            )
            self._visit(
                _split_index(start, end),
                end,
                queries,
                np.maximum(lower_bounds, -signed_distances),
            )

    def _compare(self, start: int, end: int, queries: np.ndarray) -> None:
        """Prefilter a range of rows with a matrix product, then rescore the candidate neighbours pair by pair."""
        self.comparisons += (end - start) * len(queries)
        cosines = self.query_units[queries] @ self.units[start:end].T
        cosines[self.query_ids[queries, None] == self.tree.ids[start:end]] = -np.inf
        kth_scores = np.partition(
            np.hstack([self.scores[queries], cosines]), -self.k, axis=1
        )[:, -self.k]
        query_indices, rows = np.nonzero(
            cosines > kth_scores[:, None] - _ROUNDING_TOLERANCE
        )
        if len(rows):
            query_indices = queries[query_indices]
            rows = rows + start
            self._offer(
                query_indices,
                self.tree.ids[rows],
                _cosine_similarities(
                    self.queries[query_indices], self.tree.vectors[rows]
                ),
            )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        queries, candidate_counts = np.unique(query_indices, return_counts=True)
        ids = np.append(self.ids[queries], ids)
        scores = np.append(self.scores[queries], scores)
        order = np.lexsort(
            (ids, -scores, np.append(queries.repeat(self.k), query_indices))
        )
        top_k = order[enumerate_runs(candidate_counts + self.k)[1] < self.k].reshape(
            -1, self.k
        )
        self.ids[queries], self.scores[queries] = ids[top_k], scores[top_k]


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row by row, so that identical vector pairs get exactly the same score in any batch."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring neither overflows nor underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
