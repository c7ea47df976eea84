"""Exact maximum inner product search within one shard, using branch and bound on a ball tree.

The score of any point in a ball is at most <q, centre> + |q| * radius (Ram and Gray, "Maximum
inner-product search using cone trees", 2012). Queries traverse the tree in batches.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_ROWS = 256
NO_SCORE = np.iinfo(np.int64).min + 1
# Pads each bound by far more than the floating-point error, so that pruning stays exact.
BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A tree node. Leaves have no children and store row indices in ascending id order."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["Ball", ...]


class TopKCandidates:
    """Tracks each query's top k candidates and the minimum score a new candidate must reach."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.scored_pairs = 0

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge a query-by-candidate score matrix into the top k. `ids` must be ascending."""
        self.scored_pairs += scores.size
        k = self.scores.shape[1]
        can_improve = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        scores = np.hstack(
            [
                self.scores[query_indices],
                np.take_along_axis(scores, top_indices, axis=1),
            ]
        )
        ids = np.hstack([self.ids[query_indices], ids[top_indices]])
        top_indices = np.lexsort((ids, -scores))[:, :k]
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )


class BallTree:
    """A ball tree over one or more integer vectors, whose inner products must fit in 64 bits."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self._ids = ids
        self._points = vectors.astype(np.float64)
        self._leaf_rows = leaf_rows
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._build(np.arange(len(ids)))

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopKCandidates:
        """Return each query's top k rows, excluding its own id. Rows below `min_scores` may be omitted.

        Nodes with the highest upper bound are visited first, so that the score thresholds rise
        early. A branch is pruned for a query only when its threshold strictly exceeds the bound,
        because an equal score can still win the tie-break on id.
        """
        queries = vectors.astype(np.float64)
        norms = np.linalg.norm(queries, axis=1)
        # Floating point is much faster, and exact as long as no partial sum exceeds 2^53.
        dtype = np.float64 if norms.max() * self._longest < 2.0**52 else np.int64
        top_k = TopKCandidates(min_scores, k)
        heap = []
        tie_breaker = count()

        def enqueue(ball: Ball, active: np.ndarray) -> None:
            padded_radius = ball.radius + BOUND_TOLERANCE * self._longest
            bounds = queries[active] @ ball.centre + norms[active] * padded_radius
            heapq.heappush(
                heap, (-bounds.max(), next(tie_breaker), ball, active, bounds)
            )

        enqueue(self._root, np.arange(len(ids)))
        while heap:
            _, _, ball, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            for child in ball.children:
                enqueue(child, active)
            if not ball.children:
                points = self._points[ball.rows].astype(dtype)
                point_ids = self._ids[ball.rows]
                scores = (queries[active].astype(dtype) @ points.T).astype(np.int64)
                scores[ids[active, None] == point_ids] = NO_SCORE
                top_k.offer(active, scores, point_ids)
        return top_k

    def _build(self, rows: np.ndarray) -> Ball:
        """Build a subtree, splitting midway between two distant pivots with at least 25% per side."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        if len(rows) <= self._leaf_rows:
            return Ball(centre, distances.max(), rows[np.argsort(self._ids[rows])], ())
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        projections = (points - (left_pivot + right_pivot) / 2) @ (
            right_pivot - left_pivot
        )
        min_rows = max(len(rows) // 4, 1)
        split_index = np.clip(
            np.count_nonzero(projections < 0), min_rows, len(rows) - min_rows
        )
        child_rows = np.split(rows[np.argsort(projections)], [split_index])
        return Ball(
            centre, distances.max(), rows[:0], tuple(map(self._build, child_rows))
        )
