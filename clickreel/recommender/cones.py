"""NumPy routines for top-k maximum inner product search within a single task.

Each set of vectors has a bounding cone defined by an axis, an angle and a maximum norm. The cone
gives an upper bound on a query's dot product with any vector in the set, so sets whose bound cannot
improve the current top k are pruned
(Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 128
_MAX_LEAVES = 512
_SCORES_AT_ONCE = 1 << 21
# When clustering vectors, a 10% difference in norm weighs about as much as a 16-degree angle.
_LENGTH_WEIGHT = 3.0
# An upper bound within rounding error of the k-th best score can at most tie with it.
_TIE = 1e-7


class BoundingCones(NamedTuple):
    """Bounding cones for several sets of vectors, one cone per row."""

    axes: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray

    @classmethod
    def around(cls, vector_sets: list[np.ndarray]) -> BoundingCones:
        """Build a bounding cone for each set of vectors. Every set must be non-empty."""
        directions = [unit(vectors) for vectors in vector_sets]
        axes = unit(np.array([unit_vectors.sum(axis=0) for unit_vectors in directions]))
        min_cosines = [
            (unit_vectors @ axis).min()
            for unit_vectors, axis in zip(directions, axes, strict=True)
        ]
        max_norms = [np.linalg.norm(vectors, axis=1).max() for vectors in vector_sets]
        return cls(axes, np.arccos(np.clip(min_cosines, -1, 1)), np.array(max_norms))

    def cap(self, number: int, unit_queries: np.ndarray, reach: float) -> np.ndarray:
        """Return an upper bound on each unit query's score against the cone at index ``number``.

        ``reach`` is the fraction of the cone's angle to use; 1 gives an exact search.
        """
        angle = reach * self.angles[number]
        cosine = np.clip(unit_queries @ self.axes[number], -1, math.cos(angle))
        boundary_cosine = cosine * math.cos(angle) + np.sqrt(
            1 - cosine * cosine
        ) * math.sin(angle)
        return self.lengths[number] * (np.maximum(boundary_cosine, 0) - _TIE)

    def worth_visiting(
        self, queries: np.ndarray, thresholds: np.ndarray, reach: float
    ) -> np.ndarray:
        """Return a (query, cone) mask, true where the upper bound exceeds the query's threshold."""
        unit_queries = unit(queries)
        norms = np.linalg.norm(queries, axis=1)
        upper_bounds = (
            norms * self.cap(i, unit_queries, reach) for i in range(len(self.axes))
        )
        return np.stack([bound > thresholds for bound in upper_bounds], axis=1)

    def likeliest(self, queries: np.ndarray) -> np.ndarray:
        """Return, for each query, the index of the cone whose norm-scaled axis scores highest."""
        return _chunked_argmax(queries, self.axes.T * self.lengths)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest pivot by direction and norm."""

    def to_features(matrix: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.hstack([unit(matrix), _LENGTH_WEIGHT * np.log(norms + _TIE)])

    centres = to_features(pivots)
    return _chunked_argmax(
        to_features(vectors), centres.T, (centres**2).sum(axis=1) / 2
    )


def _chunked_argmax(
    rows: np.ndarray, columns: np.ndarray, offset: np.ndarray | int = 0
) -> np.ndarray:
    """Compute the row-wise argmax of ``rows @ columns - offset`` in chunks to limit memory use."""
    chunks = np.array_split(rows, len(rows) * columns.shape[1] // _SCORES_AT_ONCE + 1)
    return np.concatenate(
        [(chunk @ columns - offset).argmax(axis=1) for chunk in chunks]
    )


class Shard:
    """Target vectors that fit in one task, partitioned into leaves by direction and norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        leaf_size = max(_LEAF_SIZE, len(ids) // _MAX_LEAVES)
        pivot_indices = nearest_pivot(self.vectors, self.vectors[:: 2 * leaf_size])
        order = np.lexsort((-np.linalg.norm(self.vectors, axis=1), pivot_indices))
        clusters = np.split(order, np.flatnonzero(np.diff(pivot_indices[order])) + 1)
        self.leaves = [
            leaf
            for cluster in clusters
            for leaf in np.array_split(cluster, math.ceil(len(cluster) / leaf_size))
        ]
        self.cones = BoundingCones.around([self.vectors[leaf] for leaf in self.leaves])
        self.leaf_of, self.column_of = np.empty((2, len(ids)), dtype=np.int32)
        for leaf_index, leaf in enumerate(self.leaves):
            self.leaf_of[leaf], self.column_of[leaf] = leaf_index, np.arange(len(leaf))

    def search(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        excluded_rows: np.ndarray,
        excluded_ids: np.ndarray,
        k: int,
        reach: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` target IDs and scores, best first, padded with -inf scores.

        Targets that do not exceed a query's threshold may be pruned. Target ``excluded_ids[i]``,
        which must be in this shard, is excluded from the results of query ``excluded_rows[i]``.
        """
        top_k = _TopKAccumulator(thresholds, k)
        exclusions = self._bans_by_leaf(excluded_rows, excluded_ids)

        def score_leaf(leaf_index: int, query_mask: np.ndarray) -> None:
            query_rows = np.flatnonzero(query_mask)
            leaf = self.leaves[leaf_index]
            scores = queries[query_rows] @ self.vectors[leaf].T
            masked_rows, masked_columns = exclusions[leaf_index][
                query_mask[exclusions[leaf_index][:, 0]]
            ].T
            scores[np.searchsorted(query_rows, masked_rows), masked_columns] = -np.inf
            top_k.offer(query_rows, self.ids[leaf], scores)

        initial_leaves = self.cones.likeliest(queries)
        for leaf_index in np.unique(initial_leaves):
            score_leaf(leaf_index, initial_leaves == leaf_index)
        unit_queries = unit(queries)
        norms = np.linalg.norm(queries, axis=1)
        for leaf_index in np.argsort(-self.cones.lengths):
            upper_bounds = norms * self.cones.cap(leaf_index, unit_queries, reach)
            score_leaf(
                leaf_index,
                (upper_bounds > top_k.floors) & (initial_leaves != leaf_index),
            )
        return top_k.ranked()

    def _bans_by_leaf(
        self, query_rows: np.ndarray, ids: np.ndarray
    ) -> list[np.ndarray]:
        """Group the excluded (query row, column within the leaf) pairs by leaf."""
        positions = np.searchsorted(self.ids, ids)
        leaf_indices = self.leaf_of[positions]
        pairs = np.column_stack([query_rows, self.column_of[positions]])[
            np.argsort(leaf_indices)
        ]
        return np.split(
            pairs, np.bincount(leaf_indices, minlength=len(self.leaves)).cumsum()[:-1]
        )


class _TopKAccumulator:
    """Tracks each query's top ``k`` targets and the score threshold a new candidate must exceed."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors, self.k = thresholds.copy(), k
        self.scores = np.full((len(thresholds), k), -np.inf)
        self.ids = np.zeros((len(thresholds), k), dtype=np.int64)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top ``k``.

        ``scores[i, j]`` is the score of query ``query_rows[i]`` against target ``ids[j]``.
        """
        exceeds_threshold = scores.max(axis=1) > self.floors[query_rows]
        query_rows = query_rows[exceeds_threshold]
        merged_scores = np.hstack([self.scores[query_rows], scores[exceeds_threshold]])
        top_indices = np.argpartition(merged_scores, -self.k, axis=1)[:, -self.k :]
        existing_ids = np.take_along_axis(
            self.ids[query_rows], np.minimum(top_indices, self.k - 1), axis=1
        )
        self.ids[query_rows] = np.where(
            top_indices < self.k, existing_ids, ids[np.maximum(top_indices - self.k, 0)]
        )
        self.scores[query_rows] = np.take_along_axis(merged_scores, top_indices, axis=1)
        self.floors[query_rows] = np.maximum(
            self.floors[query_rows], self.scores[query_rows, 0]
        )

    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and scores sorted by descending score."""
        order = np.lexsort((self.ids, -self.scores), axis=1)
        return np.take_along_axis(self.ids, order, 1), np.take_along_axis(
            self.scores, order, 1
        )
