"""Balanced partitioning of a sample's k-nearest-neighbour graph with a small edge cut."""

from __future__ import annotations

import math

import numpy as np

_ROWS_PER_BATCH = 512
_SMOOTHING_STEPS, _REFINING_ROUNDS = 40, 20
_MAX_IMBALANCE = 1.05


def find_nearest_rows(
    unit_vectors: np.ndarray, query_rows: np.ndarray, k: int
) -> np.ndarray:
    """Return each query row's top ``k`` neighbours by dot product, excluding the row itself."""
    nearest = np.empty((len(query_rows), k), np.int64)
    for start in range(0, len(query_rows), _ROWS_PER_BATCH):
        batch = query_rows[start : start + _ROWS_PER_BATCH]
        scores = unit_vectors[batch] @ unit_vectors.T
        scores[np.arange(len(batch)), batch] = -np.inf
        nearest[start : start + len(batch)] = np.argpartition(scores, -k)[:, -k:]
    return nearest


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each vertex to a partition by recursive spectral bisection and local refinement.

    Row ``v`` of ``neighbours`` lists the vertices that ``v`` points to. No partition exceeds the
    mean size plus five percent, rounded up.
    """
    num_vertices, degree = neighbours.shape
    directed_edges = np.stack(
        [np.repeat(np.arange(num_vertices), degree), neighbours.ravel()]
    )
    edges = np.hstack([directed_edges, directed_edges[::-1]])
    labels = _bisect(edges, num_vertices, num_partitions, rng)
    capacity = math.ceil(_MAX_IMBALANCE * num_vertices / num_partitions)
    for _ in range(_REFINING_ROUNDS):
        _refine_partitions(edges, labels, num_partitions, capacity, rng)
    return labels


def _bisect(
    edges: np.ndarray, num_vertices: int, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Bisect recursively by smoothing a random vector along edges and splitting at a quantile."""
    labels = np.zeros(num_vertices, np.int64)
    if num_partitions == 1:
        return labels
    degrees = np.bincount(edges[0], minlength=num_vertices) + 1
    values = rng.normal(size=num_vertices)
    for _ in range(_SMOOTHING_STEPS):
        values = (
            values + np.bincount(edges[0], values[edges[1]], num_vertices)
        ) / degrees
        values -= values.mean()
        values /= np.abs(values).max() or 1
    half = num_partitions // 2
    lower_mask = np.argsort(np.argsort(values)) < num_vertices * half // num_partitions
    for mask, label_offset, num_subpartitions in (
        (lower_mask, 0, half),
        (~lower_mask, half, num_partitions - half),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = label_offset + _bisect(
            subgraph_edges, mask.sum(), num_subpartitions, rng
        )
    return labels


def _refine_partitions(
    edges: np.ndarray,
    labels: np.ndarray,
    num_partitions: int,
    capacity: int,
    rng: np.random.Generator,
) -> None:
    """Move a random half of the vertices to their neighbours' most common partition, if sizes allow."""
    num_vertices = len(labels)
    votes = np.bincount(
        edges[0] * num_partitions + labels[edges[1]],
        minlength=num_vertices * num_partitions,
    )
    votes = votes.reshape(num_vertices, num_partitions)
    targets = votes.argmax(axis=1)
    gains = votes.max(axis=1) - votes[np.arange(num_vertices), labels]
    sizes = np.bincount(labels, minlength=num_partitions)
    candidates = np.flatnonzero((gains > 0) & (rng.random(num_vertices) < 0.5))
    for vertex in candidates[np.argsort(-gains[candidates], kind="stable")]:
        can_leave = (
            sizes[labels[vertex]] * _MAX_IMBALANCE > num_vertices / num_partitions + 1
        )
        if can_leave and sizes[targets[vertex]] < capacity:
            sizes[labels[vertex]] -= 1
            sizes[targets[vertex]] += 1
            labels[vertex] = targets[vertex]
