"""Shared training utilities for the small models: stratified sampling and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from clickreel.llm.frames import broadcast_if_small


def stratified_sample(
    df: DataFrame, label: str, random_key: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct labelled rows, roughly balanced across labels.

    ``random_key`` is a deterministic value in [0, 1). It is filtered against a threshold derived
    from each label's row count, so that little more than the sample itself is shuffled.
    """
    df = df.filter(col(label).isNotNull())
    counts = broadcast_if_small(df.groupBy(label).agg(count("*").alias("label_rows")))
    approx_rank = random_key * col("label_rows")
    rows_per_label = max_rows / max(1, counts.count())
    sampled = df.join(counts, label).filter(approx_rank < rows_per_label).distinct()
    return sampled.orderBy(approx_rank, *df.columns).limit(max_rows).select(df.columns)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def adam(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
    damping: float = 1e-8,
) -> None:
    """Optimise the parameters in place with Adam (Kingma and Ba, 2015)."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        for parameter, m, v, gradient in zip(
            parameters, first_moments, second_moments, grad_fn()
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            denominator = np.sqrt(v / (1 - 0.999**step)) + damping
            parameter -= learning_rate * m / (1 - 0.9**step) / denominator
