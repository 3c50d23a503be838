"""Iterative DataFrame transformations with periodic lineage truncation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickreel.storage.scratch import materialize

STEPS_PER_PLAN = 3


def run_iterations(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step(state, iteration)`` for 0 to ``num_iterations - 1`` and materialize the result.

    Several steps share one query plan, so Spark shuffles or broadcasts their static inputs only
    once. The state is then materialized, which also limits recomputation after an executor failure.
    A step should reference its state only once, or the plan doubles in size on every iteration.
    """
    for iteration in range(num_iterations):
        state = step(state, iteration)
        if (num_iterations - 1 - iteration) % STEPS_PER_PLAN == 0:
            state = materialize(state)
    return state
