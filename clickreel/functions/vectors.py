"""Vector arithmetic on short array columns, unrolled to stay within whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def distance(left: str, right: str, length: int) -> Column:
    """Compute the Euclidean distance between two array columns in double precision."""
    squared_diffs = (
        f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(length)
    )
    return sqrt(expr(" + ".join(squared_diffs)))
