"""One exact half-step of alternating least squares, for ids with any number of ratings."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_least_squares(
    ratings: DataFrame,
    key_cols: Sequence[str],
    rank: int,
    regularisation: float,
    weight: str = "1",
    base_gram: np.ndarray | float = 0.0,
) -> DataFrame:
    """Solve each key's ridge regression of ``rating`` on the fixed side's ``factors``.

    Returns the key columns, training_rows, factors and fit_rmse. Spark sums the normal equations
    map-side, so the solver receives one row per key. ``weight`` is a SQL expression for a row's
    weight, and ``base_gram`` is added to every key's Gram matrix.
    """
    # Append the rating as an extra coordinate, so one symmetric matrix holds X'X, X'y and y'y.
    moments = _sum_pairwise_products([*_factor_exprs(rank), "rating"], weight)
    solve = _make_solver_udf(rank, regularisation, base_gram)
    return (
        ratings.groupBy(*key_cols)
        .agg(count("*").alias("training_rows"), moments.alias("moments"))
        .withColumn("solution", solve("moments", "training_rows"))
        .select(*key_cols, "training_rows", "solution.*")
    )


def solve_implicit_least_squares(
    ratings: DataFrame,
    key_cols: Sequence[str],
    fixed_factors: DataFrame,
    rank: int,
    regularisation: float,
    confidence: float,
) -> DataFrame:
    """Apply `solve_least_squares` to positive implicit feedback.

    Every row of ``fixed_factors`` has a baseline preference of 0. A rating adds its confidence on
    top of that baseline, towards a preference of 1.
    """
    (sums,) = fixed_factors.agg(
        _sum_pairwise_products(_factor_exprs(rank), "1")
    ).first()
    weighted = ratings.withColumn("extra", confidence * col("rating"))
    weighted = weighted.withColumn("rating", 1 + 1 / col("extra"))
    base_gram = _unpack_symmetric_matrices(np.array([sums]), rank)
    return solve_least_squares(
        weighted, key_cols, rank, regularisation, "extra", base_gram
    )


def _factor_exprs(rank: int) -> list[str]:
    return [f"double(factors[{i}])" for i in range(rank)]


def _sum_pairwise_products(terms: list[str], weight: str) -> Column:
    upper_indices = zip(*np.triu_indices(len(terms)), strict=True)
    sums = [f"sum({weight} * {terms[i]} * {terms[j]})" for i, j in upper_indices]
    return expr(f"array({', '.join(sums)})")


def _unpack_symmetric_matrices(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    i, j = np.triu_indices(size)
    matrices = np.empty((len(upper_triangles), size, size))
    matrices[:, i, j] = matrices[:, j, i] = upper_triangles
    return matrices


def _make_solver_udf(
    rank: int, regularisation: float, base_gram: np.ndarray | float
) -> Callable[..., Column]:
    @arrow_udf("factors array<float>, fit_rmse double")
    def solve(sums: pa.Array, counts: pa.Array) -> pa.Array:
        row_counts = counts.to_numpy()[:, None, None]
        moments = (
            _unpack_symmetric_matrices(
                sums.flatten().to_numpy().reshape(len(sums), -1), rank + 1
            )
            / row_counts
        )
        ridge = (
            moments[:, :rank, :rank]
            + base_gram / row_counts
            + regularisation * np.eye(rank)
        )
        factors = np.linalg.solve(ridge, moments[:, :rank, rank:])[..., 0].astype(
            np.float32
        )
        coeffs = np.hstack([factors, np.full((len(factors), 1), -1.0)])
        mse = np.einsum("ui,uij,uj->u", coeffs, moments, coeffs).clip(min=0)
        offsets = np.arange(0, factors.size + 1, rank, dtype=np.int32)
        columns = [
            pa.ListArray.from_arrays(offsets, factors.ravel()),
            pa.array(np.sqrt(mse)),
        ]
        return pa.StructArray.from_arrays(columns, ["factors", "fit_rmse"])

    return solve
