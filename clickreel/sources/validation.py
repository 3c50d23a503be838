"""Error handling for validated rows.

Every parser keeps all its input rows and adds a ``reason`` column, which is null for valid rows.
The caller then drops, quarantines or fails on the invalid rows.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

OnError = Literal["drop", "fail"]


class InvalidInputError(ValueError):
    """Raised when the input contains an invalid row and the error policy is ``"fail"``."""


def accepted(validated_df: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Return the valid rows. With ``on_error="fail"``, raise if any row is invalid."""
    enforce_error_policy(validated_df, on_error)
    return validated_df.filter(col("reason").isNull()).drop("reason")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection reasons."""
    return validated_df.filter(col("reason").isNotNull())


def enforce_error_policy(validated_df: DataFrame, on_error: OnError) -> None:
    """Raise `InvalidInputError` if ``on_error`` is ``"fail"`` and any row is invalid."""
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    if (
        on_error == "fail"
        and (invalid_row := get_rejected_rows(validated_df).first()) is not None
    ):
        raise InvalidInputError(f"invalid input: {invalid_row.asDict()}")
