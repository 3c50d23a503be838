"""Epoch-millisecond arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_ms(column: str, unit_ms: int) -> Column:
    """Round an epoch-millisecond column down to a multiple of ``unit_ms``."""
    return col(column) - pmod(column, lit(unit_ms))
