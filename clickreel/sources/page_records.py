"""Validation of incoming page view and summary records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from clickreel.functions.parsing import prevent_pushdown, parse_integer, parse_time_ms

REJECTION_REASONS = ("bad_time", "bad_url", "bad_value")


def validate_views(records: DataFrame) -> DataFrame:
    """Add ``event_ms``, ``topic``, ``page`` and ``reason`` to (client_id, ts_text, url) records."""
    flattened = _flatten(records, "event_ms")
    return flattened.withColumn("reason", _rejection_reason("event_ms", "client_id"))


def validate_summaries(records: DataFrame) -> DataFrame:
    """Add ``period_ms``, ``topic``, ``page`` and ``reason`` to (ts_text, url, visits) records.

    ``visits`` is parsed as an integer, and the raw string is kept in ``visits_text``.
    """
    flattened = _flatten(
        records.withColumnRenamed("visits", "visits_text"), "period_ms"
    )
    flattened = flattened.withColumn("visits", parse_integer(col("visits_text")))
    return flattened.withColumn("reason", _rejection_reason("period_ms", "visits"))


def _flatten(records: DataFrame, time_column: str) -> DataFrame:
    time_ms = prevent_pushdown(parse_time_ms(col("ts_text")))
    return records.select("*", "url.topic", "url.page", time_ms.alias(time_column))


def _rejection_reason(time_column: str, value_column: str) -> Column:
    bad_time, bad_url, bad_value = REJECTION_REASONS
    return (
        when(col(time_column).isNull(), bad_time)
        .when(col("topic").isNull() | col("page").isNull(), bad_url)
        .when(col(value_column).isNull(), bad_value)
    )
