"""Strict string parsers that return null for invalid input, regardless of session config."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, regexp_replace, when

from clickreel.functions.time import SECOND_MS

# Spark's casts alone would also accept control characters, fractions, time zones and partial dates.
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding ASCII whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_time_ms(text: Column) -> Column:
    """Parse a valid ``yyyy-M-dTH:m:s`` timestamp as UTC and return epoch milliseconds."""
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    return when(text.rlike(_TIMESTAMP_PATTERN), since_epoch.cast("bigint") * SECOND_MS)


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``column``.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse each record once per use. It does not push filters through a generator.
    """
    return explode(array(column))
