"""Parsers for the film service's four unquoted, comma-separated files.

Each takes a batch or streaming DataFrame of (line_no, raw_line). Quotes are literal characters in
these files, so the parsers do not use the CSV reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType, StructType

from clickreel.functions.parsing import (
    prevent_pushdown,
    parse_date,
    parse_integer,
    strip_space,
)

# The leading fields of each file. A line is rejected if it lacks a field declared NOT NULL.
CATALOG_FIELDS = "item_id bigint NOT NULL, release_year bigint, title string NOT NULL"
RATING_FIELDS = (
    "item_id bigint NOT NULL, user_id bigint NOT NULL, rating bigint NOT NULL, day date"
)
PAIR_FIELDS = "user_id bigint NOT NULL, item_id bigint NOT NULL"
SWAPPED_PAIR_FIELDS = "item_id bigint NOT NULL, user_id bigint NOT NULL"

UNKNOWN_YEAR = 0

_CONVERSIONS = {
    LongType(): parse_integer,
    DateType(): parse_date,
    StringType(): strip_space,
}


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse and validate ``item,year,title`` lines.

    ``title`` ends at the next comma, and ``full_title`` runs to the end of the line.
    """
    return _parse_fields(lines, CATALOG_FIELDS).withColumns(
        {
            "release_year": _year_or_unknown(F.col("release_year")),
            "full_title": strip_space(get(split("raw_line", ",", 3), 2)),
        }
    )


def parse_canonical_titles(lines: DataFrame) -> DataFrame:
    """Split ``title,year`` lines at their last comma. No line is rejected."""
    year = substring_index("raw_line", ",", -1)
    title = left("raw_line", length("raw_line") - length(year) - 1)
    return lines.select(
        "line_no",
        strip_space(title).alias("title"),
        _year_or_unknown(parse_integer(year)).alias("release_year"),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse and validate ``item,user,rating,date`` lines.

    A missing or invalid date leaves ``day`` null without rejecting the line.
    """
    return _parse_fields(lines, RATING_FIELDS).withColumn(
        "rating", F.col("rating").cast("double")
    )


def parse_scoring_pairs(lines: DataFrame, user_first: bool = True) -> DataFrame:
    """Parse and validate ``user,item`` lines, or ``item,user`` lines if ``user_first`` is false."""
    return _parse_fields(lines, PAIR_FIELDS if user_first else SWAPPED_PAIR_FIELDS)


def _parse_fields(lines: DataFrame, schema: str) -> DataFrame:
    """Add a typed column for each schema field, and a rejection ``reason`` for invalid lines."""
    fields = StructType.fromDDL(schema).fields
    parsed_cols = [
        _CONVERSIONS[field.dataType](get("_fields", position)).alias(field.name)
        for position, field in enumerate(fields)
    ]
    required_positions = [
        position for position, field in enumerate(fields) if not field.nullable
    ]
    optional_cols = [
        col for col, field in zip(parsed_cols, fields, strict=True) if field.nullable
    ]
    is_short = size("_fields") <= max(required_positions)
    is_malformed = greatest(
        *[isnull(fields[position].name) for position in required_positions]
    )
    return (
        lines.withColumn("_fields", split("raw_line", ","))
        .withColumn(
            "_required",
            prevent_pushdown(struct([parsed_cols[n] for n in required_positions])),
        )
        .select("*", "_required.*", *optional_cols)
        .withColumn(
            "reason", when(is_short, "too_few_fields").when(is_malformed, "not_integer")
        )
        .drop("_fields", "_required")
    )


def _year_or_unknown(year: Column) -> Column:
    return coalesce(year, lit(UNKNOWN_YEAR))
