"""Human-readable and machine-readable score exports. Existing directories are never overwritten."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    split,
    translate,
)

ExportFormat = Literal["text", "parquet"]

# The prediction line format that downstream consumers expect, and the regex that parses it.
_PREDICTION_LINE = "Rating(user=%s, product=%s, rating=%s)"
_PREDICTION_PATTERN = r"^Rating\(user=(.+), product=(.+), rating=(.+)\)$"


def export_predictions(
    predictions: DataFrame, path: str, fmt: ExportFormat = "text"
) -> None:
    """Write (user_id, item_id, prediction) as ``Rating(...)`` lines or as a Parquet table."""
    scores = predictions.select("user_id", "item_id", "prediction")
    if fmt == "parquet":
        scores.write.parquet(path)
    elif fmt == "text":
        scores.select(format_string(_PREDICTION_LINE, *scores.columns)).write.text(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")


def read_predictions(
    spark: SparkSession, path: str, fmt: ExportFormat = "text"
) -> DataFrame:
    """Read the output of `export_predictions`."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    user, item, score = (
        regexp_extract("value", _PREDICTION_PATTERN, n) for n in (1, 2, 3)
    )
    return spark.read.text(path).select(
        user.cast("bigint").alias("user_id"),
        item.cast("bigint").alias("item_id"),
        score.cast("double").alias("prediction"),
    )


def export_title_scores(
    ranked: DataFrame, path: str, score_column: str = "score"
) -> None:
    """Write ``user<tab>place<tab>title (score)`` lines, grouped by user and sorted by rank.

    An item without a title is shown as ``#<item_id>``.
    """
    one_line_title = translate("title", "\r\n", "  ")
    display_name = coalesce(one_line_title, concat(lit("#"), "item_id"))
    (
        ranked.repartition("user_id")
        .sortWithinPartitions("user_id", "place")
        .select(
            format_string(
                "%s\t%s\t%s (%s)", "user_id", "place", display_name, score_column
            )
        )
        .write.text(path)
    )


def read_title_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `export_title_scores` as (user_id, place, line)."""
    fields = split("value", "\t", 3)
    return spark.read.text(path).select(
        fields[0].cast("bigint").alias("user_id"),
        fields[1].cast("int").alias("place"),
        fields[2].alias("line"),
    )
