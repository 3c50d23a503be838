"""Read UTF-8 text files as (line_no, raw_line) rows, the input schema of the film parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    spark_partition_id,
    split,
)

# Percent-escapes that keep each numbered record on a single line, listed in encoding order.
LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and number their lines consecutively from 1, in file path order.

    The first pass counts the lines in each input split, so the second can assign line numbers
    without a global sort.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("length"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("raw_line"),
    )
    cumulative_window = Window.orderBy("file", "start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    split_keys = ["file", "start", "length", "task"]
    split_offsets = (
        lines.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    offset = coalesce(
        "shift", raise_error("the two passes split the text files differently")
    )
    line_no = (col("position") + offset).alias("line_no")
    return lines.join(split_offsets, split_keys, "left").select(line_no, "raw_line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and unescape lines stored in the format ``<number><tab><escaped line>``."""
    fields = split("value", "\t", 2)
    line = fields[1]
    for character, escape in reversed(LINE_ESCAPES):
        line = replace(line, lit(escape), lit(character))
    return spark.read.text(path).select(
        fields[0].cast("bigint").alias("line_no"), line.alias("raw_line")
    )
