"""Writers that export archived records and lines in their original delivery formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    to_json,
    unix_millis,
    when,
)

from clickreel.operators.partitions import repartition_by_key
from clickreel.sources.json_files import Layout
from clickreel.sources.text_files import LINE_ESCAPES


def write_json_files(
    records: DataFrame,
    path: str,
    layout: Layout = "array",
    within: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write view or summary records as one JSON file per ``delivered_at`` and ``file_id``.

    ``within`` lists the outer partition columns. The array layout streams each file from a single
    task regardless of size, while the lines layout may produce several part files.
    """
    partition_cols = [*within, "delivered_ms", "file_id"]
    with_millis = records.withColumn("delivered_ms", unix_millis("delivered_at")).drop(
        "delivered_at"
    )
    renamed = with_millis.withColumnRenamed("ts_text", "timestamp")
    record = struct(*[name for name in renamed.columns if name not in partition_cols])
    nested = renamed.select(*partition_cols, record.alias("record"))
    if layout == "lines":
        nested.select(*partition_cols, to_json("record")).write.partitionBy(
            *partition_cols
        ).text(path, compression)
    else:
        lines = _to_json_array_lines(nested, partition_cols)
        lines.write.option("maxRecordsPerFile", 0).partitionBy(*partition_cols).text(
            path, compression
        )


def _to_json_array_lines(records: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Serialize records with brackets and commas so each file's ordered lines form a JSON array."""
    repartitioned = repartition_by_key(records, partition_cols)
    file_window = Window.partitionBy(*partition_cols).orderBy("position")
    prefix = when(lag("position").over(file_window).isNull(), "[").otherwise(",")
    suffix = when(lead("position").over(file_window).isNull(), "]").otherwise("")
    return (
        repartitioned.withColumn("position", monotonically_increasing_id())
        .withColumn("value", concat(prefix, to_json("record"), suffix))
        .sortWithinPartitions(*partition_cols, "position")
        .select(*partition_cols, "value")
    )


def write_numbered_lines(lines: DataFrame, path: str) -> None:
    """Write (line_no, raw_line) rows as text that round-trips through `read_numbered_lines`."""
    line = col("raw_line")
    for character, escape in LINE_ESCAPES:
        line = replace(line, lit(character), lit(escape))
    lines.select(concat_ws("\t", "line_no", line)).write.text(path)
