"""Readers for delivered JSON files of page views and pre-aggregated visitor counts."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    forall,
    from_json,
    inline,
    lit,
    regexp_extract,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clickreel.sources.dataset import URL_TYPE
from clickreel.sources.page_records import validate_summaries, validate_views
from clickreel.sources.validation import OnError, accepted

Layout = Literal["array", "lines"]
"""One JSON array per file (read by a single task), or one object per line (splittable)."""

VIEW_FIELDS = f"client_id string, timestamp string, url {URL_TYPE}"
# Producers write visits as either a number or a string; a string field accepts both.
SUMMARY_FIELDS = f"timestamp string, url {URL_TYPE}, visits string"

# By default a file stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

_BYTE_ORDER_MARK = "\ufeff"
_CORRUPT_RECORD_COLUMN = "_unread_file"


def read_records(
    spark: SparkSession, path: str, schema: str, layout: Layout = "array"
) -> DataFrame:
    """Read raw records from JSON files, with each record's source path in ``file``.

    ``file_id`` comes from a ``file_id=<n>`` directory or file name, and is null otherwise.
    """
    return _load_records(spark.read, path, schema, layout)


def stream_records(
    spark: SparkSession,
    path: str,
    schema: str,
    layout: Layout = "array",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw records from JSON files arriving anywhere under ``path``, oldest file first."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_records(reader, path, schema, layout)


def ingest_page_views(
    spark: SparkSession, path: str, layout: Layout = "array", on_error: OnError = "fail"
) -> DataFrame:
    """Read and validate JSON page views, returning (client_id, event_ms, topic, page)."""
    validated = validate_views(read_records(spark, path, VIEW_FIELDS, layout))
    return accepted(validated, on_error).select(
        "client_id", "event_ms", "topic", "page"
    )


def ingest_page_summaries(
    spark: SparkSession, path: str, layout: Layout = "array", on_error: OnError = "fail"
) -> DataFrame:
    """Read and validate JSON visitor counts, returning (period_ms, topic, page, visits)."""
    validated = validate_summaries(read_records(spark, path, SUMMARY_FIELDS, layout))
    return accepted(validated, on_error).select("period_ms", "topic", "page", "visits")


def _load_records(
    reader: DataFrameReader | DataStreamReader, path: str, schema: str, layout: Layout
) -> DataFrame:
    file_path = col("_metadata.file_path").alias("file")
    if layout == "lines":
        records = (
            reader.schema(f"{schema}, file_id bigint").json(path).select("*", file_path)
        )
    else:
        file_id = regexp_extract("file", r"/file_id=(-?\d+)[/.]", 1).try_cast("bigint")
        lenient_schema = schema.replace(URL_TYPE, "variant")
        raw_df = reader.schema(
            f"{lenient_schema}, {_CORRUPT_RECORD_COLUMN} string"
        ).json(path, multiLine=True, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
        raw_df = raw_df.withColumn("url", try_variant_get("url", "$", URL_TYPE))
        records = raw_df.select(inline(_recover_records(schema)), file_path).withColumn(
            "file_id", file_id
        )
    return records.withColumnRenamed("timestamp", "ts_text")


def _recover_records(schema: str) -> Column:
    """Return an array of the row's parsed record, or of the records recovered from a corrupt file.

    A single non-object element makes Spark return the file's text as a corrupt record. That text is
    reparsed element by element, with null for each malformed one; a file that is not valid JSON
    yields one null record. ``url`` is read as a variant because a type mismatch there would
    otherwise attach the file's text to every row.
    """
    parsed_record = struct(*StructType.fromDDL(schema).names)
    elements = from_json(
        btrim(_CORRUPT_RECORD_COLUMN, lit(_BYTE_ORDER_MARK)), "array<string>"
    )
    all_objects = forall(
        elements, lambda element: element.startswith("{").eqNullSafe(True)
    )
    needs_recovery = (
        col(_CORRUPT_RECORD_COLUMN).isNotNull()
        & (to_json(parsed_record) == "{}")
        & ~all_objects
    )
    recovered_records = transform(elements, lambda element: from_json(element, schema))
    return when(needs_recovery, recovered_records).otherwise(array(parsed_record))
