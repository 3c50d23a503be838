"""Read the page view message stream and parse its JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    shiftleft,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from clickreel.functions.parsing import prevent_pushdown, parse_time_ms
from clickreel.functions.time import SECOND_MS
from clickreel.sources.dataset import SCHEMAS
from clickreel.sources.json_files import UNLIMITED_FILE_AGE

DEFAULT_LATENESS_SECONDS = 60

# Arrival time of the end-of-feed marker. It is later than the year 9999, so it advances the
# watermark past every window that can contain a page view.
END_OF_FEED_MS = 300_000_000_000_000

# Use variants to preserve JSON types; string fields would coerce numbers and objects to text.
_PAYLOAD = "struct<client_id: variant, timestamp: string, url: struct<topic: variant, page: variant>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_message_stream(
    spark: SparkSession, fmt: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a streaming source as (message_id, arrival_time, payload) rows.

    ``fmt`` is ``"kafka"``, ``"parquet"`` (files with this schema) or ``"text"`` (files with one
    payload per line). Text messages have null IDs and use the file modification time as their
    arrival time. ``options`` are passed to the Spark source: brokers and topic, or ``path``.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        return from_broker_records(reader.options(**options).load())
    reader = reader.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    ).options(**options)
    if fmt == "parquet":
        return reader.schema(SCHEMAS["view_messages"]).load()
    if fmt == "text":
        return reader.load().select(
            lit(None).cast("bigint").alias("message_id"),
            col("_metadata.file_modification_time").alias("arrival_time"),
            col("value").alias("payload"),
        )
    raise ValueError(f"unknown message source {fmt!r}")


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using ``(partition << 48) + offset`` as the ID."""
    message_id = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("arrival_time"),
        col("value").cast("string").alias("payload"),
    )


def end_of_feed(spark: SparkSession) -> DataFrame:
    """Return the marker row that a producer appends to a finite feed to close all open windows."""
    return spark.range(1, numPartitions=1).select(
        lit(None).cast("bigint").alias("message_id"),
        timestamp_millis(lit(END_OF_FEED_MS)).alias("arrival_time"),
        lit(None).cast("string").alias("payload"),
    )


def is_end_of_feed(time_column: str = "arrival_time") -> Column:
    """Return a predicate that matches the end-of-feed marker."""
    return col(time_column) >= timestamp_millis(lit(END_OF_FEED_MS))


def is_late(lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> Column:
    """Return a predicate that matches page views whose delay exceeds the allowed lateness."""
    return col("arrival_ms") - col("event_ms") > lateness_seconds * SECOND_MS


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``arrival_ms``, the page view fields and ``reason`` to batch or streaming messages."""
    # from_json ignores anything after the first value. To detect trailing content, wrap the payload
    # in an array and check that the next element is a sentinel. The sentinel contains the payload's
    # hash, so it cannot come from the payload itself.
    payload_hash = xxhash64("payload").cast("string")
    wrapped = concat(
        lit("["), "payload", lit(',{"timestamp":"'), payload_hash, lit('"}]')
    )
    values = prevent_pushdown(from_json(wrapped, f"array<{_PAYLOAD}>", _STRICT_JSON))
    body = when(get("_values", 1)["timestamp"] == payload_hash, get("_values", 0))
    view = struct(
        _json_string("_body.client_id").alias("client_id"),
        parse_time_ms(col("_body.timestamp")).alias("event_ms"),
        _json_string("_body.url.topic").alias("topic"),
        _json_string("_body.url.page").alias("page"),
    )
    reason = (
        when(col("_body").isNull(), "bad_json")
        .when(col("event_ms").isNull(), "bad_time")
        .when(col("topic").isNull() | col("page").isNull(), "bad_url")
        .when(col("client_id").isNull(), "bad_value")
    )
    return (
        messages.withColumn("_values", values)
        .withColumn("_body", body)
        .withColumn("_view", prevent_pushdown(view))
        .select("*", unix_millis("arrival_time").alias("arrival_ms"), "_view.*")
        .withColumn("reason", reason)
        .drop("_values", "_body", "_view")
    )


def decode_page_views(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages and return the valid page views."""
    return (
        validate_messages(messages)
        .filter(col("reason").isNull())
        .drop("reason", "payload")
    )


def _json_string(field: str) -> Column:
    return when(schema_of_variant(field) == "STRING", col(field).cast("string"))
