"""Windowed aggregations of the message stream, as streaming DataFrames for append mode.

Windows close based on broker time, never client time. Whether a view is counted therefore depends
only on the message itself, not on batch sizes, restarts or another client's clock skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    timestamp_millis,
    unix_millis,
    when,
    window,
)

from clickreel.operators.joins import union_all
from clickreel.operators.sketches import distinct_sketch
from clickreel.operators.windows import DEFAULT_WINDOWS, Windows
from clickreel.sources.messages import (
    DEFAULT_LATENESS_SECONDS,
    validate_messages,
    is_end_of_feed,
    is_late,
)

VIEW_KEY = ["client_id", "topic", "page"]


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for late and out-of-order data.

    A view is late if it arrives more than ``lateness_seconds`` after its event time. The source may
    deliver messages out of arrival order by less than ``disorder_seconds``, as a broker does across
    partitions. Beyond that, a job either corrects its results or fails; messages are never lost.
    """

    lateness_seconds: int = DEFAULT_LATENESS_SECONDS
    disorder_seconds: int = 10

    def __post_init__(self) -> None:
        # A zero watermark delay would drop messages with equal arrival times at a batch boundary.
        if self.lateness_seconds < 0 or self.disorder_seconds < 1:
            raise ValueError(
                "lateness must not be negative, and disorder must be at least 1"
            )


DEFAULT_TOLERANCE = Tolerance()


def views_by_arrival(
    messages: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return all valid views, however late, with arrival time as the watermarked ``time``."""
    renames = {"arrival_time": "time", "reason": "dropped"}
    validated = validate_messages(messages).withColumnsRenamed(renames)
    return _exclude_dropped(
        validated.withWatermark("time", f"{tolerance.disorder_seconds} seconds")
    )


def messages_by_event_time(
    messages: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return all messages, with event time as the watermarked ``time`` for valid, on-time views.

    Other messages carry only their arrival time as ``time`` and "invalid" or "late" as ``dropped``.
    A single future-dated view would advance a plain event-time watermark past on-time views, so a
    second branch tracks only arrival times and the query uses the minimum of the two watermarks.
    """
    delay = f"{tolerance.lateness_seconds + tolerance.disorder_seconds} seconds"
    drop_reason = when(~_is_valid_view(), "invalid").when(
        is_late(tolerance.lateness_seconds), "late"
    )
    time = when(drop_reason.isNull(), timestamp_millis("event_ms")).otherwise(
        col("arrival_time")
    )
    fields = [
        when(drop_reason.isNull(), col(name)).alias(name)
        for name in ("event_ms", *VIEW_KEY)
    ]
    events = validate_messages(messages).select(
        time.alias("time"), drop_reason.alias("dropped"), *fields
    )
    arrivals = messages.select(col("arrival_time").alias("time")).withWatermark(
        "time", delay
    )
    return union_all(
        events.withWatermark("time", delay), arrivals.filter(is_end_of_feed("time"))
    )


def views_by_event_time(
    messages: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return valid, on-time views with event time as the watermarked ``time``."""
    return _exclude_dropped(messages_by_event_time(messages, tolerance))


def stream_client_visits(
    views: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the view count and earliest event time per window, client, topic and page.

    Dropped messages go through the same stateful aggregation, so they are counted exactly once.
    They are emitted as rows with a ``dropped`` reason and a ``messages`` count.
    """
    return _with_window_start(_visits_per_window(views, windows))


def stream_unique_visitors(
    views: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the exact distinct client count per window, topic and page.

    State is also keyed by client, which spreads a hot page's visitors across all partitions.
    Dropped messages are counted as in `stream_client_visits`.
    """
    per_page = _visits_per_window(views, windows).groupBy(
        "window", "dropped", "topic", "page"
    )
    counts = count("*").alias("visitors"), F.sum("messages").alias("messages")
    return _with_window_start(per_page.agg(*counts))


def stream_estimated_visitors(
    views: DataFrame, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Count views and estimate distinct clients per window, topic and page.

    An HLL sketch keeps the state for each group bounded.
    """
    visitors = hll_sketch_estimate(distinct_sketch("client_id")).alias("visitors")
    per_page = views.groupBy(windows.of("time"), "topic", "page")
    return _with_window_start(per_page.agg(count("*").alias("views"), visitors))


def stream_feed_health(
    messages: DataFrame,
    interval_seconds: int = 10,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute total, redelivered, invalid and late counts and max delay per arrival-time window."""
    delay_ms = when(_is_valid_view(), col("arrival_ms") - col("event_ms"))
    per_message = (
        validate_messages(messages)
        .withWatermark("arrival_time", f"{tolerance.disorder_seconds} seconds")
        .groupBy(window("arrival_time", f"{interval_seconds} seconds"), "message_id")
        .agg(
            count("*").alias("copies"),
            count("reason").alias("invalid"),
            count_if(_is_valid_view() & is_late(tolerance.lateness_seconds)).alias(
                "late"
            ),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )
    duplicate_count = when(col("message_id").isNotNull(), col("copies") - 1).otherwise(
        0
    )
    per_interval = per_message.groupBy("window").agg(
        F.sum("copies").alias("messages"),
        F.sum(duplicate_count).alias("redelivered"),
        F.sum("invalid").alias("invalid"),
        F.sum("late").alias("late"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )
    return _with_window_start(per_interval)


def _visits_per_window(views: DataFrame, windows: Windows) -> DataFrame:
    in_last_window = (
        unix_millis("time") - unix_millis("window.start") < windows.slide_ms
    )
    return (
        views.withColumn("window", windows.of("time"))
        .groupBy("window", "dropped", *VIEW_KEY)
        .agg(
            count("*").alias("visits"),
            F.min("event_ms").alias("first_event_ms"),
            count_if(in_last_window).alias("messages"),
        )
    )


def _exclude_dropped(watermarked: DataFrame) -> DataFrame:
    """Filter out dropped messages.

    Referencing ``time`` prevents predicate pushdown below the watermark, which every message
    should advance.
    """
    return watermarked.filter(col("dropped").isNull() | is_end_of_feed("time"))


def _with_window_start(windowed: DataFrame) -> DataFrame:
    return windowed.withColumn("window_start_ms", unix_millis("window.start")).drop(
        "window"
    )


def _is_valid_view() -> Column:
    return col("reason").isNull()
