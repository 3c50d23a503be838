"""Sliding windows over page views, and the period labels under which they are stored."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis, unix_millis, window

from clickreel.functions.time import SECOND_MS
from clickreel.operators.joins import lookup_join
from clickreel.storage.scratch import materialize

WindowLabel = Literal["window_start", "min_event"]
"""How to label a window: by its start (unique) or its earliest view time (not always unique)."""


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned, end-exclusive windows. Equal size and slide produce tumbling windows."""

    size_seconds: int = 120
    slide_seconds: int = 60

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.size_seconds:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def size_ms(self) -> int:
        """The window duration in milliseconds."""
        return self.size_seconds * SECOND_MS

    @property
    def slide_ms(self) -> int:
        """The slide interval in milliseconds."""
        return self.slide_seconds * SECOND_MS

    def of(self, timestamp: Column | str) -> Column:
        """Return the Spark ``window`` expression for a timestamp column."""
        return window(
            timestamp, f"{self.size_seconds} seconds", f"{self.slide_seconds} seconds"
        )


DEFAULT_WINDOWS = Windows()


def assign_sliding_windows(
    views: DataFrame, windows: Windows = DEFAULT_WINDOWS, time_column: str = "event_ms"
) -> DataFrame:
    """Expand each view to one row per window that contains it, adding ``window_start_ms``."""
    windowed = views.withColumn("_window", windows.of(timestamp_millis(time_column)))
    return windowed.withColumn("window_start_ms", unix_millis("_window.start")).drop(
        "_window"
    )


def window_min_timestamp(
    windowed: DataFrame, time_column: str = "event_ms"
) -> DataFrame:
    """Return each window's earliest view time across all clients and topics as ``period_ms``."""
    return windowed.groupBy("window_start_ms").agg(
        F.min(time_column).alias("period_ms")
    )


def label_views(
    windowed: DataFrame,
    label: WindowLabel = "window_start",
    time_column: str = "event_ms",
) -> DataFrame:
    """Add the window label as ``period_ms``. Using ``min_event`` scans the input twice."""
    if label == "window_start":
        return windowed.withColumn("period_ms", col("window_start_ms"))
    if label == "min_event":
        labels = materialize(window_min_timestamp(windowed, time_column))
        return lookup_join(windowed, labels, "window_start_ms")
    raise ValueError(f"unknown label {label!r}")


def assign_periods(views: DataFrame, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Assign views to event-time windows labeled by window start."""
    return label_views(assign_sliding_windows(views, windows))


def summarize_window_labels(windowed: DataFrame) -> DataFrame:
    """Return each window's ``min_event`` label, view count and count of windows with that label."""
    labels = windowed.groupBy("window_start_ms").agg(
        F.min("event_ms").alias("period_ms"), count("*").alias("views")
    )
    return labels.withColumn(
        "sharing_windows", count("*").over(Window.partitionBy("period_ms"))
    )
