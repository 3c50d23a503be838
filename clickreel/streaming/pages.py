"""Streaming jobs that maintain page tables from (message_id, arrival_time, payload) messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from clickreel.functions.time import SECOND_MS
from clickreel.jobs.publication import Publisher
from clickreel.operators.joins import union_all
from clickreel.operators.page_counts import PAGE_KEY, page_popularity
from clickreel.operators.page_queries import DEFAULT_LIST_LENGTH, top_pages
from clickreel.operators.windows import (
    DEFAULT_WINDOWS,
    WindowLabel,
    Windows,
    assign_periods,
    assign_sliding_windows,
)
from clickreel.session import run_in_parallel
from clickreel.sources.messages import is_late
from clickreel.sources.validation import accepted, get_rejected_rows
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Commit, Table
from clickreel.streaming import windows as windowed
from clickreel.streaming.accounting import (
    increment_counters,
    decode_batch,
    with_arrival_order_check,
)
from clickreel.streaming.runner import StreamJob
from clickreel.streaming.windows import DEFAULT_TOLERANCE, VIEW_KEY, Tolerance


def _merge_histories(histories: DataFrame) -> DataFrame:
    return histories.groupBy(VIEW_KEY).agg(
        F.sum("views").alias("views"),
        F.min("first_event_ms").alias("first_event_ms"),
        F.max("last_event_ms").alias("last_event_ms"),
    )


def _merge_lists(lists: DataFrame) -> DataFrame:
    """Keep the latest entry per rank. Visitor counts never decrease, so the max is the latest."""
    rank_key = ["period_ms", "topic", "place"]
    latest = lists.groupBy(rank_key).agg(
        F.max(struct("visitors", "page")).alias("entry")
    )
    return latest.select(*rank_key, "entry.page", "entry.visitors")


VIEWS = Table(
    "views",
    "message_id bigint, arrival_ms bigint, client_id string, event_ms bigint, topic string, "
    "page string",
    time_column="arrival_ms",
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    "message_id bigint, arrival_ms bigint, payload string, reason string",
    time_column="arrival_ms",
)
WINDOW_VISITS = Table(
    "window_visits",
    "client_id string, window_start_ms bigint, topic string, page string, visits bigint, "
    "first_event_ms bigint",
    time_column="window_start_ms",
)
WINDOW_VISITORS = Table(
    "window_visitors",
    "window_start_ms bigint, topic string, page string, visitors bigint",
    time_column="window_start_ms",
)
ESTIMATED_VISITORS = Table(
    "estimated_visitors",
    "window_start_ms bigint, topic string, page string, views bigint, visitors bigint",
    time_column="window_start_ms",
)
FEED_HEALTH = Table(
    "feed_health",
    "window_start_ms bigint, messages bigint, redelivered bigint, invalid bigint, late bigint, "
    "max_delay_ms bigint",
    time_column="window_start_ms",
)
CLIENT_HISTORY = Table(
    "client_history",
    "client_id string, topic string, page string, views bigint, first_event_ms bigint, "
    "last_event_ms bigint",
    merge=_merge_histories,
)
COUNTED_MESSAGES = Table(
    "counted_messages", "message_id bigint, arrival_ms bigint", time_column="arrival_ms"
)
SIGHTINGS = Table(
    "sightings",
    "period_ms bigint, topic string, page string, client_id string",
    merge=lambda df: df.distinct(),
    time_column="period_ms",
)
TOP_LISTS = Table(
    "top_lists",
    "period_ms bigint, topic string, place int, page string, visitors bigint",
    merge=_merge_lists,
    time_column="period_ms",
)


def stream_to_tables(
    messages: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    label: WindowLabel = "min_event",
    event_time: bool = False,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamJob:
    """Publish each closed window to the counters, ranking and period index.

    Windows close based on the batch's latest arrival time, or on the time passed to
    `StreamJob.tell_time` while the stream is idle. A period and its data are committed atomically,
    and out-of-order messages of any age update their windows. Windows use arrival time by default;
    with ``event_time`` they use event time and exclude late views.
    """
    delay_seconds = tolerance.disorder_seconds + (
        tolerance.lateness_seconds if event_time else 0
    )
    publisher = Publisher(windows, label, delay_seconds * SECOND_MS)

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        validated, clock_ms = decode_batch(commit, batch, tolerance)
        views = accepted(validated)
        if event_time:
            views = views.filter(~is_late(tolerance.lateness_seconds))
        time_column = "event_ms" if event_time else "arrival_ms"
        publisher.add_views(
            commit, assign_sliding_windows(views, windows, time_column), clock_ms
        )

    settings = (windows, label, event_time and tolerance.lateness_seconds)
    return StreamJob(
        "page_tables", messages, write_batch, settings, on_clock=publisher.tell_time
    )


def decode_to_table(messages: DataFrame) -> StreamJob:
    """Append valid views to `VIEWS` and all other messages to `REJECTED_MESSAGES`."""

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        validated, _ = decode_batch(commit, batch)
        run_in_parallel(
            commit.spark,
            lambda: commit.append(VIEWS, accepted(validated)),
            lambda: commit.append(REJECTED_MESSAGES, get_rejected_rows(validated)),
        )

    return StreamJob("views", messages, write_batch)


def keep_window_visits(
    messages: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamJob:
    """Append closed event-time windows to `WINDOW_VISITS` and count dropped messages."""
    aggregate = windowed.stream_client_visits
    return _build_event_time_job(messages, aggregate, WINDOW_VISITS, windows, tolerance)


def keep_window_visitors(
    messages: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamJob:
    """Append closed event-time windows to `WINDOW_VISITORS` and count dropped messages."""
    aggregate = windowed.stream_unique_visitors
    return _build_event_time_job(
        messages, aggregate, WINDOW_VISITORS, windows, tolerance
    )


def _build_event_time_job(
    messages: DataFrame,
    aggregate: Callable[[DataFrame, Windows], DataFrame],
    table: Table,
    windows: Windows,
    tolerance: Tolerance,
) -> StreamJob:
    def write_batch(commit: Commit, closed_windows: DataFrame) -> None:
        is_accepted = col("dropped").isNull()
        dropped_counts, _ = run_in_parallel(
            commit.spark,
            closed_windows.filter(~is_accepted)
            .groupBy("dropped")
            .sum("messages")
            .collect,
            lambda: commit.append(table, closed_windows.filter(is_accepted)),
        )
        increment_counters(commit, **dict(dropped_counts))

    stream = aggregate(windowed.messages_by_event_time(messages, tolerance), windows)
    return with_arrival_order_check(
        StreamJob(table.name, stream, write_batch, windows), messages, tolerance
    )


def keep_estimated_visitors(
    messages: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamJob:
    """Append closed arrival-time windows to `ESTIMATED_VISITORS`."""
    views = windowed.views_by_arrival(messages, tolerance)
    job = StreamJob.appending(
        windowed.stream_estimated_visitors(views, windows), ESTIMATED_VISITORS
    )
    return with_arrival_order_check(replace(job, settings=windows), messages, tolerance)


def keep_feed_health(
    messages: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> StreamJob:
    """Append feed metrics for each closed ten-second window to `FEED_HEALTH`."""
    health = windowed.stream_feed_health(messages, tolerance=tolerance)
    return with_arrival_order_check(
        StreamJob.appending(health, FEED_HEALTH), messages, tolerance
    )


def keep_client_history(messages: DataFrame) -> StreamJob:
    """Upsert each client's lifetime view count per page, deduplicating redelivered messages.

    A redelivery has the same ID and arrival time as the original, so the lookup reads only one
    hour of `COUNTED_MESSAGES`, regardless of the delay. Messages without an ID are always counted.
    """
    dedup_key = ["message_id", "arrival_ms"]

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        views = accepted(decode_batch(commit, batch)[0])
        already_counted = commit.read(COUNTED_MESSAGES, keys=views.select("arrival_ms"))
        view_count = (
            when(col("message_id").isNull(), count("*")).otherwise(1).alias("views")
        )
        deduplicated = views.groupBy(*dedup_key, "event_ms", *VIEW_KEY).agg(view_count)
        new_views = materialize(deduplicated.join(already_counted, dedup_key, "anti"))
        time_columns = dict.fromkeys(
            ("first_event_ms", "last_event_ms"), col("event_ms")
        )
        run_in_parallel(
            commit.spark,
            lambda: commit.append(COUNTED_MESSAGES, new_views),
            lambda: commit.append(CLIENT_HISTORY, new_views.withColumns(time_columns)),
        )

    return StreamJob("client_history", messages, write_batch)


def keep_top_pages(
    messages: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    n: int = DEFAULT_LIST_LENGTH,
) -> StreamJob:
    """Maintain each topic's top pages per event-time window, accepting arbitrarily late views.

    Windows never close, so each page's visitors are stored in a table instead of streaming state.
    A batch recounts only the affected pages and reads only the affected hours, since no other page
    can enter the top N.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        views = accepted(decode_batch(commit, batch)[0])
        new_visits = commit.append(SIGHTINGS, assign_periods(views, windows))
        page_visits, current_top = run_in_parallel(
            commit.spark,
            lambda: commit.read(SIGHTINGS, keys=new_visits.select(PAGE_KEY)),
            lambda: commit.read(
                TOP_LISTS, keys=new_visits.select("period_ms", "topic")
            ),
        )
        candidates = (
            union_all(
                page_popularity(page_visits),
                current_top.withColumnRenamed("visitors", "visits"),
            )
            .groupBy(PAGE_KEY)
            .agg(F.max("visits").alias("visits"))
        )
        updated_top = top_pages(candidates, n).withColumnRenamed("visits", "visitors")
        commit.append(TOP_LISTS, updated_top, merged=True)

    return StreamJob("top_lists", messages, write_batch, settings=(windows, n))
