"""Serve point-in-time recommendations for a stream of requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    timestamp_millis,
    unix_millis,
)

from clickreel.functions.time import DAY_MS, floor_ms
from clickreel.jobs.page_tables import CLIENT_VISITS, PERIODS
from clickreel.operators.joins import union_all
from clickreel.operators.page_counts import DEFAULT_LOOKBACK
from clickreel.operators.page_queries import (
    with_periods_as_of,
    recommend_pages_as_of,
    filter_valid_requests,
)
from clickreel.operators.windows import DEFAULT_WINDOWS, Windows
from clickreel.session import run_in_parallel
from clickreel.sources.messages import END_OF_FEED_MS, is_end_of_feed
from clickreel.storage.scratch import materialize_with_count
from clickreel.storage.store import Commit, Table
from clickreel.streaming.accounting import with_arrival_order_check
from clickreel.streaming.runner import StreamJob
from clickreel.streaming.windows import (
    DEFAULT_TOLERANCE,
    Tolerance,
    stream_client_visits,
    views_by_arrival,
)

# Closed arrival-time windows, keyed by window start. Each is written once, so no merge is needed.
LIVE_VISITS = replace(CLIENT_VISITS, name="live_visits", merge=None)
LIVE_PERIODS = replace(PERIODS, name="live_periods")
PENDING_REQUESTS = Table(
    "early_requests",
    "request_id bigint, client_id string, topic string, n int, as_of_ms bigint",
    time_column="as_of_ms",
)
ANSWERS = Table(
    "answers",
    "request_id bigint, page string, period_ms bigint",
    time_column="period_ms",
)

_LATEST_CLOSED_WINDOW_KEY = "newest_closed_window_ms"


def serve_recommendations(
    messages: DataFrame,
    requests: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    lookback: int = DEFAULT_LOOKBACK,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> StreamJob:
    """Append recommendations to `ANSWERS` from arrival-time windows that ended before each request.

    Open windows are held in Spark state. A request whose latest window is still open is buffered
    under that window and read back once that window or a later one closes. The two streams can
    therefore progress independently, and later views never change a result.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        previous_closed_ms = commit.store.note(
            _LATEST_CLOSED_WINDOW_KEY, -END_OF_FEED_MS
        )
        (closed_ms,) = batch.agg(
            greatest(F.max("period_ms"), lit(previous_closed_ms))
        ).first()
        commit.notes[_LATEST_CLOSED_WINDOW_KEY] = closed_ms
        unblocked_requests = commit.read(
            PENDING_REQUESTS, (previous_closed_ms + 1, closed_ms)
        )
        visits = batch.filter("visits > 0 AND dropped IS NULL")
        run_in_parallel(
            commit.spark,
            lambda: commit.append(LIVE_PERIODS, commit.append(LIVE_VISITS, visits)),
            lambda: commit.append(
                PENDING_REQUESTS, batch.filter(col("as_of_ms") > closed_ms)
            ),
        )
        ready_requests = batch.filter(col("as_of_ms") <= closed_ms).select(
            unblocked_requests.columns
        )
        _append_recommendations(
            commit, unblocked_requests.union(ready_requests), lookback
        )

    # A sentinel window follows all real windows and closes with them, flushing pending requests.
    sentinel = messages.filter(is_end_of_feed()).select(
        timestamp_millis(lit(END_OF_FEED_MS - 365 * DAY_MS)).alias("time"),
        lit("end").alias("dropped"),
    )
    views = union_all(views_by_arrival(messages, tolerance), sentinel)
    visits = stream_client_visits(views, windows)
    valid_requests = (
        filter_valid_requests(requests, "recommendations")
        .withColumn("as_of_ms", unix_millis("requested_at") - windows.size_ms)
        .withColumn("as_of_ms", floor_ms("as_of_ms", windows.slide_ms))
        .drop("requested_at")
    )
    stream = union_all(
        visits.withColumnRenamed("window_start_ms", "period_ms"), valid_requests
    )
    job = StreamJob("answers", stream, write_batch, settings=(windows, lookback))
    return with_arrival_order_check(job, messages, tolerance)


def _append_recommendations(commit: Commit, requests: DataFrame, lookback: int) -> None:
    requests_with_periods, count = materialize_with_count(
        with_periods_as_of(requests, commit.read(LIVE_PERIODS), lookback)
    )
    if count:
        period_keys = requests_with_periods.select(explode("recent").alias("period_ms"))
        commit.append(
            ANSWERS,
            recommend_pages_as_of(
                requests_with_periods, commit.read(LIVE_VISITS, keys=period_keys)
            ),
        )
