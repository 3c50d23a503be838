"""Sessionize the live stream, holding sessions in Spark state until the watermark closes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
)

from clickreel.functions.time import SECOND_MS
from clickreel.operators.page_reports import SESSION_GAP_SECONDS
from clickreel.storage.store import Commit, Table
from clickreel.streaming.accounting import with_arrival_order_check
from clickreel.streaming.runner import StreamJob
from clickreel.streaming.windows import (
    DEFAULT_TOLERANCE,
    Tolerance,
    views_by_event_time,
)

SESSIONS = Table(
    "sessions",
    "client_id string, start_ms bigint, end_ms bigint, views bigint, distinct_pages bigint",
    time_column="end_ms",
)


def keep_sessions(
    messages: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    lanes: int = 4,
) -> StreamJob:
    """Append each session to `SESSIONS` as soon as no on-time view can extend it.

    A gateway's session may never end and may cover most of the site, so each client's pages are
    hashed into ``lanes`` buckets, each with its own state row. Every bucket receives all of the
    client's view timestamps, so all buckets produce the same sessions and close them in the same
    batch, where their distinct page counts are summed.
    """
    page = struct("topic", "page")
    page_in_bucket = when(pmod(F.hash(page), lit(lanes)) == col("lane"), page)
    session_window = F.session_window(
        "time", f"{gap_seconds * SECOND_MS + 1} milliseconds"
    )
    bucketed_sessions = (
        views_by_event_time(messages, tolerance)
        .withColumn("lane", explode(lit(list(range(lanes)))))
        .groupBy("client_id", "lane", session_window)
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            count("*").alias("views"),
            size(collect_set(page_in_bucket)).alias("pages"),
        )
        .drop("session_window")
    )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        sessions = batch.groupBy("client_id", "start_ms", "end_ms", "views")
        commit.append(SESSIONS, sessions.agg(F.sum("pages").alias("distinct_pages")))

    job = StreamJob(
        "sessions", bucketed_sessions, write_batch, settings=(gap_seconds, lanes)
    )
    return with_arrival_order_check(job, messages, tolerance)
