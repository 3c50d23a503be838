"""Streaming jobs that replay a dataset's archived tables as live streams.

Each job replays its source table in order over several micro-batches and returns the persisted
output table. An interrupted replay resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from clickreel.functions.time import SECOND_MS
from clickreel.jobs import page_tables
from clickreel.jobs.publication import read_publication_log
from clickreel.operators.windows import DEFAULT_WINDOWS, Windows
from clickreel.plans import inputs
from clickreel.plans.models import fit_on_training_rows
from clickreel.recommender.model import load_factors
from clickreel.sources.dataset import SCHEMAS, read_for_parsing, read_table
from clickreel.sources.messages import read_message_stream
from clickreel.storage.store import Store
from clickreel.streaming import fans, films, pages, recommendations, sessions
from clickreel.streaming.replay import Feed, as_messages, as_rows, replay, replayed
from clickreel.streaming.runner import StreamJob
from clickreel.streaming.windows import DEFAULT_TOLERANCE


def stream_views_to_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Populate the three page tables from arrival-time windows and return their union."""
    job = partial(pages.stream_to_tables, windows=windows)
    return page_tables.union_page_tables(_run_streaming_job(spark, data_dir, out, job))


def stream_event_time_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Populate the page tables from event-time windows, labelled by start time as in a backfill."""
    job = partial(
        pages.stream_to_tables, windows=windows, label="window_start", event_time=True
    )
    return page_tables.union_page_tables(_run_streaming_job(spark, data_dir, out, job))


def stream_publish_by_clock(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Populate the page tables from a feed that goes idle and return the publication log.

    After the last message, the stream stays open while the clock advances one slide interval at a
    time.
    """
    store = inputs.store(spark, data_dir, out)
    feed, messages = _feed(store, data_dir, "view_messages", "arrival_time")
    archived_messages = read_table(spark, data_dir, "view_messages")
    last_arrival_ms = (
        archived_messages.agg(F.max(unix_millis("arrival_time"))).first()[0] or 0
    )
    job = pages.stream_to_tables(messages, windows)
    with replayed(store, [feed], job):
        idle_ms = windows.size_ms + DEFAULT_TOLERANCE.disorder_seconds * SECOND_MS
        for clock_ms in range(
            last_arrival_ms,
            last_arrival_ms + idle_ms + windows.slide_ms,
            windows.slide_ms,
        ):
            job.tell_time(store, clock_ms)
        return read_publication_log(store)


def recommend_pages_from_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Populate the page tables from the stream, then serve recommendation requests from them."""
    store = _run_streaming_job(spark, data_dir, out, pages.stream_to_tables)
    requests = inputs.requests(spark, data_dir, "recommendations")
    return page_tables.recommend_from_store(store, requests)


def stream_decode_views(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode messages into a typed table of page views, quarantining invalid messages."""
    return _run_streaming_job(spark, data_dir, out, pages.decode_to_table).read(
        pages.VIEWS
    )


def stream_client_visits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count visits per client, page and event-time window, dropping late events."""
    table = _run_streaming_job(spark, data_dir, out, pages.keep_window_visits).read(
        pages.WINDOW_VISITS
    )
    return table.withColumnRenamed("window_start_ms", "period_ms")


def stream_unique_visitors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute exact distinct visitors per page and event-time window, dropping late events."""
    table = _run_streaming_job(spark, data_dir, out, pages.keep_window_visitors).read(
        pages.WINDOW_VISITORS
    )
    return table.withColumnRenamed("window_start_ms", "period_ms")


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per page and arrival-time window without storing client IDs."""
    store = _run_streaming_job(spark, data_dir, out, pages.keep_estimated_visitors)
    return store.read(pages.ESTIMATED_VISITORS)


def stream_feed_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count invalid, redelivered and late messages per ten-second interval."""
    table = _run_streaming_job(spark, data_dir, out, pages.keep_feed_health).read(
        pages.FEED_HEALTH
    )
    return table.withColumnRenamed("window_start_ms", "interval_ms")


def stream_top_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the ten most visited pages per topic and event-time window, including late events."""
    return _run_streaming_job(spark, data_dir, out, pages.keep_top_pages).read(
        pages.TOP_LISTS
    )


def stream_client_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count lifetime views per client and page, deduplicating redelivered messages."""
    store = _run_streaming_job(spark, data_dir, out, pages.keep_client_history)
    return store.read(pages.CLIENT_HISTORY)


def stream_client_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each client's page views, splitting on inactivity gaps of over 30 minutes."""
    return _run_streaming_job(spark, data_dir, out, sessions.keep_sessions).read(
        sessions.SESSIONS
    )


def stream_live_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Serve each streamed request using only the windows that had ended by its request time."""
    store = inputs.store(spark, data_dir, out)
    message_feed, messages = _create_message_feed(store, data_dir)
    request_feed, requests = _feed(store, data_dir, "page_requests", "requested_at")
    replay(
        store,
        [message_feed, request_feed],
        recommendations.serve_recommendations(messages, requests),
    )
    return store.read(recommendations.ANSWERS)


def stream_new_repeat_fans(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the rating edges that first qualified a user as a repeat fan of a director."""
    store = inputs.store(spark, data_dir, out)
    director_edges = inputs.graph(spark, data_dir).directed()
    feed, rating_edges = _feed(store, data_dir, "rated_edges", "edge_id")
    replay(store, [feed], fans.report_repeat_fans(rating_edges, director_edges))
    return store.read(fans.REPEAT_FANS)


def stream_score_pairs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a model, then score streamed pairs, falling back to means for unknown IDs."""
    store = inputs.store(spark, data_dir, out)
    training_result = fit_on_training_rows(store, data_dir)
    store.apply("fallbacks", films.save_fallbacks, training_result.train)
    feed, lines = _feed(store, data_dir, "pair_lines", "line_no")
    replay(store, [feed], films.score_stream(lines))
    return store.read(films.STREAMED_PREDICTIONS)


def stream_refresh_rating_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a new model after each micro-batch of ratings and return the final factors."""
    store = inputs.store(spark, data_dir, out)
    feed, lines = _feed(store, data_dir, "rating_lines", "line_no")
    replay(store, [feed], films.refresh_model(lines))
    return load_factors(store)


def _feed(
    store: Store, data_dir: str, table: str, order_by: str
) -> tuple[Feed, DataFrame]:
    source_df = read_for_parsing(store.spark, data_dir, table)
    feed = Feed(store, table, source_df, partial(as_rows, order_by=order_by))
    return feed, feed.stream(SCHEMAS[table])


def _create_message_feed(store: Store, data_dir: str) -> tuple[Feed, DataFrame]:
    messages = read_for_parsing(store.spark, data_dir, "view_messages")
    feed = Feed(store, "view_messages", messages, as_messages)
    return feed, read_message_stream(store.spark, "parquet", {"path": feed.path})


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    job: Callable[[DataFrame], StreamJob],
) -> Store:
    store = inputs.store(spark, data_dir, out)
    feed, messages = _create_message_feed(store, data_dir)
    replay(store, [feed], job(messages))
    return store
