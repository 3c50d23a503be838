"""Page analytics: filling the page tables and answering requests from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickreel.jobs import page_files, page_tables, retention
from clickreel.jobs.page_tables import (
    CLIENT_VISITS,
    MERGED_INCREMENTS,
    PAGE_POPULARITY,
    PERIODS,
)
from clickreel.operators import page_counts, page_queries
from clickreel.operators.joins import union_all
from clickreel.operators.page_counts import DEFAULT_LOOKBACK, PAGE_KEY
from clickreel.operators.partitions import repartition_by_range
from clickreel.operators.windows import (
    DEFAULT_WINDOWS,
    Windows,
    summarize_window_labels,
    assign_periods,
    label_views,
    assign_sliding_windows,
)
from clickreel.plans import inputs
from clickreel.session import run_in_parallel
from clickreel.sinks.deliveries import write_json_files
from clickreel.sources import json_files
from clickreel.sources.dataset import SCHEMAS, read_table
from clickreel.sources.page_records import validate_summaries
from clickreel.sources.validation import OnError, accepted
from clickreel.storage.scratch import materialize, new_temporary_path
from clickreel.storage.store import Commit, Store
from clickreel.streaming.replay import (
    Feed,
    as_deliveries,
    assign_steps_by_delivery,
    assign_steps_by_range,
    replay,
)
from clickreel.streaming.runner import StreamJob


def ingest_page_views(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Convert JSON files of views into the flat, typed archive table.

    Older deliveries are read from array files and newer ones from files of one object per line.
    """

    def through_files(records: DataFrame, layout: json_files.Layout) -> DataFrame:
        path = new_temporary_path(spark)
        write_json_files(records, path, layout)
        return json_files.read_records(spark, path, json_files.VIEW_FIELDS, layout)

    halves = assign_steps_by_range(
        read_table(spark, data_dir, "page_views"), "delivered_at", 2
    )
    older, newer = (halves.filter(col("step") == half).drop("step") for half in (0, 1))
    records = run_in_parallel(
        spark,
        lambda: through_files(older, "array"),
        lambda: through_files(newer, "lines"),
    )
    store = inputs.store(spark, data_dir, out)
    store.apply("archive", page_files.archive_views, union_all(*records), on_error)
    return store.read(page_files.VIEW_ARCHIVE)


def ingest_page_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON files of visitor counts into typed rows, repeats and corrections included."""
    path = new_temporary_path(spark)
    write_json_files(read_table(spark, data_dir, "page_summaries"), path)
    return json_files.ingest_page_summaries(spark, path, on_error="drop")


def load_view_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the delivered view files, in order, into counters under each view's own time."""
    store = inputs.store(spark, data_dir, out)
    files = _create_delivery_feed(store, data_dir, "page_views")
    replay(store, [files], page_files.load_view_files(spark, files.path))
    return store.read(CLIENT_VISITS)


def load_summary_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the delivered summary files into the ranking, where a changed count is a second row."""
    store = inputs.store(spark, data_dir, out)
    files = _create_delivery_feed(store, data_dir, "page_summaries")
    replay(store, [files], page_files.load_summary_files(spark, files.path))
    return store.read(PAGE_POPULARITY)


def recommend_pages_from_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load both kinds of file, then answer the recommendation requests from the stored tables."""
    store = inputs.store(spark, data_dir, out)

    def load(table: str, loader: Callable[[SparkSession, str], StreamJob]) -> None:
        files = _create_delivery_feed(store, data_dir, table)
        files.deliver(*files.waiting_steps())
        loader(spark, files.path).catch_up(store)

    run_in_parallel(
        spark,
        lambda: load("page_views", page_files.load_view_files),
        lambda: load("page_summaries", page_files.load_summary_files),
    )
    requests = inputs.requests(spark, data_dir, "recommendations")
    return page_tables.recommend_from_store(store, requests)


def recommend_pages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    windows: Windows = DEFAULT_WINDOWS,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """For each request, the pages that are popular now and that its client has not seen lately."""
    store = inputs.store(spark, data_dir, out)
    views = read_table(spark, data_dir, "page_views")
    requests = inputs.requests(spark, data_dir, "recommendations")
    store.refresh(page_tables.recommend_from_views, views, requests, windows, lookback)
    return store.read(page_tables.PAGE_RECOMMENDATIONS)


def recent_client_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages that each client saw in the three newest windows: what not to recommend."""
    visits, recent = page_tables.count_recent_visits(
        read_table(spark, data_dir, "page_views")
    )
    return page_queries.recent_client_pages(visits, recent)


def latest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three newest windows that hold a view in any topic."""
    periods = page_counts.register_periods(
        assign_periods(inputs.views(spark, data_dir))
    )
    return page_counts.latest_periods(periods)


def backfill_page_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild all three page tables for every window of the archive, and return the counters."""
    store = inputs.store(spark, data_dir, out)
    page_tables.backfill(store, inputs.views(spark, data_dir))
    return store.read(CLIENT_VISITS)


def expire_page_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    retention_ms: int = retention.DEFAULT_RETENTION_MS,
) -> DataFrame:
    """Fill the page tables, fold their old periods into an hourly archive, and return all four."""
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "backfill",
        page_tables.rebuild_periods,
        assign_periods(inputs.views(spark, data_dir)),
    )
    retention.expire_history(store, retention_ms)
    return page_tables.union_page_tables(
        store, (*page_tables.PAGE_TABLES, retention.HOURLY_VISITS)
    )


def count_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact views and distinct visitors for every page in every sliding window."""
    visits = page_counts.count_client_visits(
        assign_periods(inputs.views(spark, data_dir))
    )
    return page_counts.count_unique_visitors(visits)


def client_page_visits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the counters, then look up each request's pages for one client, period and topic."""
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "visits", page_tables.add_visits, assign_periods(inputs.views(spark, data_dir))
    )
    requests = inputs.requests(spark, data_dir, "client_visits")
    visits = store.read(
        CLIENT_VISITS, keys=page_queries.get_requested_periods(requests)
    )
    return page_queries.client_page_visits(requests, visits)


def answer_top_page_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the ranking, then give each request as many top pages as it asks for."""
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "ranking",
        page_tables.add_ranking,
        assign_periods(inputs.views(spark, data_dir)),
    )
    requests = inputs.requests(spark, data_dir, "top_pages")
    ranking = store.read(
        PAGE_POPULARITY, keys=page_queries.get_requested_periods(requests)
    )
    answers = page_queries.answer_top_page_requests(
        requests, repartition_by_range(ranking, PAGE_KEY)
    )
    return answers.select("request_id", "place", "page", "visits")


def merge_visit_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the newest delivery into stored counters; show each one's old and added visits."""
    store = inputs.store(spark, data_dir, out)
    views = inputs.views(spark, data_dir)
    is_newest = inputs.is_latest_delivery(spark, data_dir)
    store.apply(
        "history", page_tables.add_visits, assign_periods(views.filter(~is_newest))
    )
    store.apply(
        "newest", page_tables.merge_delivery, assign_periods(views.filter(is_newest))
    )
    now = store.snapshot()
    return page_counts.annotate_merged_counts(
        now.read(CLIENT_VISITS), now.read(MERGED_INCREMENTS)
    )


def upsert_page_summaries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the summary deliveries in order, so that a corrected count replaces the old one."""
    store = inputs.store(spark, data_dir, out)
    _apply_summary_deliveries(store, data_dir, page_tables.upsert_summaries)
    return store.read(page_tables.LATEST_SUMMARIES).select(
        *PAGE_KEY, "visits", "file_id"
    )


def register_periods(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Index the periods of the summary deliveries, and mark the three newest."""
    store = inputs.store(spark, data_dir, out)
    _apply_summary_deliveries(store, data_dir, page_tables.add_periods)
    return page_counts.rank_periods(store.read(PERIODS))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest reported counts of every topic and period."""
    ranking = page_counts.merge_page_summaries(inputs.summaries(spark, data_dir))
    return page_queries.top_pages(ranking)


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival window's label, its earliest view time, and how many windows share it."""
    views = inputs.read_streamed_views(spark, data_dir)
    return summarize_window_labels(
        assign_sliding_windows(views, time_column="arrival_ms")
    )


def label_streamed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed view in both its arrival windows, under that window's earliest view time."""
    columns = ["message_id", "client_id", "topic", "page"]
    views = inputs.read_streamed_views(spark, data_dir).select(
        *columns, "arrival_ms", "event_ms"
    )
    windowed = assign_sliding_windows(materialize(views), time_column="arrival_ms")
    return label_views(windowed, "min_event").select(
        *columns, "window_start_ms", "period_ms"
    )


def _create_delivery_feed(store: Store, data_dir: str, table: str) -> Feed:
    return Feed(store, table, read_table(store.spark, data_dir, table), as_deliveries)


def _apply_summary_deliveries(
    store: Store, data_dir: str, load: Callable[[Commit, DataFrame], None]
) -> None:
    """One commit per delivery, in order."""

    def lay_out(records: DataFrame, path: str) -> None:
        assign_steps_by_delivery(records).write.partitionBy("step").parquet(path)

    records = read_table(store.spark, data_dir, "page_summaries")
    feed = Feed(store, load.__name__, records, lay_out)
    summaries = accepted(validate_summaries(feed.stream(SCHEMAS["page_summaries"])))
    replay(store, [feed], StreamJob(load.__name__, summaries, load))
