"""CLI commands for loading, maintaining and querying the page tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from clickreel.cli.parser import (
    Commands,
    open_existing_store,
    listed,
    create_request_df,
    out_option,
    store_option,
)
from clickreel.functions.time import HOUR_MS
from clickreel.jobs import page_files, page_tables, retention
from clickreel.jobs.page_tables import CLIENT_VISITS, PAGE_POPULARITY
from clickreel.jobs.publication import read_publication_log
from clickreel.operators import page_queries
from clickreel.operators.page_counts import DEFAULT_LOOKBACK
from clickreel.operators.windows import DEFAULT_WINDOWS, WindowLabel, Windows
from clickreel.sources.dataset import SCHEMAS
from clickreel.sources.json_files import Layout, ingest_page_views
from clickreel.sources.messages import END_OF_FEED_MS, read_message_stream
from clickreel.storage.store import Store
from clickreel.streaming.pages import stream_to_tables
from clickreel.streaming.runner import DEFAULT_TRIGGER_SECONDS
from clickreel.streaming.windows import DEFAULT_TOLERANCE, Tolerance


def load_files(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Load new view and summary files into the page tables, then process any requests."""
    store = Store(spark, args.store)
    loaders = (page_files.load_view_files, page_files.load_summary_files)
    for input_dir, loader in zip((args.views, args.summaries), loaders, strict=True):
        if input_dir:
            loader(spark, input_dir, args.layout, args.files_per_batch).catch_up(store)
    return recommend_pages(spark, args) if args.requests else None


def stream_views(spark: SparkSession, args: Namespace) -> None:
    """Consume the page-view stream and publish each window once it closes."""
    options = dict(option.split("=", 1) for option in args.option)
    messages = read_message_stream(spark, args.source, options)
    windows = Windows(args.window, args.slide)
    tolerance = Tolerance(args.lateness, args.disorder)
    job = stream_to_tables(messages, windows, args.label, args.event_time, tolerance)
    store = Store(spark, args.store)
    if args.once:
        job.catch_up(store)
        job.tell_time(store, END_OF_FEED_MS)
    else:
        job.run(store, args.trigger)


def publications(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the windows that the stream has published, newest first."""
    return read_publication_log(open_existing_store(spark, args)).orderBy(
        "window_end_ms", ascending=False
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the page tables for the windows covered by the given view files."""
    views = ingest_page_views(spark, args.views, args.layout, on_error="drop")
    windows = Windows(args.window, args.slide)
    page_tables.backfill(Store(spark, args.store), views, windows, args.periods)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up expired periods into the hourly archive and print the directories safe to delete."""
    retention_ms = round(args.retention * HOUR_MS)
    windows = Windows(args.window, args.slide)
    store = open_existing_store(spark, args)
    _print_folders(
        retention.expire_history(store, retention_ms, windows, args.lookback)
    )


def erase_clients(spark: SparkSession, args: Namespace) -> None:
    """Erase clients from the page tables and print the directories that must now be deleted."""
    clients = listed(spark, "client_id", args.client, args.clients)
    _print_folders(retention.erase_clients(open_existing_store(spark, args), clients))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each hour's small loads into one and print the directories safe to delete."""
    _print_folders(retention.compact_page_tables(open_existing_store(spark, args)))


def top_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a topic's most visited pages in one period."""
    popularity = open_existing_store(spark, args).read(
        PAGE_POPULARITY, (args.period, args.period)
    )
    return page_queries.top_pages(popularity, args.count, topic=args.topic).orderBy(
        "place"
    )


def client_visits(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the pages that a client visited in one period and topic."""
    visits = open_existing_store(spark, args).read(
        CLIENT_VISITS, (args.period, args.period)
    )
    request = create_request_df(
        spark, client_id=args.client, period_ms=args.period, topic=args.topic
    )
    return (
        page_queries.client_page_visits(request, visits)
        .drop("request_id")
        .orderBy("place")
    )


def recommend_for_client(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend popular pages in a topic that the client has not visited recently."""
    request = create_request_df(
        spark, client_id=args.client, topic=args.topic, n=args.count
    )
    recommendations = page_tables.recommend_from_store(
        open_existing_store(spark, args), request, args.lookback
    )
    return recommendations.select("page").orderBy("page")


def recommend_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate page recommendations for the valid requests in a Parquet table."""
    requests = spark.read.schema(SCHEMAS["page_requests"]).parquet(args.requests)
    valid_requests = page_queries.filter_valid_requests(requests, "recommendations")
    return page_tables.recommend_from_store(
        open_existing_store(spark, args), valid_requests, args.lookback
    )


def register(commands: Commands) -> None:
    """Register the page subcommands."""
    subparser = commands.add(load_files, store_option, _layout, _lookback, out_option)
    subparser.add_argument("--views", help="folder of view files")
    subparser.add_argument("--summaries", help="folder of summary files")
    subparser.add_argument(
        "--files-per-batch", type=int, help="commit after this many files"
    )
    subparser.add_argument(
        "--requests", help="Parquet table of requests to answer afterwards"
    )

    subparser = commands.add(stream_views, store_option, _windows, _tolerance)
    subparser.add_argument(
        "--source", choices=("kafka", "parquet", "text"), required=True
    )
    subparser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE")
    subparser.add_argument(
        "--event-time", action="store_true", help="window by view time"
    )
    subparser.add_argument(
        "--label", choices=get_args(WindowLabel), default="min_event"
    )
    subparser.add_argument(
        "--trigger", type=int, default=DEFAULT_TRIGGER_SECONDS, metavar="SECONDS"
    )
    subparser.add_argument(
        "--once", action="store_true", help="catch up, publish all and stop"
    )
    commands.add(publications, store_option, out_option)

    subparser = commands.add(backfill, store_option, _layout, _windows)
    subparser.add_argument("--views", required=True, help="folder of view files")
    subparser.add_argument(
        "--periods", type=int, nargs=2, metavar=("FIRST_MS", "LAST_MS")
    )

    subparser = commands.add(expire, store_option, _windows, _lookback)
    default_hours = retention.DEFAULT_RETENTION_MS / HOUR_MS
    subparser.add_argument(
        "--retention", type=float, default=default_hours, metavar="HOURS"
    )
    client_group = commands.add(
        erase_clients, store_option
    ).add_mutually_exclusive_group(required=True)
    client_group.add_argument("--client", nargs="+", help="client ids")
    client_group.add_argument("--clients", help="Parquet table with a client_id column")
    commands.add(compact, store_option)

    commands.add(top_pages, store_option, _period, _topic, _count, out_option)
    commands.add(client_visits, store_option, _client, _period, _topic, out_option)
    commands.add(
        recommend_for_client,
        store_option,
        _client,
        _topic,
        _count,
        _lookback,
        out_option,
    )
    subparser = commands.add(recommend_pages, store_option, _lookback, out_option)
    subparser.add_argument("--requests", required=True)


def _print_folders(paths: list[str]) -> None:
    for path in paths:
        print(path)


def _layout(parser: ArgumentParser) -> None:
    parser.add_argument("--layout", choices=get_args(Layout), default="array")


def _windows(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window", type=int, default=DEFAULT_WINDOWS.size_seconds, help="seconds"
    )
    parser.add_argument(
        "--slide", type=int, default=DEFAULT_WINDOWS.slide_seconds, help="seconds"
    )


def _tolerance(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--disorder",
        type=int,
        default=DEFAULT_TOLERANCE.disorder_seconds,
        help="seconds to wait before publishing; later messages correct their windows",
    )
    parser.add_argument(
        "--lateness",
        type=int,
        default=DEFAULT_TOLERANCE.lateness_seconds,
        help="with --event-time, seconds after its timestamp from which a view is dropped",
    )


def _lookback(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookback", type=int, default=DEFAULT_LOOKBACK, metavar="PERIODS"
    )


def _client(parser: ArgumentParser) -> None:
    parser.add_argument("--client", required=True)


def _period(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--period", type=int, required=True, help="label in epoch milliseconds"
    )


def _topic(parser: ArgumentParser) -> None:
    parser.add_argument("--topic", required=True)


def _count(parser: ArgumentParser) -> None:
    parser.add_argument("--count", type=int, default=page_queries.DEFAULT_LIST_LENGTH)
