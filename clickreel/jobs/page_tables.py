"""Page table definitions, with their loads and queries.

Functions that take a `Commit` are loads: run them with `Store.apply` or from a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, substring_index

from clickreel.functions.parsing import parse_time_ms
from clickreel.functions.time import DAY_MS
from clickreel.operators import page_counts, page_queries
from clickreel.operators.joins import union_all
from clickreel.operators.page_counts import (
    DEFAULT_LOOKBACK,
    HOUR_COLUMN,
    repartition_by_page_range,
)
from clickreel.operators.sketches import merge_topic_hours, sketch_topic_hours
from clickreel.operators.windows import DEFAULT_WINDOWS, Windows, assign_periods
from clickreel.sources.page_records import validate_views
from clickreel.sources.validation import accepted
from clickreel.storage.scratch import materialize, materialize_with_metrics
from clickreel.storage.store import EMPTY_SPAN, Commit, Span, Store, Table

CLIENT_VISITS = Table(
    "client_visits",
    "client_id string, period_ms bigint, topic string, page string, visits bigint",
    merge=page_counts.merge_visit_counts,
    time_column="period_ms",
    key=("topic", "page", "client_id", "period_ms"),
)
PAGE_POPULARITY = Table(
    "page_popularity",
    "period_ms bigint, topic string, page string, visits bigint",
    merge=page_counts.merge_page_summaries,
    time_column="period_ms",
    key=("topic", "page", "period_ms"),
)
PERIODS = Table(
    "periods",
    "period_ms bigint",
    merge=page_counts.register_periods,
    time_column="period_ms",
    bucket_ms=DAY_MS,
)
PAGE_TABLES = (CLIENT_VISITS, PAGE_POPULARITY, PERIODS)
MERGED_INCREMENTS = Table("merged_increments", CLIENT_VISITS.schema)
LATEST_SUMMARIES = Table(
    "latest_summaries",
    "period_ms bigint, topic string, page string, delivered_at timestamp, file_id bigint, "
    "visits bigint",
    merge=page_counts.latest_page_summaries,
    time_column="period_ms",
)
TOPIC_HOURS = Table(
    "topic_hours",
    "topic string, hour_ms bigint, views bigint, clients binary",
    merge=merge_topic_hours,
    time_column="hour_ms",
    bucket_ms=DAY_MS,
)
PAGE_RECOMMENDATIONS = Table(
    "page_recommendations",
    "request_id bigint, client_id string, topic string, page string",
)


def add_visits(commit: Commit, labelled_views: DataFrame) -> None:
    """Increment the stored visit counters for each view, using the view's ``period_ms``."""
    counts = page_counts.count_client_visits(
        repartition_by_page_range(labelled_views), HOUR_COLUMN
    )
    commit.append(CLIENT_VISITS, counts, merged=True, placed=True)


def merge_delivery(commit: Commit, labelled_views: DataFrame) -> None:
    """Like `add_visits`, but also store this batch's increments in `MERGED_INCREMENTS`."""
    counts = page_counts.count_client_visits(
        repartition_by_page_range(labelled_views), HOUR_COLUMN
    )
    increments = commit.replace(MERGED_INCREMENTS, counts)
    commit.append(CLIENT_VISITS, increments, merged=True, placed=True)


def add_periods(commit: Commit, labelled: DataFrame) -> None:
    """Register periods that are not yet in the period index."""
    periods = page_counts.register_periods(labelled)
    new_periods = periods.join(commit.read(PERIODS), "period_ms", "left_anti")
    commit.append(PERIODS, new_periods, merged=True)


def add_summaries(commit: Commit, summaries: DataFrame) -> None:
    """Insert visitor counts into `PAGE_POPULARITY` and register their periods."""
    add_periods(commit, commit.append(PAGE_POPULARITY, summaries))


def add_ranking(commit: Commit, labelled_views: DataFrame) -> None:
    """Like `add_summaries`, but compute the visitor counts from views."""
    ranking = page_counts.compute_page_popularity(labelled_views)
    add_periods(
        commit, commit.append(PAGE_POPULARITY, ranking, merged=True, placed=True)
    )


def upsert_summaries(commit: Commit, summaries: DataFrame) -> None:
    """Upsert visitor counts so that a correction replaces the previous value."""
    commit.append(LATEST_SUMMARIES, summaries)


def add_topic_sketches(commit: Commit, views: DataFrame) -> None:
    """Merge views into the stored distinct-client sketch for each topic and hour."""
    commit.append(TOPIC_HOURS, sketch_topic_hours(views), merged=True)


def backfill(
    store: Store,
    views: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    periods: Span | None = None,
) -> None:
    """Recompute the periods covered by ``views`` in all three tables, leaving others unchanged.

    Each period is overwritten using only the given views. If they are a subset of the archive,
    use ``periods`` to exclude partially covered windows. Only the hourly partitions that contain
    affected periods are rewritten.
    """
    labelled = assign_periods(views, windows)
    if periods is not None:
        labelled = labelled.filter(col("period_ms").between(*periods))
    store.refresh(rebuild_periods, labelled)


def rebuild_periods(commit: Commit, labelled_views: DataFrame) -> None:
    """Overwrite the periods covered by these views in all three page tables."""
    counts = page_counts.count_client_visits(
        repartition_by_page_range(labelled_views), HOUR_COLUMN
    )
    visits = commit.append(CLIENT_VISITS, counts, merged=True, placed=True)
    popularity = page_counts.page_popularity(
        repartition_by_page_range(visits), HOUR_COLUMN
    )
    ranking = commit.append(PAGE_POPULARITY, popularity, merged=True, placed=True)
    affected_periods = commit.append(PERIODS, ranking)
    for table in PAGE_TABLES:
        commit.retract(table, affected_periods)


def union_page_tables(
    store: Store, tables: tuple[Table, ...] = PAGE_TABLES
) -> DataFrame:
    """Union the page tables from a single snapshot, tagging each row with its ``table_name``."""
    snapshot = store.snapshot()
    return union_all(
        *[snapshot.read(t).select(lit(t.name).alias("table_name"), "*") for t in tables]
    )


def recommend_from_store(
    store: Store, requests: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Recommend pages for (request_id, client_id, topic, n) requests from a single snapshot."""
    snapshot = store.snapshot()
    recent_periods = page_queries.collect_latest_periods(
        snapshot.read(PERIODS), lookback
    )
    span = (min(recent_periods), max(recent_periods)) if recent_periods else EMPTY_SPAN
    visits = snapshot.read(CLIENT_VISITS, span)
    ranking = snapshot.read(PAGE_POPULARITY, span)
    return page_queries.recommend_pages(requests, visits, ranking, recent_periods)


def count_recent_visits(
    records: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    lookback: int = DEFAULT_LOOKBACK,
) -> tuple[DataFrame, list[int]]:
    """Return visit counts for the latest periods in raw view records, along with those periods.

    The periods are derived from the distinct timestamp strings, which then filter the scan so that
    older records are neither parsed nor shuffled. If one of those periods has no valid views, falls
    back to deriving the periods from fully validated records.
    """
    for candidates in (records, accepted(validate_views(records))):
        timestamps = candidates.select("ts_text").distinct()
        timestamps = timestamps.withColumn("event_ms", parse_time_ms(col("ts_text")))
        timestamps = materialize(assign_periods(timestamps, windows))
        recent_periods = page_queries.collect_latest_periods(
            page_counts.register_periods(timestamps), lookback
        )
        is_recent = col("period_ms").isin(recent_periods)
        views = accepted(
            validate_views(
                records.filter(build_time_range_filter(timestamps.filter(is_recent)))
            )
        )
        counts = page_counts.count_client_visits(
            assign_periods(views, windows).filter(is_recent)
        )
        visits, (observed_periods,) = materialize_with_metrics(
            counts, collect_set("period_ms")
        )
        if len(observed_periods) == len(recent_periods):
            break
    return visits, recent_periods


def build_time_range_filter(timestamps: DataFrame) -> Column:
    """Build a Parquet pushdown filter covering these ``ts_text`` values, one range per hour prefix."""
    by_hour = timestamps.groupBy(substring_index("ts_text", ":", 1))
    ranges = by_hour.agg(F.min("ts_text"), F.max("ts_text")).collect()
    predicates = [col("ts_text").between(low, high) for _, low, high in ranges]
    return reduce(or_, predicates, lit(False))


def recommend_from_views(
    commit: Commit,
    records: DataFrame,
    requests: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    lookback: int = DEFAULT_LOOKBACK,
) -> None:
    """Compute and store page recommendations for ``requests`` directly from raw view records."""
    visits, recent_periods = count_recent_visits(records, windows, lookback)
    popularity = page_counts.page_popularity(visits)
    commit.replace(
        PAGE_RECOMMENDATIONS,
        page_queries.recommend_pages(requests, visits, popularity, recent_periods),
    )
