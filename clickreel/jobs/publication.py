"""Publish windowed counts of streamed views to the page tables once each window is due.

Each micro-batch appends its per-window counts. A window is published from those counts when it is
due and republished if late data arrives, so views do not have to arrive in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from clickreel.functions.time import DAY_MS
from clickreel.jobs.page_tables import CLIENT_VISITS, PAGE_POPULARITY, PERIODS
from clickreel.operators.joins import lookup_join, matching, union_all
from clickreel.operators.page_counts import PAGE_KEY, merge_visit_counts
from clickreel.operators.windows import WindowLabel, Windows, window_min_timestamp
from clickreel.session import run_in_parallel
from clickreel.storage.scratch import materialize, materialize_with_metrics
from clickreel.storage.store import Commit, Store, Table

WINDOW_COUNTS = Table(
    "window_counts",
    "window_start_ms bigint, client_id string, topic string, page string, visits bigint, "
    "first_event_ms bigint, batch_no bigint",
    time_column="window_start_ms",
)
UNPUBLISHED_WINDOWS = Table("unpublished_windows", "window_start_ms bigint")
PUBLICATIONS = Table(
    "publications",
    "window_start_ms bigint, window_end_ms bigint, period_ms bigint, views bigint, "
    "counter_rows bigint, ranking_rows bigint, last_batch_no bigint",
    time_column="window_start_ms",
    bucket_ms=DAY_MS,
)

_WINDOW_START_COL = "window_start_ms"
_BATCHES = "window_batches"
_NEXT_DUE = "next_publication_ms"


@dataclass(frozen=True)
class Publisher:
    """Publishes each window ``delay_ms`` after it ends, using the given windowing and label mode."""

    windows: Windows
    label: WindowLabel
    delay_ms: int

    def __post_init__(self) -> None:
        if self.label not in get_args(WindowLabel):
            raise ValueError(f"unknown label {self.label!r}")

    def add_views(
        self, commit: Commit, windowed_views: DataFrame, clock_ms: int
    ) -> None:
        """Append counts for views with a ``window_start_ms`` column, then publish due windows."""
        commit.notes[_BATCHES] = commit.store.note(_BATCHES, 0) + 1
        columns = {
            "visits": lit(1),
            "first_event_ms": col("event_ms"),
            "batch_no": lit(commit.notes[_BATCHES]),
        }
        batch_counts = commit.append(
            WINDOW_COUNTS, _aggregate_window_counts(windowed_views.withColumns(columns))
        )
        self._publish_due(commit, clock_ms, batch_counts.select(_WINDOW_START_COL))

    def tell_time(self, store: Store, clock_ms: int) -> None:
        """Publish windows that are due at ``clock_ms``, even if no new messages have arrived."""
        next_due_ms = store.note(_NEXT_DUE)
        if next_due_ms is not None and next_due_ms <= clock_ms:
            store.refresh(self._publish_due, clock_ms)

    def _publish_due(
        self, commit: Commit, clock_ms: int, *updated_windows: DataFrame
    ) -> None:
        due_ms = col(_WINDOW_START_COL) + self.windows.size_ms + self.delay_ms
        is_due = due_ms <= clock_ms
        pending_windows, (due_count, commit.notes[_NEXT_DUE]) = (
            materialize_with_metrics(
                union_all(
                    commit.read(UNPUBLISHED_WINDOWS), *updated_windows
                ).distinct(),
                count_if(is_due),
                F.min(when(~is_due, due_ms)),
            )
        )
        run_in_parallel(
            commit.spark,
            lambda: commit.replace(
                UNPUBLISHED_WINDOWS, pending_windows.filter(~is_due)
            ),
            lambda: due_count and self._publish(commit, pending_windows.filter(is_due)),
        )

    def _publish(self, commit: Commit, due_windows: DataFrame) -> None:
        """Write full windows to the page tables and publication log, replacing earlier versions."""
        stored_counts, prior_entries = run_in_parallel(
            commit.spark,
            lambda: commit.read(WINDOW_COUNTS, keys=due_windows),
            lambda: commit.read(PUBLICATIONS, keys=due_windows),
        )
        time_column = (
            "first_event_ms" if self.label == "min_event" else _WINDOW_START_COL
        )
        counts, labels, _ = run_in_parallel(
            commit.spark,
            lambda: materialize(_aggregate_window_counts(stored_counts)),
            lambda: materialize(window_min_timestamp(stored_counts, time_column)),
            lambda: _retract_windows(commit, prior_entries),
        )
        labelled_counts = lookup_join(counts, labels, _WINDOW_START_COL)
        popularity = _count_clients_per_page(labelled_counts)
        log_entries = popularity.groupBy(_WINDOW_START_COL, "period_ms").agg(
            (col(_WINDOW_START_COL) + self.windows.size_ms).alias("window_end_ms"),
            F.sum("views").alias("views"),
            F.sum("visits").alias("counter_rows"),
            count("*").alias("ranking_rows"),
            F.max("batch_no").alias("last_batch_no"),
        )
        run_in_parallel(
            commit.spark,
            lambda: commit.append(CLIENT_VISITS, labelled_counts),
            lambda: commit.append(PAGE_POPULARITY, popularity),
            lambda: commit.append(PERIODS, labels),
            lambda: commit.append(PUBLICATIONS, log_entries),
        )


def _aggregate_window_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    return counts.groupBy(
        _WINDOW_START_COL, *extra_keys, "client_id", "topic", "page"
    ).agg(
        F.sum("visits").alias("visits"),
        F.min("first_event_ms").alias("first_event_ms"),
        F.max("batch_no").alias("batch_no"),
    )


def _count_clients_per_page(labelled_counts: DataFrame) -> DataFrame:
    """Count distinct clients as ``visits`` per page and window, even if windows share a label."""
    return labelled_counts.groupBy(_WINDOW_START_COL, *PAGE_KEY).agg(
        F.sum("visits").alias("views"),
        count("*").alias("visits"),
        F.max("batch_no").alias("batch_no"),
    )


def _read_published_counts(commit: Commit, log_entries: DataFrame) -> DataFrame:
    """Reconstruct the labelled counts that were published for the given log entries."""
    counts = commit.read(WINDOW_COUNTS, keys=log_entries.select(_WINDOW_START_COL))
    published = lookup_join(counts, log_entries, _WINDOW_START_COL).filter(
        "batch_no <= last_batch_no"
    )
    return _aggregate_window_counts(published, "period_ms")


def _retract_windows(commit: Commit, log_entries: DataFrame) -> None:
    """Retract published windows from the tables, preserving other data in the same periods."""
    if log_entries.isEmpty():
        return
    log_entries = materialize(log_entries)
    counts = materialize(_read_published_counts(commit, log_entries))
    periods = log_entries.select("period_ms")
    other_entries = commit.read(PUBLICATIONS).join(
        log_entries, _WINDOW_START_COL, "anti"
    )
    same_period_entries = matching(other_entries, periods, "period_ms")
    decrements = counts.withColumn("visits", -col("visits"))
    commit.rewrite(
        CLIENT_VISITS,
        periods,
        lambda df: merge_visit_counts(df, decrements).filter("visits > 0"),
    )
    commit.retract(
        PAGE_POPULARITY, _count_clients_per_page(counts).select(*PAGE_KEY, "visits")
    )
    commit.append(
        PAGE_POPULARITY,
        _count_clients_per_page(
            _read_published_counts(commit, materialize(same_period_entries))
        ),
    )
    popularity = commit.read(PAGE_POPULARITY, keys=periods)
    commit.retract(
        PERIODS, materialize(periods.subtract(popularity.select("period_ms")))
    )
    commit.retract(PUBLICATIONS, log_entries.select(_WINDOW_START_COL))


def purge_published_periods(commit: Commit, periods: DataFrame) -> None:
    """Delete the published counts and log entries for periods removed from the page tables."""
    log_entries = materialize(matching(commit.read(PUBLICATIONS), periods, "period_ms"))

    def filter_unpublished(counts: DataFrame) -> DataFrame:
        joined = lookup_join(counts, log_entries, _WINDOW_START_COL, "left")
        return joined.filter("batch_no > coalesce(last_batch_no, 0)")

    commit.rewrite(
        WINDOW_COUNTS, log_entries.select(_WINDOW_START_COL), filter_unpublished
    )
    commit.retract(PUBLICATIONS, log_entries.select(_WINDOW_START_COL))


def read_publication_log(store: Store) -> DataFrame:
    """Return one row per published window, with the latest period available as of that window."""
    latest_period = (
        F.max("period_ms")
        .over(Window.orderBy("window_end_ms"))
        .alias("newest_period_ms")
    )
    return store.read(PUBLICATIONS).select(
        "window_end_ms",
        "period_ms",
        latest_period,
        "views",
        "counter_rows",
        "ranking_rows",
    )
