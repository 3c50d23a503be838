"""Retention and client erasure for the stored page tables, without reading the raw page views.

Each job is a single commit derived only from the stored tables, so it is safe to stop and rerun.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickreel.functions.time import DAY_MS, HOUR_MS, floor_ms
from clickreel.jobs.page_tables import (
    CLIENT_VISITS,
    MERGED_INCREMENTS,
    PAGE_POPULARITY,
    PAGE_TABLES,
    PERIODS,
)
from clickreel.jobs.publication import (
    PUBLICATIONS,
    WINDOW_COUNTS,
    purge_published_periods,
)
from clickreel.operators.joins import union_all
from clickreel.operators.page_counts import (
    DEFAULT_LOOKBACK,
    PAGE_KEY,
    recount_pages,
    register_periods,
)
from clickreel.operators.page_queries import collect_latest_periods
from clickreel.operators.partitions import repartition_by_range
from clickreel.operators.sieve import BloomKeyFilter
from clickreel.operators.windows import DEFAULT_WINDOWS, Windows
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Commit, Store, Table

DEFAULT_RETENTION_MS = 2 * HOUR_MS

HOURLY_VISITS = replace(CLIENT_VISITS, name="hourly_visits", bucket_ms=DAY_MS)

_OTHER_COUNTER_TABLES = (HOURLY_VISITS, WINDOW_COUNTS, MERGED_INCREMENTS)
_MAINTAINED_TABLES = (*PAGE_TABLES, *_OTHER_COUNTER_TABLES, PUBLICATIONS)


def expire_history(
    store: Store,
    retention_ms: int = DEFAULT_RETENTION_MS,
    windows: Windows = DEFAULT_WINDOWS,
    lookback: int = DEFAULT_LOOKBACK,
) -> list[str]:
    """Roll up periods older than ``retention_ms`` into `HOURLY_VISITS`, then delete them.

    Age is measured from the latest period. The latest ``lookback`` periods are always retained, so
    recommendations do not change. Windows overlap, so only those that start at a multiple of the
    window size are archived, which counts each view once; periods must therefore be labelled by
    window start. Returns the obsolete directories that `Store.purge` could not delete.
    """
    if retention_ms < 0 or windows.size_ms % windows.slide_ms:
        raise ValueError(
            "the retention cannot be negative, and the slide must divide the window"
        )
    store.refresh(_expire, retention_ms, windows, lookback)
    return store.purge(*_MAINTAINED_TABLES)


def _expire(commit: Commit, retention_ms: int, windows: Windows, lookback: int) -> None:
    periods_df = commit.read(PERIODS)
    period = col("period_ms")
    if not (latest_periods := collect_latest_periods(periods_df, lookback)):
        return
    expired_df = materialize(
        periods_df.filter(
            period < min(latest_periods[0] - retention_ms, latest_periods[-1])
        )
    )
    if misaligned_row := expired_df.filter(period % windows.slide_ms != 0).first():
        raise ValueError(
            f"period {misaligned_row.period_ms} is not the start of a window"
        )
    non_overlapping_df = commit.read(
        CLIENT_VISITS, keys=expired_df.filter(period % windows.size_ms == 0)
    )
    hourly_df = non_overlapping_df.withColumn(
        "period_ms", floor_ms("period_ms", HOUR_MS)
    )
    commit.append(
        HOURLY_VISITS,
        repartition_by_range(hourly_df, [*PAGE_KEY, "client_id"]),
        placed=True,
    )
    for table in reversed(PAGE_TABLES):
        commit.retract(table, expired_df)
    purge_published_periods(commit, expired_df)


def erase_clients(store: Store, clients: DataFrame) -> list[str]:
    """Delete all counters for the given ``client_id`` rows and recount the pages they visited.

    Periods that become empty are removed from the index. Returns the obsolete directories that
    `Store.purge` could not delete. Erased counters remain only there, so they must then be deleted.
    """
    store.refresh(_erase, clients.select("client_id"))
    return store.purge(*_MAINTAINED_TABLES)


def _erase(commit: Commit, clients: DataFrame) -> None:
    client_filter = BloomKeyFilter(clients)
    affected_pages_df = materialize(
        client_filter.matching(commit.read(CLIENT_VISITS)).select(PAGE_KEY)
    )
    affected_periods_df = materialize(register_periods(affected_pages_df))
    _remove_clients(commit, CLIENT_VISITS, affected_periods_df, client_filter)
    for table in _OTHER_COUNTER_TABLES:
        _remove_clients(
            commit, table, client_filter.matching(commit.read(table)), client_filter
        )

    visits_df = commit.read(CLIENT_VISITS, keys=affected_periods_df)
    commit.rewrite(
        PAGE_POPULARITY,
        affected_periods_df,
        lambda df: recount_pages(df, affected_pages_df, visits_df),
        placed=True,
    )

    remaining_periods_df = register_periods(
        visits_df, commit.read(PAGE_POPULARITY, keys=affected_periods_df)
    )
    commit.retract(
        PERIODS, materialize(affected_periods_df.subtract(remaining_periods_df))
    )


def _remove_clients(
    commit: Commit, table: Table, time_keys_df: DataFrame, clients: BloomKeyFilter
) -> None:
    def exclude_clients(df: DataFrame) -> DataFrame:
        unshuffled_df, shuffled_df = clients.others(df)
        if table.time_column:
            shuffled_df = shuffled_df.withColumn("bucket", table.bucket()).hint(
                "rebalance", "bucket"
            )
        return union_all(unshuffled_df, shuffled_df.drop("bucket"))

    # Merging the parts of several loads scatters their buckets, so they must be repartitioned.
    commit.rewrite(
        table, time_keys_df, exclude_clients, placed=commit.preview().is_compact(table)
    )


def compact_page_tables(store: Store) -> list[str]:
    """Compact each hour's small loads into one and return the obsolete directories of earlier runs."""

    def compact(commit: Commit) -> None:
        for table in _MAINTAINED_TABLES:
            commit.compact(table)

    store.refresh(compact)
    return store.purge(*_MAINTAINED_TABLES)
