"""Aggregation and merge logic for the three page tables.

``client_visits`` counts raw views per client, ``page_popularity`` counts distinct clients per page
and ``periods`` lists the periods that have been published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from clickreel.functions.time import DAY_MS, HOUR_MS, floor_ms
from clickreel.operators.joins import union_all
from clickreel.operators.partitions import repartition_by_range
from clickreel.operators.ranking import with_running_total

PAGE_KEY = ["period_ms", "topic", "page"]
COUNTER_KEY = ["client_id", *PAGE_KEY]
HOUR_COLUMN = "hour_ms"

DEFAULT_LOOKBACK = 3


def repartition_by_page_range(df: DataFrame) -> DataFrame:
    """Add `HOUR_COLUMN` and range-partition by hour and page into partitions of bounded size.

    Aggregations by page and period that also group by hour then need no further shuffle, and
    neither do writes partitioned by hour. A hot page is split at period boundaries. Scans ``df``
    three times.
    """
    hourly = df.withColumn(HOUR_COLUMN, floor_ms("period_ms", HOUR_MS))
    return repartition_by_range(hourly, [HOUR_COLUMN, "topic", "page", "period_ms"])


def count_client_visits(labelled_views: DataFrame, *extra_keys: str) -> DataFrame:
    """Count views, including repeats, per client, period, topic, page and any ``extra_keys``."""
    return labelled_views.groupBy(*COUNTER_KEY, *extra_keys).agg(
        count("*").alias("visits")
    )


def count_unique_visitors(client_visits: DataFrame) -> DataFrame:
    """Compute exact ``views`` and distinct ``visitors`` per period, topic and page.

    Counters already have one row per client, so hot pages are aggregated on the map side.
    """
    return client_visits.groupBy(*PAGE_KEY).agg(
        F.sum("visits").alias("views"), count("*").alias("visitors")
    )


def page_popularity(client_visits: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate counters into page popularity, where ``visits`` is the distinct client count."""
    return client_visits.groupBy(*PAGE_KEY, *extra_keys).agg(count("*").alias("visits"))


def compute_page_popularity(labelled_views: DataFrame) -> DataFrame:
    """Compute page popularity from views in a single shuffle; see `repartition_by_page_range`."""
    counters = count_client_visits(
        repartition_by_page_range(labelled_views), HOUR_COLUMN
    )
    return page_popularity(counters, HOUR_COLUMN).drop(HOUR_COLUMN)


def recount_pages(
    popularity: DataFrame, changed_pages: DataFrame, client_visits: DataFrame
) -> DataFrame:
    """Return ``popularity`` partitioned by page range, recounting its pages in ``changed_pages``.

    Each recounted page collapses to a single row, or is dropped if it has no counters.
    """
    combined = union_all(
        popularity.select(*PAGE_KEY, "visits", lit(True).alias("ranked")),
        changed_pages.select(*PAGE_KEY, lit(0).alias("counters")),
        client_visits.select(*PAGE_KEY, lit(1).alias("counters")),
    )
    counts = (
        repartition_by_page_range(combined)
        .groupBy(*PAGE_KEY, HOUR_COLUMN, "visits", "ranked")
        .agg(F.sum("counters").alias("clients"), F.min("counters").alias("least"))
    )
    window = Window.partitionBy(*PAGE_KEY, HOUR_COLUMN)
    flagged = counts.withColumns(
        {
            "stale": F.min("least").over(window).eqNullSafe(0),
            "listed": F.max("ranked").over(window),
        }
    )
    return flagged.filter("if(stale, listed AND clients > 0, ranked)").select(
        *PAGE_KEY, coalesce("clients", "visits").alias("visits")
    )


def merge_visit_counts(*counters: DataFrame) -> DataFrame:
    """Sum counters and increments by key, treating a missing counter as 0."""
    return (
        union_all(*counters).groupBy(*COUNTER_KEY).agg(F.sum("visits").alias("visits"))
    )


def annotate_merged_counts(merged: DataFrame, added: DataFrame) -> DataFrame:
    """Add ``old_visits`` and ``added_visits`` to counters that already include ``added``.

    Both inputs must have one row per counter and no nulls. Newly merged counters are not reshuffled.
    """
    increments = added.select(*COUNTER_KEY, col("visits").alias("added_visits"))
    added_visits = coalesce("added_visits", lit(0))
    return merged.join(increments.hint("shuffle_hash"), COUNTER_KEY, "left").select(
        *COUNTER_KEY,
        (col("visits") - added_visits).alias("old_visits"),
        added_visits.alias("added_visits"),
        "visits",
    )


def merge_page_summaries(*summaries: DataFrame) -> DataFrame:
    """Union and deduplicate summaries; different counts for the same key remain separate rows."""
    return union_all(*summaries).select(*PAGE_KEY, "visits").distinct()


def latest_page_summaries(*summaries: DataFrame) -> DataFrame:
    """Upsert counts, keeping the latest delivery; break ties by highest ``file_id``, then count."""
    latest = F.max(struct("delivered_at", "file_id", "visits")).alias("winner")
    return (
        union_all(*summaries)
        .groupBy(*PAGE_KEY)
        .agg(latest)
        .select(*PAGE_KEY, "winner.*")
    )


def register_periods(*labelled: DataFrame) -> DataFrame:
    """Return the distinct periods across all input DataFrames."""
    return union_all(*[df.select("period_ms") for df in labelled]).distinct()


def latest_periods(periods: DataFrame, k: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Return the ``k`` latest periods across all topics."""
    return periods.orderBy(desc("period_ms")).limit(k)


def rank_periods(periods: DataFrame, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Rank periods from newest to oldest and flag those in the recommendation lookback window."""
    newest_day_first = -floor_ms("period_ms", DAY_MS)
    ranked = with_running_total(
        periods, [desc("period_ms")], newest_day_first, lit(1), "recency"
    )
    recency = col("recency")
    return ranked.select(
        "period_ms", recency.cast("int"), (recency <= lookback).alias("in_lookback")
    )
