"""Batch queries over the page tables, each serving a whole DataFrame of requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    sequence,
    when,
)

from clickreel.functions.time import DAY_MS, floor_ms
from clickreel.operators import page_counts
from clickreel.operators.joins import lookup_join, hide_partitioning, union_all
from clickreel.operators.page_counts import DEFAULT_LOOKBACK, latest_periods
from clickreel.operators.ranking import (
    number_rows,
    with_running_total,
    top_k,
    top_k_with_group_limits,
)
from clickreel.operators.sieve import BloomKeyFilter
from clickreel.storage.scratch import materialize

DEFAULT_LIST_LENGTH = 10

_LIST_KEY = ["period_ms", "topic", "n"]
_REQUIRED_ARGUMENTS = {
    "recommendations": ["client_id", "topic", "n"],
    "client_visits": ["client_id", "period_ms", "topic"],
    "top_pages": ["period_ms", "topic", "n"],
}


def filter_valid_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Return the valid requests of the given kind, with the requested list length as ``n``."""
    list_length = coalesce("top_n", lit(DEFAULT_LIST_LENGTH))
    required_cols = _REQUIRED_ARGUMENTS[kind]
    return (
        requests.filter(col("request_kind") == kind)
        .withColumn("n", when(list_length >= 1, list_length))
        .dropna(subset=required_cols)
        .select("request_id", "requested_at", *required_cols)
    )


def get_requested_periods(requests: DataFrame) -> DataFrame:
    """Return the distinct requested periods, materialized so Spark knows the table is small."""
    return materialize(page_counts.register_periods(requests))


def top_pages(
    page_popularity: DataFrame,
    n: int = DEFAULT_LIST_LENGTH,
    period_ms: int | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per period and topic, by visits and then page, both descending."""
    if period_ms is not None:
        page_popularity = page_popularity.filter(col("period_ms") == period_ms)
    if topic is not None:
        page_popularity = page_popularity.filter(col("topic") == topic)
    ranked = top_k(page_popularity, ["period_ms", "topic"], _popularity_order(), n)
    return ranked.select("period_ms", "topic", "place", "page", "visits")


def _popularity_order() -> list[Column]:
    return [desc("visits"), desc("page")]


def answer_top_page_requests(
    requests: DataFrame, page_popularity: DataFrame
) -> DataFrame:
    """Join each (period_ms, topic, n) request to its top ``n`` pages, with rank and visits."""
    return lookup_join(
        requests, _rank_requested_pages(requests, page_popularity), _LIST_KEY
    )


def _rank_requested_pages(requests: DataFrame, page_popularity: DataFrame) -> DataFrame:
    """Return the ranked pages for each distinct (period_ms, topic, n) request.

    Only the requested periods and topics are ranked, each up to its largest ``n``. Ranks are
    bucketed by bit length for the range join, so each list joins to fewer than ``2 * n`` rows.
    """
    group_cols = ["period_ms", "topic"]
    request_keys = materialize(requests.select(_LIST_KEY).distinct())
    limits = request_keys.groupBy(group_cols).agg(F.max("n").alias("k"))
    ranked = top_k_with_group_limits(page_popularity, limits, _popularity_order())
    bucketed_ranks = ranked.withColumn("digits", length(F.bin("place")))
    bucketed_requests = request_keys.withColumn(
        "digits", explode(sequence(lit(1), length(F.bin("n"))))
    )
    joined = lookup_join(
        hide_partitioning(bucketed_ranks), bucketed_requests, [*group_cols, "digits"]
    )
    return joined.filter(col("place") <= col("n")).select(
        *_LIST_KEY, "place", "page", "visits"
    )


def client_page_visits(requests: DataFrame, client_visits: DataFrame) -> DataFrame:
    """Return pages and visits per (client_id, period_ms, topic) request, numbered in page order."""
    join_keys = ["client_id", "period_ms", "topic"]
    requested_visits = materialize(
        BloomKeyFilter(requests.select(join_keys)).matching(client_visits)
    )
    numbered = number_rows(requested_visits, join_keys, ["page"], "place")
    return lookup_join(requests, numbered, join_keys).select(
        "request_id", col("place").cast("int"), "page", "visits"
    )


def collect_latest_periods(
    periods: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> list[int]:
    """Collect the ``lookback`` latest periods, newest first, for filters that prune scans."""
    return [row.period_ms for row in latest_periods(periods, lookback).collect()]


def recent_client_pages(
    client_visits: DataFrame, recent_periods: list[int]
) -> DataFrame:
    """Return the last visited period per client, topic and page within ``recent_periods``."""
    return (
        client_visits.filter(col("period_ms").isin(recent_periods))
        .groupBy("client_id", "topic", "page")
        .agg(F.max("period_ms").alias("last_period_ms"))
    )


def recommend_pages(
    requests: DataFrame,
    client_visits: DataFrame,
    page_popularity: DataFrame,
    recent_periods: list[int],
) -> DataFrame:
    """Recommend popular pages not recently visited for each (client_id, topic, n) request.

    Candidates are the topic's top ``n`` pages in the latest of ``recent_periods``. Pages the client
    visited in any of those periods are then excluded, so fewer than ``n`` may remain.
    """
    latest_period = lit(max(recent_periods, default=None)).cast("bigint")
    period_requests = requests.withColumn("period_ms", latest_period)
    ranked_pages = _rank_requested_pages(
        period_requests, page_popularity.filter(col("period_ms") == latest_period)
    )
    # A page stored with two different counts occupies two ranks but is recommended only once.
    candidates = lookup_join(
        requests, ranked_pages.select("topic", "n", "page").distinct(), ["topic", "n"]
    )
    seen = recent_client_pages(client_visits, recent_periods)
    unseen = lookup_join(candidates, seen, ["client_id", "topic", "page"], "left_anti")
    return unseen.select("request_id", "client_id", "topic", "page")


def with_periods_as_of(
    requests: DataFrame, periods: DataFrame, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Add each request's ``recent`` periods up to its ``as_of_ms``; the latest is ``period_ms``.

    Requests before the first period are dropped. A running count of periods over the distinct
    timestamps gives each the index of its latest period, turning the as-of join into an equi-join.
    """
    timeline = union_all(
        periods.select(col("period_ms").alias("as_of_ms"), lit(1).alias("is_period")),
        requests.select("as_of_ms").distinct().withColumn("is_period", lit(0)),
    )
    order = ["as_of_ms", desc("is_period")]
    day = floor_ms("as_of_ms", DAY_MS)
    numbered = with_running_total(
        materialize(timeline), order, day, col("is_period"), "number"
    )
    period_index = explode(sequence(col("number") - lookback + 1, "number")).alias(
        "number"
    )
    lookback_periods = (
        numbered.filter("is_period = 0")
        .select("as_of_ms", period_index)
        .join(
            numbered.filter("is_period = 1").withColumnRenamed("as_of_ms", "period_ms"),
            "number",
        )
        .groupBy("as_of_ms")
        .agg(
            F.max("period_ms").alias("period_ms"),
            collect_list("period_ms").alias("recent"),
        )
    )
    return lookup_join(requests, lookback_periods, "as_of_ms")


def recommend_pages_as_of(requests: DataFrame, client_visits: DataFrame) -> DataFrame:
    """Recommend like `recommend_pages`, using per-request periods from `with_periods_as_of`."""
    key_cols = ["client_id", "topic", "period_ms"]
    lookback_periods = requests.select(
        *key_cols, explode("recent").alias("seen_ms")
    ).distinct()
    visit_history = client_visits.withColumnRenamed("period_ms", "seen_ms")
    seen = lookup_join(
        visit_history, lookback_periods, ["client_id", "topic", "seen_ms"]
    )
    candidates = answer_top_page_requests(
        requests, page_counts.page_popularity(client_visits)
    )
    unseen = lookup_join(candidates, seen, [*key_cols, "page"], "left_anti")
    return unseen.select("request_id", "page", "period_ms")
