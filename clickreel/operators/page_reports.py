"""Page view analytics and data quality reports for delivered files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from clickreel.functions.time import HOUR_MS, SECOND_MS, floor_ms
from clickreel.operators.joins import lookup_join
from clickreel.operators.page_counts import (
    DEFAULT_LOOKBACK,
    HOUR_COLUMN,
    PAGE_KEY,
    count_client_visits,
    repartition_by_page_range,
    latest_page_summaries,
    page_popularity,
    compute_page_popularity,
    register_periods,
)
from clickreel.operators.page_queries import DEFAULT_LIST_LENGTH, top_pages
from clickreel.operators.partitions import repartition_by_key
from clickreel.operators.ranking import top_k, with_next_value
from clickreel.operators.windows import DEFAULT_WINDOWS, Windows, assign_periods
from clickreel.sources.page_records import REJECTION_REASONS
from clickreel.storage.scratch import materialize

SESSION_GAP_SECONDS = 1_800


def audit_files(validated_records: DataFrame) -> DataFrame:
    """Count total records, rejections by reason and accepted records per ``file_id``."""
    reason = col("reason")
    return validated_records.groupBy("file_id").agg(
        count("*").alias("records"),
        *[count_if(reason == name).alias(name) for name in REJECTION_REASONS],
        count_if(reason.isNull()).alias("accepted"),
    )


def reconcile_summaries(
    summaries: DataFrame,
    views: DataFrame,
    period_length_ms: int = DEFAULT_WINDOWS.size_ms,
) -> DataFrame:
    """Compare each summarised period's latest counts with the distinct clients in the views.

    Periods may start at any time. Each overlaps at most two time buckets of the same length, which
    turns the range join into an equi-join.
    """
    reported = materialize(
        latest_page_summaries(summaries).select(
            *PAGE_KEY, col("visits").alias("reported")
        )
    )
    first_bucket = floor_ms("period_ms", period_length_ms)
    bucketed_periods = register_periods(reported).withColumn(
        "slot", explode(array(first_bucket, first_bucket + period_length_ms))
    )
    bucketed_views = views.withColumn("slot", floor_ms("event_ms", period_length_ms))
    period_views = lookup_join(bucketed_views, bucketed_periods, "slot").filter(
        (col("event_ms") - col("period_ms")).between(0, period_length_ms - 1)
    )
    observed = page_popularity(count_client_visits(period_views)).withColumnRenamed(
        "visits", "observed"
    )
    status = (
        when(col("observed").isNull(), "summary_only")
        .when(col("reported").isNull(), "views_only")
        .when(col("reported") == col("observed"), "equal")
        .otherwise("different")
    )
    return reported.join(observed, PAGE_KEY, "full").withColumn("status", status)


def backtest_recommendations(
    views: DataFrame,
    windows: Windows = DEFAULT_WINDOWS,
    n: int = DEFAULT_LIST_LENGTH,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Count the next slide's clients, their recommendations and hits per window and topic.

    Recommendations are never enumerated. Their count is audience size times list length, minus the
    top pages each client has already seen, so cost scales with views instead of clients times pages.
    """
    if windows.size_ms % windows.slide_ms:
        raise ValueError("the window length must be a multiple of the slide")
    slide_start = floor_ms("event_ms", windows.slide_ms).alias("event_ms")
    slide_views = views.select("client_id", "topic", "page", slide_start)
    slide_views = materialize(
        repartition_by_key(slide_views, slide_views.columns).distinct()
    )
    popularity = compute_page_popularity(assign_periods(slide_views, windows))
    ranked_pages = materialize(top_pages(popularity, n).drop("visits"))
    list_lengths = ranked_pages.groupBy("period_ms", "topic").agg(
        count("*").alias("length")
    )
    audiences = (
        _audience_members(slide_views, ranked_pages, windows, n, lookback)
        .groupBy("period_ms", "topic")
        .agg(
            count("*").alias("clients"),
            *[F.sum(name).alias(name) for name in ("seen", "hits")],
        )
    )
    recommendation_count = col("clients") * col("length") - col("seen")
    return audiences.join(list_lengths, ["period_ms", "topic"]).select(
        "period_ms", "topic", "clients", recommendation_count.alias("offered"), "hits"
    )


def _audience_members(
    slide_views: DataFrame,
    ranked_pages: DataFrame,
    windows: Windows,
    n: int,
    lookback: int,
) -> DataFrame:
    """Count already ``seen`` top pages and ``hits`` for each client in a period's next slide."""
    # Offsets from the period start that cover its lookback window and the next slide.
    offsets = range(
        (1 - lookback) * windows.slide_ms, windows.size_ms + 1, windows.slide_ms
    )
    period_views = slide_views.withColumn("offset", explode(lit(list(offsets))))
    period_views = period_views.withColumn("period_ms", col("event_ms") - col("offset"))
    rank = col("place")
    is_next_slide = col("offset") == windows.size_ms
    seen_count = _count_distinct_ranks(when(~is_next_slide, rank), n)
    group_cols = ["period_ms", "topic", "client_id"]
    relevant_views = lookup_join(period_views, ranked_pages, PAGE_KEY, "left").filter(
        rank.isNotNull() | is_next_slide
    )
    return (
        repartition_by_key(
            relevant_views, group_cols, slide_views.count() * len(offsets)
        )
        .groupBy(group_cols)
        .agg(
            bool_or(is_next_slide).alias("in_audience"),
            seen_count.alias("seen"),
            (_count_distinct_ranks(rank, n) - seen_count).alias("hits"),
        )
        .filter("in_audience")
    )


def _count_distinct_ranks(rank: Column, n: int) -> Column:
    """Build an aggregate that counts distinct ranks from 1 to ``n`` using fixed-size bitmasks."""
    bit = call_function("shiftleft", lit(1).cast("bigint"), rank % 64)
    masks = [
        when(rank.between(low, low + 63), bit).otherwise(0)
        for low in range(1, n + 1, 64)
    ]
    return sum((bit_count(bit_or(mask)) for mask in masks), lit(0))


def trending_pages(
    popularity: DataFrame,
    lag_ms: int = DEFAULT_WINDOWS.size_ms,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` pages per period and topic by visitor gain since ``lag_ms`` earlier."""

    def build_counts(period: Column, current: Column, previous: Column) -> Column:
        return struct(
            period.alias("period_ms"), current.alias("now"), previous.alias("earlier")
        )

    period = col("period_ms")
    visits = col("visits")
    zero = lit(0).cast("bigint")
    period_counts = array(
        build_counts(period, visits, zero), build_counts(period + lag_ms, zero, visits)
    )
    gains = (
        repartition_by_page_range(
            materialize(popularity).select("topic", "page", inline(period_counts))
        )
        .groupBy(*PAGE_KEY, HOUR_COLUMN)
        .agg(F.sum("now").alias("visitors"), F.sum("earlier").alias("earlier_visitors"))
        .withColumn("gain", col("visitors") - col("earlier_visitors"))
        .filter(col("gain") > 0)
    )
    return top_k(gains, ["period_ms", "topic"], [desc("gain"), desc("page")], n).select(
        "period_ms", "topic", "place", "page", "visitors", "earlier_visitors", "gain"
    )


def audience_rollup(views: DataFrame) -> DataFrame:
    """Compute exact view, visitor and page counts by hour and topic, with all subtotals.

    Views are pre-aggregated to one row per client and one per page in each hour and topic, so
    only those rows are expanded across the four grouping sets.
    """
    is_page = col("is_page")
    member_cols = ["is_page", "member_topic", "member"]
    base_counts = (
        views.withColumn("is_page", explode(lit([False, True])))
        .groupBy(
            floor_ms("event_ms", HOUR_MS).alias("hour_ms"),
            "topic",
            "is_page",
            when(is_page, col("page")).otherwise(col("client_id")).alias("member"),
        )
        .agg(count("*").alias("views"))
        .withColumn("member_topic", when(is_page, col("topic")))
    )
    grains = [["hour_ms", "topic"], ["hour_ms"], ["topic"], []]
    member_counts = base_counts.groupingSets(
        [g + member_cols for g in grains], "hour_ms", "topic", *member_cols
    ).agg(F.sum("views").alias("views"))
    by_hour = col("hour_ms").isNotNull()
    by_topic = col("topic").isNotNull()
    grain = (
        when(by_hour & by_topic, "hour_topic")
        .when(by_hour, "hour")
        .when(by_topic, "topic")
        .otherwise("all")
    )
    return (
        member_counts.groupBy("hour_ms", "topic")
        .agg(
            F.sum(when(is_page, col("views"))).alias("views"),
            count_if(~is_page).alias("visitors"),
            count_if(is_page).alias("distinct_pages"),
        )
        .select(grain.alias("grain"), "*")
    )


def get_page_transitions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each client's transitions between different pages within ``gap_seconds``."""
    distinct_views = views.select("client_id", "event_ms", "topic", "page").distinct()
    view_structs = distinct_views.select(
        "client_id", struct("event_ms", "topic", "page").alias("view")
    )
    view_pairs = with_next_value(view_structs, "client_id", "view", "next")
    is_within_gap = (
        col("next.event_ms") - col("view.event_ms") <= gap_seconds * SECOND_MS
    )
    transitions = view_pairs.filter(is_within_gap).select(
        "client_id",
        "view.topic",
        "view.page",
        col("next.topic").alias("next_topic"),
        col("next.page").alias("next_page"),
    )
    return transitions.filter("topic != next_topic OR page != next_page")


def next_page_suggestions(views: DataFrame, n: int = DEFAULT_LIST_LENGTH) -> DataFrame:
    """Return the top ``n`` next pages for each page, ranked by distinct client count."""
    transition_key = ["topic", "page", "next_topic", "next_page"]
    counts = (
        get_page_transitions(views)
        .groupBy(transition_key)
        .agg(count_distinct("client_id").alias("clients"), count("*").alias("moves"))
    )
    order = [desc("clients"), desc("next_topic"), desc("next_page")]
    return top_k(counts, ["topic", "page"], order, n).select(
        "topic", "page", "place", "next_topic", "next_page", "clients", "moves"
    )
