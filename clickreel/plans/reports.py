"""Exact and approximate reports on page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickreel.jobs import page_tables
from clickreel.operators import page_reports, sketches
from clickreel.operators.joins import union_all
from clickreel.operators.page_counts import compute_page_popularity
from clickreel.operators.windows import assign_periods
from clickreel.plans import inputs
from clickreel.sources.dataset import read_table
from clickreel.sources.page_records import validate_summaries, validate_views


def audit_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted records, and rejected records by reason, for each view or summary file."""
    validated_by_source = {
        "views": validate_views(read_table(spark, data_dir, "page_views")),
        "summaries": validate_summaries(read_table(spark, data_dir, "page_summaries")),
    }
    return union_all(
        *[
            page_reports.audit_files(records).select(
                lit(name).alias("source_name"), "*"
            )
            for name, records in validated_by_source.items()
        ]
    )


def reconcile_summaries_with_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported visitor counts with counts recomputed from the raw views."""
    summaries = inputs.summaries(spark, data_dir)
    views = inputs.views(spark, data_dir)
    return page_reports.reconcile_summaries(summaries, views)


def backtest_page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations for each historical window against clients' subsequent views."""
    return page_reports.backtest_recommendations(inputs.views(spark, data_dir))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 pages with the largest increase in visitors per topic and window."""
    return page_reports.trending_pages(
        compute_page_popularity(assign_periods(inputs.views(spark, data_dir)))
    )


def topic_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact view, visitor and page counts by hour and topic.

    The result includes subtotals and a grand total.
    """
    return page_reports.audience_rollup(inputs.views(spark, data_dir))


def next_page_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 next pages for each page, ranked by distinct client count."""
    return page_reports.next_page_suggestions(inputs.views(spark, data_dir))


def approx_topic_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store a sketch per topic and hour, then estimate hourly and cumulative distinct visitors."""
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "sketches", page_tables.add_topic_sketches, inputs.views(spark, data_dir)
    )
    return sketches.topic_reach(store.read(page_tables.TOPIC_HOURS))


def approx_topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of clients shared by each pair of topics."""
    return sketches.topic_overlap(inputs.views(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages and clients account for at least 0.1% of all views."""
    return sketches.heavy_hitters(inputs.views(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per topic and hour to help tune allowed lateness."""
    return sketches.arrival_delays(inputs.read_streamed_views(spark, data_dir))
