"""Ingest JSON files into the page tables.

The loaders are file streams that can run continuously or on a schedule. Checkpoints track
processed files, so each run reads only new files and an interrupted run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct, to_json, when

from clickreel.jobs import page_tables
from clickreel.session import run_in_parallel
from clickreel.sources.json_files import (
    SUMMARY_FIELDS,
    VIEW_FIELDS,
    Layout,
    stream_records,
)
from clickreel.sources.page_records import validate_summaries, validate_views
from clickreel.sources.validation import (
    OnError,
    accepted,
    enforce_error_policy,
    get_rejected_rows,
)
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Commit, Table
from clickreel.streaming.runner import StreamJob

REJECTED_VIEWS = Table("rejected_views", "file string, record string, reason string")
REJECTED_SUMMARIES = Table("rejected_summaries", REJECTED_VIEWS.schema)
VIEW_ARCHIVE = Table(
    "view_archive",
    "file_id bigint, client_id string, event_ms bigint, topic string, page string",
    time_column="event_ms",
)


def load_view_files(
    spark: SparkSession,
    folder: str,
    layout: Layout = "array",
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build a stream that counts views from new files by event time, without registering periods."""
    records = stream_records(spark, folder, VIEW_FIELDS, layout, files_per_batch)
    checked = _with_reject_context(validate_views(records), "client_id")
    return StreamJob("view_files", checked, _add_view_records)


def load_summary_files(
    spark: SparkSession,
    folder: str,
    layout: Layout = "array",
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build a stream that inserts visitor counts from new files and registers their periods."""
    records = stream_records(spark, folder, SUMMARY_FIELDS, layout, files_per_batch)
    checked = _with_reject_context(validate_summaries(records), "visits_text")
    return StreamJob("summary_files", checked, _add_summary_records)


def archive_views(
    commit: Commit, records: DataFrame, on_error: OnError = "drop"
) -> None:
    """Append valid views to the flat archive; the ``dropped_views`` note counts rejected records."""
    checked = validate_views(records)
    enforce_error_policy(checked, on_error)
    observation = Observation()
    commit.append(
        VIEW_ARCHIVE,
        accepted(checked.observe(observation, count("reason").alias("dropped"))),
    )
    commit.notes["dropped_views"] = (
        commit.store.note("dropped_views", 0) + observation.get["dropped"]
    )


def _add_view_records(commit: Commit, checked: DataFrame) -> None:
    checked = materialize(checked, commit.spark)
    views = accepted(checked).withColumnRenamed("event_ms", "period_ms")
    run_in_parallel(
        commit.spark,
        lambda: page_tables.add_visits(commit, views),
        lambda: commit.append(REJECTED_VIEWS, get_rejected_rows(checked)),
    )


def _add_summary_records(commit: Commit, checked: DataFrame) -> None:
    checked = materialize(checked, commit.spark)
    run_in_parallel(
        commit.spark,
        lambda: page_tables.add_summaries(commit, accepted(checked)),
        lambda: commit.append(REJECTED_SUMMARIES, get_rejected_rows(checked)),
    )


def _with_reject_context(checked: DataFrame, value_column: str) -> DataFrame:
    """Keep the raw ``record`` and its source ``file`` for rejected rows only."""
    is_rejected = col("reason").isNotNull()
    record = when(is_rejected, to_json(struct("ts_text", "url", value_column)))
    reason = when(col("record") == "{}", "bad_json").otherwise(col("reason"))
    return (
        checked.withColumns({"record": record, "file": when(is_rejected, col("file"))})
        .withColumn("reason", reason)
        .drop("ts_text", "url")
    )
