"""Message counters committed with each batch, and detection of out-of-order arrivals."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_millis, when

from clickreel.functions.time import SECOND_MS
from clickreel.operators.joins import union_all
from clickreel.sources.messages import validate_messages, is_end_of_feed, is_late
from clickreel.storage.scratch import materialize, materialize_with_metrics
from clickreel.storage.store import Commit
from clickreel.streaming.runner import StreamJob
from clickreel.streaming.windows import DEFAULT_TOLERANCE, Tolerance

log = logging.getLogger(__name__)


class OutOfOrderError(RuntimeError):
    """Raised when a message is further out of arrival order than the job's tolerance allows."""


def increment_counters(commit: Commit, **counts: int | None) -> None:
    """Increment the ``<job>_counts`` metadata in the commit, so each batch counts exactly once."""
    metadata_key = f"{commit.load}_counts"
    totals = Counter(commit.store.note(metadata_key, {}))
    totals.update({name: count or 0 for name, count in counts.items()})
    commit.notes[metadata_key] = dict(totals)
    log.info("%s so far: %s", commit.load, commit.notes[metadata_key])


def decode_batch(
    commit: Commit, messages: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> tuple[DataFrame, int]:
    """Validate and count a batch in one pass, returning its rows and latest arrival time.

    Only invalid messages keep their payload. The end-of-feed marker is excluded from the rows and
    counts, but still affects the latest arrival time.
    """
    is_message = ~is_end_of_feed()
    is_invalid = col("reason").isNotNull()
    validated_df, (total_count, invalid_count, late_count, max_arrival_ms) = (
        materialize_with_metrics(
            validate_messages(messages).withColumn(
                "payload", when(is_invalid, col("payload"))
            ),
            count_if(is_message),
            count_if(is_message & is_invalid),
            count_if(~is_invalid & is_late(tolerance.lateness_seconds)),
            F.max("arrival_ms"),
            spark=commit.spark,
        )
    )
    increment_counters(
        commit, messages=total_count, invalid=invalid_count, late=late_count
    )
    return validated_df.filter(is_message), max_arrival_ms or 0


def with_arrival_order_check(
    job: StreamJob, messages: DataFrame, tolerance: Tolerance
) -> StreamJob:
    """Wrap a watermarked job so that it fails before committing a batch that could lose messages.

    Spark silently drops rows older than the watermark. To detect this, raw arrival times bypass
    the stateful operators, and each batch's minimum is compared with the maximum of prior batches.
    """
    metadata_key = f"{job.name}_newest_arrival_ms"
    arrival_ms = col("bare_arrival_ms")

    def write(commit: Commit, batch: DataFrame) -> None:
        observation = Observation()
        metrics = F.min(arrival_ms).alias("oldest"), F.max(arrival_ms).alias("newest")
        output = (
            batch.observe(observation, *metrics)
            .filter(arrival_ms.isNull())
            .select(job.stream.columns)
        )
        output = materialize(output, commit.spark)
        if (batch_min_ms := observation.get["oldest"]) is not None:
            previous_max_ms = commit.store.note(metadata_key, batch_min_ms)
            if previous_max_ms - batch_min_ms >= tolerance.disorder_seconds * SECOND_MS:
                raise OutOfOrderError(
                    f"{job.name} got a message {(previous_max_ms - batch_min_ms) / SECOND_MS:g} s out of order; "
                    "run it into a new store with more disorder_seconds than that"
                )
            commit.notes[metadata_key] = max(previous_max_ms, observation.get["newest"])
        job.write(commit, output)

    arrivals = messages.select(unix_millis("arrival_time").alias("bare_arrival_ms"))
    stream = union_all(job.stream, arrivals)
    settings = (job.settings, tolerance)
    return replace(job, stream=stream, write=write, settings=settings)
