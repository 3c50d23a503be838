"""Replay archived data through streaming jobs as a sequence of micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    unix_micros,
    when,
)

from clickreel.sinks.deliveries import write_json_files
from clickreel.sources.messages import end_of_feed
from clickreel.storage.files import Folder, TemporaryFolder
from clickreel.storage.store import Commit, Store
from clickreel.streaming.runner import StreamJob

DEFAULT_STEPS = 3
_STEP_ROWS_PER_CORE = 1_000_000


def estimate_step_count(rows: DataFrame) -> int:
    """Return the number of replay steps needed to bound batch and state size per core."""
    rows_per_step = (
        _STEP_ROWS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    return max(DEFAULT_STEPS, math.ceil(rows.count() / rows_per_step))


def assign_steps_by_range(rows: DataFrame, order_by: str, steps: int) -> DataFrame:
    """Add a zero-based ``step`` by bucketing a non-null column on its approximate quantiles.

    Rows with equal values get the same step, so some steps may be empty.
    """
    is_timestamp = dict(rows.dtypes)[order_by] == "timestamp"
    sort_key = unix_micros(order_by) if is_timestamp else col(order_by)
    quantiles = [step / steps for step in range(1, steps)]
    bounds = (
        rows.agg(percentile_approx(sort_key, quantiles, 30 * steps)).first()[0]
        if quantiles
        else []
    )
    # Avoid a lambda over the bounds: Spark 4.1 can infer an invalid filter if it is a join key.
    cases = [when(sort_key <= bound, step) for step, bound in enumerate(bounds or [])]
    return rows.withColumn("step", coalesce(*cases, lit(len(cases))))


def as_rows(rows: DataFrame, path: str, order_by: str) -> None:
    """Write a DataFrame as Parquet, range-partitioned into steps by ``order_by``."""
    assign_steps_by_range(rows, order_by, estimate_step_count(rows)).write.partitionBy(
        "step"
    ).parquet(path)


def as_messages(messages: DataFrame, path: str, steps: int | None = None) -> None:
    """Write messages as Parquet in arrival-time steps, with an end-of-feed marker in the last."""
    steps = steps or estimate_step_count(messages)
    end_marker = end_of_feed(messages.sparkSession).withColumn("step", lit(steps - 1))
    with_steps = assign_steps_by_range(messages, "arrival_time", steps).unionByName(
        end_marker
    )
    with_steps.write.partitionBy("step").parquet(path)


def assign_steps_by_delivery(records: DataFrame) -> DataFrame:
    """Add a ``step`` column with one value per delivery timestamp."""
    return records.withColumn("step", unix_micros("delivered_at"))


def as_deliveries(records: DataFrame, path: str) -> None:
    """Write view or summary records as gzipped JSON array files, one delivery per step.

    Spark writes each file to its own directory. A stream would run one listing task per directory
    on every poll for new files, so each delivery is flattened into a single directory.
    """
    spark = records.sparkSession
    temp_dir = TemporaryFolder(spark, path.rpartition("/")[0])
    staging_path = f"{temp_dir.path}/files"
    write_json_files(
        assign_steps_by_delivery(records),
        staging_path,
        within=["step"],
        compression="gzip",
    )
    for step in Folder(spark, staging_path).find("step=*"):
        Folder(spark, f"{path}/{step}").create()
        delivery_dir = Folder(spark, f"{staging_path}/{step}")
        for file in delivery_dir.find("delivered_ms=*/file_id=*/part-*"):
            delivery_dir.move(file, f"{path}/{step}", f"{file.split('/')[1]}.json.gz")
    temp_dir.remove()


class Feed:
    """A file source that delivers an archived table to the ``path`` directory one step at a time.

    Files are staged once per store and name, so an interrupted replay resumes on the same files.
    A step is delivered by renaming its directory, so the file system must support atomic renames.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        rows: DataFrame,
        write_steps: Callable[[DataFrame, str], None],
    ) -> None:
        load_name = f"{name}_feed"

        def stage_files(commit: Commit) -> None:
            write_steps(rows, f"{commit.export_path(load_name)}/waiting")

        store.apply(load_name, stage_files)
        self.spark = store.spark
        self.path = f"{store.note(load_name)}/delivered"
        self._waiting = Folder(self.spark, f"{store.note(load_name)}/waiting")
        Folder(self.spark, self.path).create()

    def stream(self, schema: str) -> DataFrame:
        """Read a Parquet feed as a streaming DataFrame."""
        return self.spark.readStream.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def waiting_steps(self) -> list[int]:
        """Return the undelivered steps in ascending order."""
        names = [name for name in self._waiting.names() if name.startswith("step=")]
        return sorted(int(name.removeprefix("step=")) for name in names)

    def deliver(self, *steps: int) -> None:
        """Move the given steps from staging into the source directory."""
        for step in steps:
            self._waiting.move(f"step={step}", self.path)


@contextmanager
def replayed(store: Store, feeds: Sequence[Feed], *jobs: StreamJob) -> Iterator[None]:
    """Replay the feeds, one batch per step, and keep the jobs running until the context exits."""
    pending_steps = [feed.waiting_steps() for feed in feeds]
    with ExitStack() as stack:
        queries = [
            stack.enter_context(job.running(store, trigger_seconds=0)) for job in jobs
        ]
        while True:
            for query in queries:
                query.processAllAvailable()
            if not any(pending_steps):
                break
            for feed, steps in zip(feeds, pending_steps, strict=True):
                if steps:
                    feed.deliver(steps.pop(0))
        yield


def replay(store: Store, feeds: Sequence[Feed], *jobs: StreamJob) -> None:
    """Replay the feeds, one batch per step, then stop the jobs."""
    with replayed(store, feeds, *jobs):
        pass
