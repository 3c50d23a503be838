"""Run streaming jobs that write to a store with exactly-once semantics."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickreel.functions.time import SECOND_MS
from clickreel.session import is_local, overridden, parallelism
from clickreel.storage.files import Folder
from clickreel.storage.store import Commit, Store, Table

DEFAULT_TRIGGER_SECONDS = 10

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``write(commit, batch)`` callback that loads each micro-batch.

    The checkpoint is saved in the store under ``name``, so a restarted job resumes from it as long
    as its ``settings`` are unchanged. ``on_clock(store, epoch_ms)`` handles time-based work while
    the stream is idle.
    """

    name: str
    stream: DataFrame
    write: Callable[[Commit, DataFrame], object]
    settings: object = None
    on_clock: Callable[[Store, int], None] | None = None
    _turn: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def appending(cls, stream: DataFrame, table: Table) -> StreamJob:
        """Create a job that merges a stream's output into a single table."""
        return cls(
            table.name, stream, lambda commit, batch: commit.append(table, batch)
        )

    def start(
        self, store: Store, trigger_seconds: int | None = DEFAULT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start or resume the job. With no trigger interval, process available data and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._turn:
                applied = store.apply(self.name, self.write, batch, batch_id=batch_id)
            if not applied:
                # This batch is already committed, but must still run to update streaming state.
                batch.write.format("noop").mode("append").save()

        checkpoint_root = f"{store.root}/_checkpoints"
        if store.has(self.name) and not Folder(store.spark, checkpoint_root).has(
            self.name
        ):
            # Batch IDs would restart at 0, so new batches would be skipped as already applied.
            raise FileNotFoundError(
                f"the checkpoint of {self.name} is missing from {checkpoint_root}"
            )
        store.apply(f"{self.name}_settings", lambda commit: None, given=self.settings)
        writer = self.stream.writeStream.foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{checkpoint_root}/{self.name}")
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        with overridden(store.spark, _stream_settings(store.spark)):
            return writer.start()

    @contextmanager
    def running(self, store: Store, trigger_seconds: int) -> Iterator[StreamingQuery]:
        """Start the job, yield its query, and stop it when the context exits."""
        query = self.start(store, trigger_seconds)
        try:
            yield query
        finally:
            query.stop()

    def catch_up(self, store: Store) -> None:
        """Process all available data, then stop."""
        self.start(store, trigger_seconds=None).awaitTermination()

    def run(self, store: Store, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> None:
        """Run until the query stops, passing the job the wall-clock time every trigger interval."""
        with self.running(store, trigger_seconds) as query:
            while not query.awaitTermination(max(1, trigger_seconds)):
                self.tell_time(store, int(time.time() * SECOND_MS))

    def tell_time(self, store: Store, clock_ms: int) -> None:
        """Invoke the ``on_clock`` callback, if set, between micro-batches."""
        if self.on_clock:
            with self._turn:
                self.on_clock(store, clock_ms)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings a query copies at startup, respecting any configured state store."""
    settings = {
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(parallelism(spark))
    if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None) is None:
        settings.update(_ROCKSDB_STATE_SETTINGS)
    return settings
