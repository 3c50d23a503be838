"""Time-partitioned Parquet tables with atomic, exactly-once commits across tables.

Retries must not double-count, so each load writes to new directories and then publishes a single
commit marker listing the active directories and the loads applied so far. Readers see either all
of a load or none of it. Only one application may write to a store at a time.

    <root>/<table>/<write id>/bucket=<start time in epoch ms>/*.parquet
    <root>/_commits/<number>.json
"""

from __future__ import annotations

import inspect
import json
import threading
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from clickreel.functions.time import HOUR_MS, floor_ms
from clickreel.operators.joins import lookup_join, matching
from clickreel.operators.partitions import repartition_by_key
from clickreel.storage.files import Folder, ManagedFolders
from clickreel.storage.scratch import new_output_path, scratch_scope

Span = tuple[int, int]
"""An inclusive (min, max) range over a time column."""

EMPTY_SPAN: Span = (0, -1)


class ChangedLoadError(ValueError):
    """Raised when a load with the same name was committed with different input or settings."""


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``merge`` combines rows with the same key, for example by summing counters or keeping the latest
    record. It must be associative, since each load writes only its own rows. ``time_column`` is the
    epoch-millisecond column used to partition the table into buckets of ``bucket_ms``. For large
    tables, ``key`` lists the columns used to sort files and to repartition before merging.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    time_column: str | None = None
    bucket_ms: int = HOUR_MS
    key: tuple[str, ...] = ()

    @cached_property
    def casts(self) -> list[str]:
        """SQL expressions that cast the table's columns to their declared types."""
        fields = StructType.fromDDL(self.schema)
        return [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
        ]

    def bucket(self) -> Column:
        """Return the start of each row's time bucket in epoch milliseconds."""
        return floor_ms(self.time_column, self.bucket_ms)


class Part(NamedTuple):
    """A directory containing the output of one write to one bucket of a table."""

    table: str
    folder: str
    bucket: int | None


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of the tables and metadata as of one commit."""

    spark: SparkSession
    root: str
    parts: list[Part] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    loads: dict[str, dict] = field(default_factory=dict)
    number: int = 0

    def read(
        self,
        table: Table,
        time_range: Span | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to rows within ``time_range`` that match ``keys``.

        Buckets are pruned using the time range and any timestamps in ``keys``.
        """
        parts, time_range = self.locate(table, time_range, keys)
        if not parts:
            return self.spark.createDataFrame([], table.schema).limit(0)
        paths = [f"{self.root}/{part.folder}" for part in parts]
        df = self.spark.read.schema(table.schema).parquet(*paths)
        if time_range is not None:
            df = df.filter(col(table.time_column).between(*time_range))
        if keys is not None:
            df = matching(df, keys, keys.columns)
        if not (table.merge and _has_duplicate_buckets(parts)):
            return df
        is_full_scan = time_range is None and keys is None
        return table.merge(
            repartition_by_key(df, table.key) if table.key and is_full_scan else df
        )

    def is_compact(self, table: Table) -> bool:
        """Return whether each bucket has a single part, so that no merge is needed on read."""
        return not _has_duplicate_buckets(self.locate(table)[0])

    def locate(
        self,
        table: Table,
        time_range: Span | None = None,
        keys: DataFrame | None = None,
    ) -> tuple[list[Part], Span | None]:
        """Return the parts left after pruning and the range narrowed to the keys' timestamps."""
        parts = [part for part in self.parts if part.table == table.name]
        if (
            parts
            and keys is not None
            and (time_column := table.time_column) in keys.columns
        ):
            keys = (
                keys
                if time_range is None
                else keys.filter(col(time_column).between(*time_range))
            )
            key_stats = keys.agg(
                collect_set(table.bucket()), F.min(time_column), F.max(time_column)
            )
            buckets, *time_range = key_stats.first()
            buckets = set(buckets)
            return [part for part in parts if part.bucket in buckets], tuple(time_range)
        if time_range is not None:
            parts = [
                part
                for part in parts
                if time_range[0] - table.bucket_ms < part.bucket <= time_range[1]
            ]
        return parts, time_range


def _has_duplicate_buckets(parts: list[Part]) -> bool:
    return len({part.bucket for part in parts}) < len(parts)


class Store:
    """A set of tables under ``root``, which defaults to a new directory in shared storage.

    ``source`` identifies the input of this run's loads, for example by its `fingerprint`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str = ""
    ) -> None:
        self.spark, self.source = spark, source
        self.root = root.rstrip("/") if root else new_output_path(spark, "store")
        self._markers = Folder(spark, f"{self.root}/_commits")
        self._known = Snapshot(spark, self.root)
        self._own_folders = ManagedFolders(spark)
        self._lock = threading.RLock()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        with self._lock:
            marker_names = [
                name for name in self._markers.names() if name.endswith(".json")
            ]
            version = max(
                (int(name.removesuffix(".json")) for name in marker_names), default=0
            )
            if version > self._known.number:
                manifest = json.loads(self._markers.read(f"{version}.json"))
                manifest["parts"] = [Part(*part) for part in manifest["parts"]]
                self._known = replace(self._known, number=version, **manifest)
            return self._known

    def read(
        self,
        table: Table,
        time_range: Span | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table from the latest snapshot; see `Snapshot.read`."""
        return self.snapshot().read(table, time_range, keys)

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value committed by a load, or ``default`` if it is not set."""
        return self.snapshot().notes.get(key, default)

    def has(self, load: str) -> bool:
        """Return whether a load with this name has been applied."""
        return load in self.snapshot().loads

    def apply(
        self,
        load: str,
        write: Callable[..., Any],
        *args: Any,
        batch_id: int = 0,
        given: object = None,
        **kwargs: Any,
    ) -> bool:
        """Call ``write(commit, *args, **kwargs)`` and commit the result, once per load and batch.

        A retry returns False without calling ``write``. It must use the same source and
        non-DataFrame arguments, or `ChangedLoadError` is raised. DataFrames are assumed to be
        derived from the source; pass any other dependencies as ``given``.
        """
        load_signature = (
            f"{self.source} {_get_non_dataframe_args(write, args, kwargs)} {given}"
        )
        if previous_load := self.snapshot().loads.get(load):
            if previous_load["made_from"] != load_signature:
                raise ChangedLoadError(
                    f"{self.root} holds {load!r} made from [{previous_load['made_from']}], not from "
                    f"[{load_signature}]; use another folder"
                )
            if previous_load["batch_id"] >= batch_id:
                return False
        record = {load: {"batch_id": batch_id, "made_from": load_signature}}
        self._commit(load, lambda commit: write(commit, *args, **kwargs), record)
        return True

    def refresh(self, write: Callable[..., Any], *args: Any, **kwargs: Any) -> None:
        """Run and commit an idempotent load. Unlike `apply`, this never skips a repeated call."""
        self._commit(write.__name__, lambda commit: write(commit, *args, **kwargs), {})

    def _commit(
        self, load: str, write: Callable[[Commit], Any], record: dict[str, dict]
    ) -> None:
        commit = Commit(self, load)
        with scratch_scope(self.spark):
            write(commit)
        with self._lock:
            staged = commit.preview()
            manifest = {
                "parts": staged.parts,
                "notes": staged.notes,
                "loads": staged.loads | record,
            }
            self._markers.publish(f"{staged.number + 1}.json", json.dumps(manifest))
            self._known = replace(staged, number=staged.number + 1, **manifest)
            # Keep the previous marker, since a concurrent reader may have just listed it.
            self._markers.withdraw(f"{staged.number - 1}.json")

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for one write to the named table or export."""
        return self._own_folders.new(f"{self.root}/{name}")

    def purge(self, *tables: Table) -> list[str]:
        """Delete files written by this run that the given tables no longer reference.

        Files from earlier runs are never deleted. Their obsolete directories are returned for the
        store's owner to clean up. Call this only while no load is running.
        """
        written_paths = {
            path
            for table in tables
            for write in Folder(self.spark, f"{self.root}/{table.name}").names()
            for path in _part_paths(
                self.spark, table, f"{self.root}/{table.name}/{write}"
            )
        }
        obsolete = written_paths - {
            f"{self.root}/{part.folder}" for part in self.snapshot().parts
        }
        return [path for path in sorted(obsolete) if not self._own_folders.remove(path)]


def _part_paths(spark: SparkSession, table: Table, write: str) -> list[str]:
    """List the data directories of one write, including partial output left by a failure."""
    if not table.time_column:
        return [write]
    names = Folder(spark, write).names()
    return [
        f"{write}/{name}"
        for name in names
        if name.startswith(("bucket=", "_temporary"))
    ]


def _get_non_dataframe_args(
    write: Callable[..., Any], args: tuple, kwargs: dict
) -> dict[str, Any]:
    bound = inspect.signature(write).bind(None, *args, **kwargs)
    bound.apply_defaults()
    return {
        name: value
        for name, value in bound.arguments.items()
        if value is not None and not isinstance(value, DataFrame)
    }


class Commit:
    """The staged changes of one load, which become visible to readers atomically."""

    def __init__(self, store: Store, load: str) -> None:
        self.store = store
        self.spark = store.spark
        self.load = load
        self.added: list[Part] = []
        self.dropped: set[Part] = set()
        self.notes: dict[str, Any] = {}

    def preview(self) -> Snapshot:
        """Return the latest snapshot with the staged changes applied."""
        current = self.store.snapshot()
        parts = [
            part for part in current.parts + self.added if part not in self.dropped
        ]
        return replace(current, parts=parts, notes=current.notes | self.notes)

    def read(
        self,
        table: Table,
        time_range: Span | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, including staged changes; see `Snapshot.read`."""
        return self.preview().read(table, time_range, keys)

    def append(
        self, table: Table, df: DataFrame, merged: bool = False, placed: bool = False
    ) -> DataFrame:
        """Merge ``df`` into a table and return the rows written.

        Set ``merged`` if the keys are already unique, and ``placed`` if ``df`` is already
        partitioned so that each task writes to only a few buckets.
        """
        df = df.selectExpr(*table.casts)
        output_dir = self.store.new_folder(table.name)
        if table.merge and not merged:
            df = table.merge(df)
        if table.time_column:
            df = df.withColumn("bucket", table.bucket())
            # Merging shuffles each bucket across all tasks, so rebalance to avoid small files.
            df = df.hint("rebalance", "bucket") if table.merge and not placed else df
            df = df.sortWithinPartitions("bucket", table.time_column, *table.key)
        df.write.parquet(
            output_dir, partitionBy="bucket" if table.time_column else None
        )
        parts = [
            Part(table.name, path[len(self.store.root) + 1 :], bucket)
            for path in _part_paths(self.spark, table, output_dir)
            for bucket in [int(path.rpartition("=")[2]) if table.time_column else None]
        ]
        self.added += parts
        return self._rows_of(table, parts)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows written."""
        self.dropped.update(self.preview().locate(table)[0])
        return self.append(table, df)

    def rewrite(
        self,
        table: Table,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        placed: bool = False,
    ) -> None:
        """Rewrite the committed buckets covering the keys' timestamps by applying ``transform``.

        Rows appended by this load are not affected. See `append` for ``placed``.
        """
        parts, _ = self.store.snapshot().locate(table, keys=keys)
        self._rewrite(
            table,
            [part for part in parts if part not in self.dropped],
            transform,
            placed,
        )

    def retract(self, table: Table, keys: DataFrame) -> None:
        """Delete previously committed rows that match ``keys``, rewriting only their buckets."""
        self.rewrite(
            table,
            keys,
            lambda df: lookup_join(df, keys.distinct(), keys.columns, "anti"),
        )

    def compact(self, table: Table) -> None:
        """Compact each bucket that has multiple parts into a single part."""
        parts, _ = self.preview().locate(table)
        part_counts = Counter(part.bucket for part in parts)
        self._rewrite(
            table,
            [part for part in parts if part_counts[part.bucket] > 1],
            lambda df: df,
        )

    def export_path(self, name: str) -> str:
        """Return a unique export path, available from ``store.note(name)`` after the commit."""
        self.notes[name] = self.store.new_folder(name)
        return self.notes[name]

    def _rewrite(
        self,
        table: Table,
        parts: list[Part],
        transform: Callable[[DataFrame], DataFrame],
        placed: bool = False,
    ) -> None:
        if parts:
            self.append(
                table,
                transform(self._rows_of(table, parts)),
                merged=True,
                placed=placed,
            )
            self.dropped.update(parts)

    def _rows_of(self, table: Table, parts: list[Part]) -> DataFrame:
        return Snapshot(self.spark, self.store.root, parts).read(table)
