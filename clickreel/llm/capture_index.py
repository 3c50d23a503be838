"""An index of all captures, ordered by URL and time and built with an external merge sort.

Each archive is sorted into runs by the task that reads it. Spark range-partitions the runs, and
each task merges the run segments in its key range with a loser tree (Knuth, The Art of Computer
Programming, 5.4.1). The key ends with the record's path and offset, so a URL can span partitions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct

from clickreel.llm.batches import map_rows
from clickreel.llm.frames import with_partition_offsets
from clickreel.llm.warc import CAPTURE_SCHEMA, iter_captures, repartition_paths
from clickreel.operators.joins import lookup_join
from clickreel.storage.scratch import materialize, materialize_with_count

_SORT_KEY = ("url_key", "timestamp", "record_id", "path", "offset")
_ENTRY_SCHEMA = f"url_key string, timestamp string, {CAPTURE_SCHEMA}"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_HOST_PATTERN = re.compile(r"(?:www\d*\.)?(.*?)\.?(?::(?:80|443)|(:\d+))?", re.DOTALL)
_TIMESTAMP_DIGITS = 20
_ENTRIES_PER_BATCH = 10_000


def url_key(url: str | None) -> str:
    """A URL's sort key, such as "com,example)/a?x=1&y=2", under which its captures are gathered.

    Case, scheme, user, "www", default ports, a closing slash, the order of the query's arguments
    and the fragment make no difference. A missing URL has the empty key.
    """
    if not url:
        return ""
    authority, path, query = _URL_PATTERN.match(url.lower()).groups("")
    host, port = _HOST_PATTERN.fullmatch(authority).groups("")
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    key = f"{','.join(reversed(host.split('.')))}{port}){path.rstrip('/') or '/'}"
    return f"{key}?{sorted_query}" if sorted_query else key


def loser_tree_merge(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge sorted runs with one comparison per tree level, breaking ties by run order.

    Each internal node stores the run that lost there, so the winning run's next item is only
    compared along its path to the root. Items must not be None.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(left: int, right: int) -> bool:
        if heads[left] is None or heads[right] is None:
            return heads[right] is None
        return (
            heads[left] <= heads[right] if left < right else heads[left] < heads[right]
        )

    winner, losers = _build_loser_tree(num_runs, precedes)
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_loser_tree(
    num_runs: int, precedes: Callable[[int, int], bool]
) -> tuple[int, list[int]]:
    """Build a tree with one leaf per run; return the winning run and each internal node's loser."""
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    return (winners[1] if num_runs else 0), losers


def index_captures(files_df: DataFrame, entries_per_task: int = 100_000) -> DataFrame:
    """Index the captures of the archives in ``path``, with a consecutive 0-based ``position``.

    Entries are ordered by ``url_key`` and ``timestamp`` (the date's digits, to microseconds), then
    by record id, path and offset. The table is materialized in that order. ``entries_per_task``
    bounds the size of each run and the average size of a merged partition.
    """
    runs_df = map_rows(
        repartition_paths(files_df),
        lambda rows: _generate_sorted_runs(rows, entries_per_task),
        f"{_ENTRY_SCHEMA}, run long, place long",
    )
    runs_df, num_entries = materialize_with_count(runs_df)
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = runs_df.repartitionByRange(
        max(parallelism, math.ceil(num_entries / entries_per_task)), *_SORT_KEY
    )
    merged_df = partitioned_df.mapInArrow(
        _merge_partition_runs, f"{_ENTRY_SCHEMA}, place long"
    )
    merged_df = materialize(merged_df.withColumn("range", spark_partition_id()))
    with_offsets_df = with_partition_offsets(merged_df, "range", before=lit(1))
    position = col("before") + col("place")
    return with_offsets_df.withColumn("position", position).drop(
        "range", "before", "place"
    )


def _generate_sorted_runs(
    files: Iterable[dict], entries_per_run: int
) -> Iterator[dict]:
    """Yield each file's index entries in sorted runs of at most ``entries_per_run``."""
    for file in files:
        entries = map(_build_index_entry, iter_captures(file["path"]))
        while run := list(islice(entries, entries_per_run)):
            start_offset = run[0]["offset"]
            run.sort(key=lambda entry: [entry[name] for name in _SORT_KEY])
            yield from (
                entry | {"run": start_offset, "place": i} for i, entry in enumerate(run)
            )


def _build_index_entry(capture: dict) -> dict:
    digits = re.sub(r"\D", "", capture["date"] or "").ljust(_TIMESTAMP_DIGITS, "0")
    keys = {"url_key": url_key(capture["url"]), "timestamp": digits[:_TIMESTAMP_DIGITS]}
    return capture | keys | {"record_id": capture["record_id"] or "", "payload": None}


def _merge_partition_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebuild the sorted runs from a partition's shuffled entries, then merge them."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    table = table.sort_by([(name, "ascending") for name in ("path", "run", "place")])
    change_masks = [
        pc.not_equal(table[name][1:], table[name][:-1]) for name in ("path", "run")
    ]
    boundaries = [0, *(np.flatnonzero(pc.or_(*change_masks)) + 1), len(table)]
    sort_keys = list(
        zip(*[table[name].to_pylist() for name in _SORT_KEY], range(len(table)))
    )
    order = [
        item[-1]
        for item in loser_tree_merge([sort_keys[a:b] for a, b in pairwise(boundaries)])
    ]
    merged = table.drop_columns(["run", "place"]).take(order)
    merged = merged.append_column("place", pa.array(np.arange(len(merged))))
    yield from merged.to_batches(_ENTRIES_PER_BATCH)


def with_capture_history(index_df: DataFrame) -> DataFrame:
    """Add ``captures``, the count per URL key, and each entry's 1-based ``capture_no`` within it.

    Both come from an aggregate over positions, so a skewed URL is never collected in one task.
    """
    url_stats_df = index_df.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("captures")
    )
    capture_no = col("position") - col("first") + 1
    return (
        lookup_join(index_df, url_stats_df, "url_key")
        .withColumn("capture_no", capture_no)
        .drop("first")
    )


def resolve_revisits(index_df: DataFrame) -> DataFrame:
    """Add ``response``: the page id, payload size and location of the record holding the payload.

    A response resolves to itself. A revisit resolves to the response it refers to, or to null if
    that response is not in the index.
    """
    response_struct = struct("page_id", "payload_bytes", "path", "offset")
    responses_df = index_df.filter(col("record_type") == "response")
    by_id = responses_df.groupBy(col("record_id").alias("refers_to"))
    lookup_df = by_id.agg(F.min(response_struct).alias("response"))
    revisits_df = lookup_join(
        index_df.filter(col("record_type") == "revisit"), lookup_df, "refers_to", "left"
    )
    return responses_df.withColumn("response", response_struct).unionByName(revisits_df)
