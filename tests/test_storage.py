"""Tests for atomic, idempotent loads and shared scratch storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from clickreel.session import overridden
from clickreel.storage.files import fingerprint
from clickreel.storage.scratch import materialize, scratch_scope, get_shared_folder
from clickreel.storage.store import ChangedLoadError, Store, Table
from tests.support import rows

COUNTERS = Table(
    "counters",
    "time_ms bigint, total bigint",
    merge=lambda df: df.groupBy("time_ms").agg(F.sum("total").alias("total")),
    time_column="time_ms",
    bucket_ms=10,
)
LOG = Table("log", COUNTERS.schema)


@pytest.fixture
def add(frame):
    def append_increments(commit, *increments):
        commit.append(COUNTERS, frame(increments, COUNTERS.schema))
        commit.append(LOG, frame(increments, LOG.schema))

    return append_increments


def test_unwritten_table_reads_as_empty_with_schema(store):
    assert store.read(COUNTERS).dtypes == [("time_ms", "bigint"), ("total", "bigint")]
    assert rows(store.read(COUNTERS)) == [] and not Path(store.root).exists()


def test_loads_are_merged_and_duplicate_load_is_skipped(spark, store, add):
    assert store.apply("monday", add, (1, 1), (1, 2), (2, 5))
    assert store.apply("tuesday", add, (1, 10))
    reopened_store = Store(spark, store.root)
    assert not reopened_store.apply("monday", add, (1, 1), (1, 2), (2, 5))
    assert rows(reopened_store.read(COUNTERS)) == [(1, 13), (2, 5)]


def test_reapplying_load_with_different_arguments_or_source_raises_conflict(
    spark, store, add
):
    store.apply("monday", add, (1, 1))
    conflicting_loads = [
        ("", (1, 1000), None),
        ("other", (1, 1), None),
        ("", (1, 1), 7),
    ]
    for source, increment, given in conflicting_loads:
        with pytest.raises(ChangedLoadError, match="monday"):
            Store(spark, store.root, source).apply(
                "monday", add, increment, given=given
            )
    assert rows(store.read(COUNTERS)) == [(1, 1)]


def test_fingerprint_changes_only_when_matching_files_change(spark, tmp_path):
    fingerprints = []
    for name, text in [
        ("a.txt", "1"),
        ("a.txt", "12"),
        ("b.txt", ""),
        ("other.csv", ""),
    ]:
        (tmp_path / name).write_text(text)
        fingerprints.append(fingerprint(spark, f"{tmp_path}/*.txt"))
    assert len(set(fingerprints)) == 3 and fingerprints[2] == fingerprints[3]


def test_failed_load_commits_nothing_and_can_be_retried(store, add):
    def write_then_fail(commit):
        add(commit, (1, 1))
        assert rows(commit.read(LOG)) == [(1, 1)] and rows(store.read(LOG)) == []
        raise OSError("disk full")

    with pytest.raises(OSError):
        store.apply("monday", write_then_fail)
    assert rows(store.read(COUNTERS)) == []
    assert store.apply("monday", add, (1, 1))
    assert rows(store.read(COUNTERS)) == rows(store.read(LOG)) == [(1, 1)]


def get_input_buckets(df):
    return sorted(Path(file).parent.name for file in df.inputFiles())


def list_parquet_files(store, table):
    return {
        f"file://{file}" for file in Path(store.root, table.name).rglob("*.parquet")
    }


def test_time_range_and_key_filters_prune_buckets(frame, store, add):
    store.apply("all", add, *[(time_ms, 1) for time_ms in (-1, 5, 10, 19, 25, 990)])
    range_df = store.read(COUNTERS, (10, 11))
    assert rows(range_df) == [(10, 1)] and get_input_buckets(range_df) == ["bucket=10"]
    lookup_df = store.read(
        COUNTERS, keys=frame([(-1,), (990,), (991,), (500,)], "time_ms bigint")
    )
    assert rows(lookup_df) == [(-1, 1), (990, 1)] and get_input_buckets(lookup_df) == [
        "bucket=-10",
        "bucket=990",
    ]


def test_retraction_and_compaction_rewrite_only_affected_buckets(frame, store, add):
    store.apply("history", add, *[(time_ms, 1) for time_ms in range(40)])
    original_files = set(store.read(COUNTERS).inputFiles())
    store.apply("late", add, (0, 6))
    store.refresh(
        lambda commit: commit.retract(COUNTERS, frame([(15,)], "time_ms bigint"))
    )
    store.refresh(lambda commit: commit.compact(COUNTERS))
    counters_df = store.read(COUNTERS)
    assert rows(counters_df) == [(0, 7)] + [
        (time_ms, 1) for time_ms in range(1, 40) if time_ms != 15
    ]
    assert (
        len(counters_df.inputFiles()) == 4
        and len(original_files & set(counters_df.inputFiles())) == 2
    )
    assert len(list(Path(store.root, "_commits").glob("*.json"))) == 2


def test_purge_removes_only_files_written_by_same_run(spark, frame, store, add):
    def overwrite_tables(commit):
        for table in (COUNTERS, LOG):
            commit.replace(table, frame([(3, 3)], table.schema))

    store.apply("first", add, (1, 1), (50, 1))
    first_run_files = list_parquet_files(store, COUNTERS)
    second_run_store = Store(spark, store.root)
    for _ in range(2):
        second_run_store.refresh(overwrite_tables)
    assert len(second_run_store.purge(COUNTERS, LOG)) == 3
    assert list_parquet_files(store, COUNTERS) == first_run_files | set(
        store.read(COUNTERS).inputFiles()
    )
    assert store.purge(COUNTERS, LOG) == []
    assert [len(list_parquet_files(store, table)) for table in (COUNTERS, LOG)] == [
        1,
        1,
    ]
    assert rows(store.read(COUNTERS)) == rows(store.read(LOG)) == [(3, 3)]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "keep.txt").write_text("not ours")
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope(
            spark
        ):
            file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
            assert file.is_relative_to(tmp_path) and file.exists()
    assert not file.exists() and (tmp_path / "keep.txt").exists()


def test_cluster_does_not_fall_back_to_local_directory():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
