"""Tests for jobs that load the stored page tables. The malformed records are synthetic."""

import json
import shutil
from pathlib import Path

import pytest

from clickreel.jobs import page_files, page_tables, retention
from clickreel.jobs.page_tables import CLIENT_VISITS, PAGE_POPULARITY, PERIODS
from clickreel.operators.sketches import topic_reach
from clickreel.operators.windows import Windows
from clickreel.plans import films, pages
from clickreel.sources.dataset import SCHEMAS, read_table
from clickreel.sources.validation import InvalidInputError
from clickreel.storage.store import ChangedLoadError, Store
from tests.support import (
    executed_plan,
    timestamp_at,
    epoch_ms_at,
    rows,
    timestamp_string_at,
    make_view_record,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def views(frame):
    return lambda *events: frame(
        [
            (client, epoch_ms_at(second), "news", page)
            for client, second, page in events
        ],
        "client_id string, event_ms bigint, topic string, page string",
    )


def test_view_files_are_loaded_once_and_bad_records_are_quarantined(
    spark, store, inbox
):
    records = [
        make_view_record("a", 1, "p"),
        make_view_record("a", 1, "p"),
        make_view_record(None, 1, "p"),
    ]
    (inbox / "first.json").write_text(json.dumps(records))
    page_files.load_view_files(spark, str(inbox)).catch_up(store)
    (inbox / "second.json").write_text(json.dumps(records[:1]))
    (inbox / "torn.json").write_text(json.dumps(records)[:-20])
    for _ in range(2):
        page_files.load_view_files(spark, str(inbox), files_per_batch=1).catch_up(store)
    assert rows(store.read(CLIENT_VISITS)) == [("a", epoch_ms_at(1), "news", "p", 3)]
    assert rows(store.read(PERIODS)) == []
    rejected = rows(store.read(page_files.REJECTED_VIEWS), "file", "reason")
    assert [(file.rsplit("/", 1)[1], reason) for file, reason in rejected] == [
        ("first.json", "bad_value"),
        ("torn.json", "bad_json"),
    ]


def test_summary_files_register_each_period_once(spark, store, inbox):
    url = {"topic": "news", "page": "p"}
    batches = [[(0, 5), (0, "5")], [(0, 4), (300, 1), (600, "n/a")]]
    for batch_id, counts in enumerate(batches):
        records = [
            {"timestamp": timestamp_string_at(s), "url": url, "visits": n}
            for s, n in counts
        ]
        (inbox / f"{batch_id}.json").write_text(json.dumps(records))
        page_files.load_summary_files(spark, str(inbox)).catch_up(store)
    popularity = rows(store.read(PAGE_POPULARITY), "period_ms", "visits")
    assert popularity == [
        (epoch_ms_at(0), 4),
        (epoch_ms_at(0), 5),
        (epoch_ms_at(300), 1),
    ]
    assert rows(store.read(PERIODS)) == [(epoch_ms_at(0),), (epoch_ms_at(300),)]
    assert spark.read.parquet(*store.read(PERIODS).inputFiles()).count() == 2
    assert rows(store.read(page_files.REJECTED_SUMMARIES), "reason") == [("bad_value",)]


def test_archive_counts_dropped_records_or_raises_in_fail_mode(store, frame):
    url = {"topic": "news", "page": "p"}
    records = [
        (1, timestamp_at(0), "a", ts_text, url)
        for ts_text in (timestamp_string_at(0), "soon", None)
    ]
    records = frame(records, SCHEMAS["page_views"])
    with pytest.raises(InvalidInputError):
        store.apply("archive", page_files.archive_views, records, "fail")
    store.apply("archive", page_files.archive_views, records)
    assert (
        store.read(page_files.VIEW_ARCHIVE).count() == 1
        and store.note("dropped_views") == 2
    )


def test_latest_periods_ignore_invalid_records(frame):
    url = {"topic": "news", "page": "p"}
    events = [("a", 0), ("a", 600), (None, 9_000)]
    records = [
        (1, timestamp_at(0), client, timestamp_string_at(second), url)
        for client, second in events
    ]
    visits_df, latest_periods = page_tables.count_recent_visits(
        frame(records, SCHEMAS["page_views"])
    )
    assert (
        latest_periods == [epoch_ms_at(600), epoch_ms_at(540), epoch_ms_at(0)]
        and visits_df.count() == 3
    )


def test_backfill_overwrites_only_covered_periods(store, views):
    page_tables.backfill(
        store, views(("a", 0, "early"), ("a", 600, "wrong"), ("a", 1_200, "late"))
    )
    corrected_df = views(("a", 600, "right"), ("a", 601, "right"), ("b", 602, "right"))
    for _ in range(2):
        page_tables.backfill(store, corrected_df)
        assert rows(store.read(PAGE_POPULARITY), "period_ms", "page", "visits") == [
            (epoch_ms_at(start - offset), page, visitors)
            for start, page, visitors in [
                (0, "early", 1),
                (600, "right", 2),
                (1_200, "late", 1),
            ]
            for offset in (60, 0)
        ]
        assert (
            sum(visits for (visits,) in rows(store.read(CLIENT_VISITS), "visits")) == 10
        )
        assert store.read(PERIODS).count() == 6


def test_single_period_backfill_rewrites_one_hourly_partition(store, views):
    page_tables.backfill(
        store, views(*[("a", 3_600 * hour + 600, "p") for hour in range(5)])
    )
    files_before = set(store.read(CLIENT_VISITS).inputFiles())
    page_tables.backfill(
        store, views(("b", 600, "p")), periods=(epoch_ms_at(600), epoch_ms_at(600))
    )
    assert (
        len(files_before) == 5
        and len(files_before - set(store.read(CLIENT_VISITS).inputFiles())) == 1
    )
    assert rows(store.read(CLIENT_VISITS, (0, epoch_ms_at(600))), "client_id") == [
        ("a",),
        ("b",),
    ]


def test_time_range_filter_is_pushed_down_to_scan(spark, frame, data_dirs):
    timestamps = ["2024-03-01T02:58:10", "2024-03-01T02:59:59", "2024-3-1T2:58:7"]
    time_filter = page_tables.build_time_range_filter(
        frame([(ts,) for ts in timestamps], "ts_text string")
    )
    views_df = read_table(spark, data_dirs["sf0.001"], "page_views")
    plan = executed_plan(views_df.filter(time_filter))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(ts_text" in plan
    assert 0 < views_df.filter(time_filter).count() < views_df.count() / 5


def test_reused_store_matches_fresh_run_or_raises_load_conflict(
    spark, data_dirs, store, tmp_path
):
    small_dir = data_dirs["sf0.001"]
    window_options = {"windows": Windows(600, 300)}
    first = rows(pages.recommend_pages(spark, small_dir, store.root))
    second = rows(pages.recommend_pages(spark, small_dir, store.root, **window_options))
    assert (
        first
        != second
        == rows(pages.recommend_pages(spark, small_dir, **window_options))
    )

    shutil.copyfile(
        f"{small_dir}/rating_lines.parquet", tmp_path / "rating_lines.parquet"
    )
    row_counts = [
        films.split_ratings(spark, str(tmp_path), store.root).count() for _ in range(2)
    ]
    assert row_counts[0] == row_counts[1]
    with pytest.raises(ChangedLoadError):
        films.split_ratings(spark, str(tmp_path), store.root, weights=(0.5, 0.5))
    large_dir = data_dirs["sf0.01"]
    shutil.copyfile(
        f"{large_dir}/rating_lines.parquet", tmp_path / "rating_lines.parquet"
    )
    with pytest.raises(ChangedLoadError):
        films.split_ratings(spark, str(tmp_path), store.root)


def test_retried_merge_returns_same_result_after_compaction(spark, data_dirs, store):
    first = rows(pages.merge_visit_counts(spark, data_dirs["awkward"], store.root))
    retention.compact_page_tables(store)
    assert (
        rows(pages.merge_visit_counts(spark, data_dirs["awkward"], store.root)) == first
    )


def test_expiry_archives_each_view_once_and_retains_lookback_periods(store, views):
    events = [
        ("a", 0, "p"),
        ("a", 70, "p"),
        ("a", 130, "p"),
        ("b", 3_600, "p"),
        ("b", 20_000, "q"),
    ]
    page_tables.backfill(store, views(*events))
    for hours in (5, 2, 2):
        assert retention.expire_history(store, hours * 3_600_000) == []
    assert rows(store.read(retention.HOURLY_VISITS)) == [
        ("a", epoch_ms_at(0), "news", "p", 3)
    ]
    for table in page_tables.PAGE_TABLES:
        assert rows(store.read(table), "period_ms") == [
            (epoch_ms_at(s),) for s in (3_600, 19_920, 19_980)
        ]


def test_erasing_clients_in_batches_matches_fresh_load_without_them(
    spark, frame, store, views
):
    retained_events = [("b", 0, "shared"), ("A", 7_200, "p")]
    page_tables.backfill(
        store,
        views(*retained_events, ("a", 0, "shared"), ("a", 0, "own"), ("", 900, "p")),
    )
    for batch in (["a", "a", "nobody", None], ["", "a"]):
        clients_df = frame([(client,) for client in batch], "client_id string")
        assert retention.erase_clients(store, clients_df) == []
    fresh_store = Store(spark)
    page_tables.backfill(fresh_store, views(*retained_events))
    assert rows(page_tables.union_page_tables(store)) == rows(
        page_tables.union_page_tables(fresh_store)
    )
    parquet_files = map(str, Path(store.root, CLIENT_VISITS.name).rglob("*.parquet"))
    assert set(rows(spark.read.parquet(*parquet_files), "client_id")) == {
        ("A",),
        ("b",),
    }


def test_sketches_deduplicate_clients_across_loads(store, views):
    store.apply(
        "first", page_tables.add_topic_sketches, views(("", 0, "p"), ("b", 0, "p"))
    )
    store.apply(
        "second",
        page_tables.add_topic_sketches,
        views(("b", 9, "p"), ("c", 3_600, "p")),
    )
    reach_df = topic_reach(store.read(page_tables.TOPIC_HOURS))
    assert rows(reach_df) == [
        ("news", epoch_ms_at(0), 3, 2, 2),
        ("news", epoch_ms_at(3_600), 1, 1, 3),
    ]
