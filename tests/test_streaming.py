"""Tests for streaming output and its timing across micro-batches, restarts and failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clickreel.jobs import retention
from clickreel.jobs.films import TRAIN_RATINGS
from clickreel.jobs.page_tables import (
    CLIENT_VISITS,
    PAGE_POPULARITY,
    PERIODS,
    union_page_tables,
)
from clickreel.jobs.publication import WINDOW_COUNTS, read_publication_log
from clickreel.operators.windows import Windows
from clickreel.plans.registry import all_queries, equivalent_sql
from clickreel.recommender.evaluation import compare_predictions, rating_rmse
from clickreel.recommender.model import RatingModel, train_als
from clickreel.sources.dataset import SCHEMAS, read_table
from clickreel.sources.messages import END_OF_FEED_MS, end_of_feed
from clickreel.storage.store import Snapshot
from clickreel.streaming import fans, films, pages, recommendations, sessions
from clickreel.streaming.replay import Feed, as_messages, replay
from clickreel.streaming.windows import Tolerance
from tests.support import START, QueryRun, timestamp_at, epoch_ms_at, payload, rows


class StreamInputDirectory:
    """A Parquet streaming source for one table that tests can append batches to."""

    def __init__(self, spark, frame, folder, table):
        folder.mkdir()
        self._spark, self._frame = spark, frame
        self._path = str(folder)
        self._schema = SCHEMAS[table]
        self._sent = 0
        self.stream = spark.readStream.schema(self._schema).parquet(self._path)

    def put(self, *records):
        self._frame(records, self._schema).coalesce(1).write.mode("append").parquet(
            self._path
        )

    def view(self, *views):
        """Append (arrival second, client, event second, page) tuples with new message IDs."""
        indexed_views = enumerate(views, self._sent)
        self.put(
            *[
                (n, timestamp_at(arrival), payload(*view))
                for n, (arrival, *view) in indexed_views
            ]
        )
        self._sent += len(views)

    def end(self):
        end_of_feed(self._spark).write.mode("append").parquet(self._path)


@pytest.fixture
def inbox(spark, frame, tmp_path):
    return lambda table: StreamInputDirectory(spark, frame, tmp_path / table, table)


@pytest.fixture
def feed(inbox):
    return inbox("view_messages")


def test_period_and_data_are_published_when_window_closes(feed, store):
    job = pages.stream_to_tables(feed.stream)
    feed.view((5, "A", 5, "P1"), (20, "A", 20, "P1"), (30, "B", 30, "P1"))
    job.catch_up(store)
    assert rows(store.read(PERIODS)) == rows(store.read(CLIENT_VISITS)) == []

    feed.view((70, "A", 70, "P2"), (80, "C", 80, "P1"))
    job.catch_up(store)
    assert rows(store.read(PAGE_POPULARITY)) == [(epoch_ms_at(5), "news", "P1", 2)]

    feed.end()
    job.catch_up(store)
    assert rows(store.read(PERIODS)) == [(epoch_ms_at(5),), (epoch_ms_at(70),)]
    period_range = (epoch_ms_at(5), epoch_ms_at(5))
    ranking_df = store.read(PAGE_POPULARITY, period_range)
    assert rows(ranking_df, "page", "visits") == [("P1", 2), ("P1", 3), ("P2", 1)]
    counters = rows(
        store.read(CLIENT_VISITS, period_range), "client_id", "page", "visits"
    )
    assert counters == [("A", "P1", 4), ("A", "P2", 1), ("B", "P1", 2), ("C", "P1", 1)]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_crash_before_or_after_commit_preserves_exactly_once(
    feed, store, monkeypatch, moment
):
    def crash(*_):
        raise OSError("lost the machine")

    job = pages.stream_to_tables(feed.stream, label="window_start")
    feed.view((5, "A", 5, "P"), (100, "A", 100, "P"))
    job.catch_up(store)
    feed.view((110, "A", 110, "P"), (400, "A", 400, "P"))
    feed.put((99, timestamp_at(401), "ping"))

    def write_then_crash(commit, batch):
        job.write(commit, batch)
        if moment == "before":
            crash()

    def apply_then_crash(load_name, *args, original_apply=store.apply, **kwargs):
        if original_apply(load_name, *args, **kwargs) and load_name == job.name:
            crash()

    monkeypatch.setattr(store, "apply", apply_then_crash)
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        replace(job, write=write_then_crash).catch_up(store)
    assert store.read(CLIENT_VISITS).count() == (3 if moment == "after" else 1)
    monkeypatch.undo()
    feed.end()
    job.catch_up(store)
    assert rows(store.read(CLIENT_VISITS), "period_ms", "visits") == [
        (epoch_ms_at(start), visits)
        for start, visits in [(-60, 1), (0, 3), (60, 2), (300, 1), (360, 1)]
    ]
    assert store.note("page_tables_counts") == {"messages": 5, "invalid": 1, "late": 0}


def test_job_fails_to_start_when_checkpoint_is_missing(feed, store):
    job = pages.decode_to_table(feed.stream)
    store.apply(job.name, lambda commit: None, batch_id=41)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.start(store)


def test_client_clock_skew_does_not_mark_other_events_late(feed, store):
    job = pages.keep_window_visits(feed.stream)
    feed.view((100, "fast clock", 90_000, "P"))
    job.catch_up(store)
    feed.view((110, "just in time", 50, "P"), (110, "late", 49, "P"))
    feed.put((99, timestamp_at(111), "ping"))
    feed.end()
    job.catch_up(store)
    assert store.note("window_visits_counts") == {"invalid": 1, "late": 1}
    assert rows(store.read(pages.WINDOW_VISITS), "client_id", "window_start_ms") == [
        ("fast clock", epoch_ms_at(89_940)),
        ("fast clock", epoch_ms_at(90_000)),
        ("just in time", epoch_ms_at(-60)),
        ("just in time", epoch_ms_at(0)),
    ]


@pytest.mark.parametrize("disorder_seconds", [10, 900])
def test_watermarked_job_counts_out_of_order_message_or_fails(
    feed, store, disorder_seconds
):
    job = pages.keep_window_visitors(
        feed.stream, tolerance=Tolerance(60, disorder_seconds)
    )
    feed.view((900, "A", 900, "P"), (901, "A", 901, "P"), (902, "B", 899, "P"))
    job.catch_up(store)
    feed.view((5, "A", 5, "P"))
    feed.end()
    if disorder_seconds == 10:
        with pytest.raises(StreamingQueryException, match="897 s out of order"):
            job.catch_up(store)
        assert rows(store.read(pages.WINDOW_VISITORS)) == []
    else:
        job.catch_up(store)
        assert rows(
            store.read(pages.WINDOW_VISITORS), "window_start_ms", "visitors"
        ) == [
            (epoch_ms_at(start), n)
            for start, n in [(-60, 1), (0, 1), (780, 1), (840, 2), (900, 1)]
        ]


def test_message_order_does_not_affect_tables_or_publication_log(
    spark, data_dirs, feed, store
):
    messages = (
        read_table(spark, data_dirs["sf0.001"], "view_messages").toArrow().to_pylist()
    )
    random.Random(1).shuffle(messages)
    job = pages.stream_to_tables(feed.stream)
    for batch in (messages[:700], messages[700:720], messages[720:]):
        feed.put(*[tuple(message.values()) for message in batch])
        job.catch_up(store)
    job.tell_time(store, END_OF_FEED_MS)
    results_by_query = {
        "stream_views_to_tables": union_page_tables(store),
        "stream_publish_by_clock": read_publication_log(store),
    }
    for query, df in results_by_query.items():
        QueryRun(df.toArrow(), "", data_dirs["sf0.001"], store).assert_equals(
            equivalent_sql()[query]
        )


def test_idle_stream_publishes_on_wall_clock_time_after_restart(spark, feed, store):
    job = pages.stream_to_tables(feed.stream, Windows(2, 1), tolerance=Tolerance(60, 1))
    feed.view((time.time() - START.timestamp(), "A", 5, "P"))
    job.catch_up(store)
    assert rows(store.read(CLIENT_VISITS)) == []
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(job.run, store, 1)
        deadline = time.monotonic() + 120
        while read_publication_log(store).count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
        for query in spark.streams.active:
            query.stop()
        job_future.result()
    assert rows(store.read(CLIENT_VISITS)) == [("A", epoch_ms_at(5), "news", "P", 2)]


def test_out_of_order_message_does_not_restore_erased_or_archived_data(
    feed, frame, store
):
    job = pages.stream_to_tables(feed.stream, Windows(60, 60), "window_start")
    feed.view(
        *[(second, client, second, "P") for client in "AB" for second in (0, 9_000)]
    )
    feed.end()
    job.catch_up(store)
    expire = partial(
        retention.expire_history, store, windows=Windows(60, 60), lookback=1
    )
    expire()
    retention.erase_clients(store, frame([("A",)], "client_id string"))
    feed.view((1, "B", 1, "P"), (9_001, "C", 9_001, "P"))
    feed.end()
    job.catch_up(store)
    expire()
    assert rows(store.read(retention.HOURLY_VISITS)) == [
        ("B", epoch_ms_at(0), "news", "P", 2)
    ]
    assert rows(store.read(PAGE_POPULARITY)) == [(epoch_ms_at(9_000), "news", "P", 2)]
    for table in (CLIENT_VISITS, WINDOW_COUNTS):
        assert rows(store.read(table), "client_id", "visits") == [("B", 1), ("C", 1)]


@pytest.mark.parametrize(
    "build", [pages.stream_to_tables, pages.keep_top_pages, pages.keep_client_history]
)
def test_batch_reads_only_affected_hourly_buckets(feed, store, monkeypatch, build):
    def record_buckets(
        snapshot, table, *args, original_locate=Snapshot.locate, **kwargs
    ):
        parts, time_range = original_locate(snapshot, table, *args, **kwargs)
        buckets_read.update(
            part.bucket for part in parts if table.bucket_ms == 3_600_000
        )
        return parts, time_range

    job = build(feed.stream)
    buckets_read = set()
    hours = [3_600 * hour for hour in range(12)]
    feed.view(*[(hour + 600, "A", hour + 600, "P") for hour in hours])
    job.catch_up(store)
    monkeypatch.setattr(Snapshot, "locate", record_buckets)
    now = hours[-1] + 900
    feed.view((now, "B", now, "P"), (now, "slow clock", 600, "P"))
    job.catch_up(store)
    assert epoch_ms_at(hours[-1]) in buckets_read and not buckets_read & {
        epoch_ms_at(hour) for hour in hours[1:-1]
    }


@pytest.mark.parametrize("query", ["load_view_files", "stream_client_history"])
def test_replay_resumes_after_failure_and_is_idempotent(
    spark, data_dirs, store, monkeypatch, query
):
    def deliver_first_step(feed, step, original_deliver=Feed.deliver):
        if delivered:
            raise OSError("lost the machine")
        delivered.append(original_deliver(feed, step))

    delivered = []
    arguments = (spark, all_queries()[query], data_dirs["awkward"], store.root)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Feed, "deliver", deliver_first_step)
        QueryRun.of(*arguments)
    for _ in range(2):
        QueryRun.of(*arguments).assert_equals(equivalent_sql()[query])


@pytest.mark.parametrize("steps", [1, 6])
def test_batch_count_does_not_affect_results(spark, data_dirs, store, steps):
    archive_df = read_table(spark, data_dirs["awkward"], "view_messages")
    feed = Feed(store, "messages", archive_df, partial(as_messages, steps=steps))
    messages_df = feed.stream(SCHEMAS["view_messages"])
    page_job = pages.stream_to_tables(messages_df)
    replay(store, [feed], page_job, sessions.keep_sessions(messages_df))
    results_by_query = {
        "stream_views_to_tables": union_page_tables(store),
        "stream_client_sessions": store.read(sessions.SESSIONS),
    }
    for query, df in results_by_query.items():
        QueryRun(df.toArrow(), "", data_dirs["awkward"], store).assert_equals(
            equivalent_sql()[query]
        )


def test_redelivered_message_is_deduplicated_across_batches(feed, store):
    job = pages.keep_client_history(feed.stream)
    message = (7, timestamp_at(50), payload("A", 50, "P"))
    feed.put(message)
    job.catch_up(store)
    feed.put(message, (8, *message[1:]), (9, timestamp_at(9_000), payload("A", 1, "P")))
    feed.end()
    job.catch_up(store)
    assert rows(store.read(pages.CLIENT_HISTORY)) == [
        ("A", "news", "P", 3, epoch_ms_at(1), epoch_ms_at(50))
    ]


def test_late_views_update_published_top_pages(feed, store):
    job = pages.keep_top_pages(feed.stream, n=2)

    def process_and_read_top_pages():
        job.catch_up(store)
        return rows(
            store.read(pages.TOP_LISTS, (epoch_ms_at(0), epoch_ms_at(0))),
            "place",
            "page",
            "visitors",
        )

    feed.view((1, "A", 1, "x"), (1, "A", 1, "y"), (1, "A", 1, "z"))
    assert process_and_read_top_pages() == [(1, "z", 1), (2, "y", 1)]
    feed.view((9_000, "B", 2, "x"), (9_000, "A", 2, "z"))
    assert process_and_read_top_pages() == [(1, "x", 2), (2, "z", 1)]


def test_session_is_emitted_when_no_on_time_event_can_extend_it(spark, feed, store):
    job = sessions.keep_sessions(feed.stream)
    feed.view((0, "A", 0, "x"), (1_859, "B", 1_859, "x"))
    job.catch_up(store)
    assert rows(store.read(sessions.SESSIONS)) == []
    feed.view(
        (1_860, "A", 1_800, "x"), (1_860, "A", 1_801, "y"), (3_700, "A", 3_700, "z")
    )
    job.catch_up(store)
    assert rows(store.read(sessions.SESSIONS)) == [
        ("A", epoch_ms_at(0), epoch_ms_at(1_801), 3, 2)
    ]
    state_df = spark.read.format("statestore").load(
        f"{store.root}/_checkpoints/sessions"
    )
    assert (
        set(rows(state_df, "key.client_id")) == {("A",), ("B",)}
        and state_df.count() == 8
    )


def test_request_is_answered_once_after_its_windows_close(feed, inbox, store):
    requests = inbox("page_requests")
    job = recommendations.serve_recommendations(feed.stream, requests.stream)
    request_fields = (timestamp_at(130), "recommendations", "A", None, "news", None)
    requests.put((1, *request_fields))
    feed.view((10, "A", 10, "seen"))
    job.catch_up(store)
    assert rows(store.read(recommendations.ANSWERS)) == []
    feed.view(
        (119, "B", 119, "in time"),
        (125, "B", 125, "too new"),
        (500, "B", 500, "too new"),
    )
    job.catch_up(store)
    requests.put((2, *request_fields))
    job.catch_up(store)
    assert rows(store.read(recommendations.ANSWERS)) == [
        (n, "in time", epoch_ms_at(0)) for n in (1, 2)
    ]


def test_repeat_fan_is_emitted_once_on_second_distinct_film(inbox, frame, store):
    edges = inbox("rated_edges")
    directed_df = frame(
        [(1, 10), (1, 11), (1, 12)], "director_id bigint, movie_id bigint"
    )
    query = fans.report_repeat_fans(edges.stream, directed_df).start(
        store, trigger_seconds=0
    )
    try:
        for batch in (
            [(1, 7, 10, 4.0), (2, 7, 11, 3.5)],
            [(3, 7, 10, 5.0), (4, 7, 12, 4.5)],
        ):
            assert rows(store.read(fans.REPEAT_FANS)) == []
            edges.put(*batch)
            query.processAllAvailable()
        edges.put((5, 7, 11, 5.0), (6, 7, 12, 5.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(fans.REPEAT_FANS)) == [(1, 7, 4, 12)]


def test_fans_in_same_state_group_are_tracked_independently(inbox, frame, store):
    edges, large_id = inbox("rated_edges"), 2**62 + 1
    directed_df = frame(
        [(1, 10), (1, 11), (2, 11), (2, 12)], "director_id bigint, movie_id bigint"
    )
    job = fans.report_repeat_fans(edges.stream, directed_df, state_groups=1)
    for batch in (
        [
            (4, large_id, 11),
            (3, large_id, 10),
            (2, 0, 10),
            (1, large_id, 11),
            (5, None, 12),
        ],
        [
            (9, large_id, 12),
            (8, large_id, 12),
            (7, 0, 10),
            (6, None, 11),
            (10, large_id, 10),
        ],
    ):
        edges.put(*[(*edge, 5.0) for edge in batch])
        job.catch_up(store)
    expected = [(1, large_id, 3, 10), (2, large_id, 8, 12), (2, None, 6, 11)]
    assert rows(store.read(fans.REPEAT_FANS)) == expected


def test_each_ratings_batch_publishes_complete_model_version(inbox, store):
    lines = inbox("rating_lines")
    job = films.refresh_model(lines.stream)
    initial_pairs = [(user, item) for user in range(30) for item in range(20)]
    new_pairs = [(30, item) for item in range(20)] + [
        (31, item) for item in range(40, 50)
    ]
    versions = []
    for batch in (initial_pairs, new_pairs):
        lines.put(
            *[
                (100 * user + item, f"{item},{user},{1 + item % 5}")
                for user, item in batch
            ]
        )
        job.catch_up(store)
        versions.append(RatingModel.load(store))
    first_model, second_model = versions
    assert (first_model.users.count(), second_model.users.count()) == (30, 32)
    train_df = store.read(TRAIN_RATINGS)
    assert rows(second_model.items, "item_id", "training_rows") == rows(
        train_df.groupBy("item_id").count()
    )
    scored_rows, rmse = rating_rmse(compare_predictions(second_model, train_df)).first()
    assert scored_rows == train_df.count() and rmse < 0.1
    batch_metrics = rating_rmse(
        compare_predictions(train_als(train_df), train_df)
    ).first()
    assert batch_metrics.rmse == pytest.approx(rmse, rel=1e-3)
