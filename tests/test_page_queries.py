"""Tests for lookups, top pages and recommendations on small in-memory page tables."""

import pytest

from clickreel.jobs.page_tables import CLIENT_VISITS, PAGE_POPULARITY
from clickreel.operators import page_counts, page_queries
from clickreel.operators.page_reports import get_page_transitions
from clickreel.operators.windows import Windows, label_views, assign_sliding_windows
from tests.support import rows

# Visitor counts for pages P1 to P6 in each period.
POPULARITY = {
    1: [1, 2, 4, 5, 3, 5],
    2: [7, 4, 3, 7, 8, 1],
    3: [9, 2, 3, 5, 6, 2],
    4: [1, 7, 4, 2, 1, 1],
}
EARLY_HISTORY = {1: "P1 P2 P3", 2: "P2 P2"}
ALL_PAGES = "P1 P2 P3 P4 P5 P6"


@pytest.fixture
def recommend(frame):
    def get_recommendations(history, popularity, n):
        views = [
            ("A", period, "T1", page, 1)
            for period in history
            for page in history[period].split()
        ]
        counts = [
            (period, "T1", f"P{page_number}", visitors)
            for period in popularity
            for page_number, visitors in enumerate(popularity[period], 1)
            if visitors
        ]
        popularity_df = frame(counts, PAGE_POPULARITY.schema)
        recommendations_df = page_queries.recommend_pages(
            frame(
                [(1, "A", "T1", n)],
                "request_id bigint, client_id string, topic string, n int",
            ),
            page_counts.merge_visit_counts(frame(views, CLIENT_VISITS.schema)),
            popularity_df,
            page_queries.collect_latest_periods(
                page_counts.register_periods(popularity_df)
            ),
        )
        return " ".join(page for (page,) in rows(recommendations_df, "page"))

    return get_recommendations


@pytest.mark.parametrize(
    ("history", "popularity", "n", "expected"),
    [
        pytest.param(
            {**EARLY_HISTORY, 4: "P1 P2 P6"}, POPULARITY, 3, "P3 P4", id="no refill"
        ),
        pytest.param(
            {**EARLY_HISTORY, 4: "P1 P2 P6"},
            POPULARITY,
            10,
            "P3 P4 P5",
            id="forgetting",
        ),
        pytest.param({}, POPULARITY, 10, ALL_PAGES, id="no history"),
        pytest.param({}, POPULARITY, 4, "P2 P3 P4 P6", id="ties go to the later page"),
        pytest.param(
            {**EARLY_HISTORY, 4: ALL_PAGES}, POPULARITY, 10, "", id="saw everything"
        ),
        pytest.param(
            {**EARLY_HISTORY, 4: "P2 P4 P6"},
            {**POPULARITY, 4: [0, 2, 0, 2, 0, 1]},
            10,
            "",
            id="only visitor",
        ),
        pytest.param(
            EARLY_HISTORY,
            {1: POPULARITY[1], 2: POPULARITY[2]},
            10,
            "P4 P5 P6",
            id="two periods",
        ),
        pytest.param(
            {2: "P3"}, POPULARITY, 3, "P2 P4", id="third newest period counts"
        ),
        pytest.param(EARLY_HISTORY, {}, 10, "", id="no periods"),
    ],
)
def test_recommendations(recommend, history, popularity, n, expected):
    assert recommend(history, popularity, n) == expected


def test_repeat_visits_are_summed_per_client_period_and_topic(frame):
    visits = [("A", 1, "T1", page, 1) for page in "P3 P2 P2 P1 P2 P2".split()]
    visits += [
        ("A", 1, "T2", "P2", 1),
        ("B", 1, "T2", "P1", 1),
        ("A", 2, "T1", "P1", 1),
    ]
    requests_df = frame(
        [(1, "A", 1, "T1"), (2, "B", 1, "T1")],
        "request_id bigint, client_id string, period_ms bigint, topic string",
    )
    visit_counts_df = page_counts.merge_visit_counts(
        frame(visits, CLIENT_VISITS.schema)
    )
    result_df = page_queries.client_page_visits(requests_df, visit_counts_df)
    assert rows(result_df) == [(1, 1, "P1", 1), (1, 2, "P2", 4), (1, 3, "P3", 1)]


def test_top_pages_filters_by_period_and_topic(frame):
    counts = [
        (1, "T1", "P1", 7),
        (1, "T1", "P2", 2),
        (1, "T1", "P3", 4),
        (2, "T1", "P4", 9),
    ]
    popularity_df = frame([*counts, (1, "T2", "P2", 8)], PAGE_POPULARITY.schema)

    def get_top_pages(*args):
        return rows(page_queries.top_pages(popularity_df, *args), "place", "page")

    assert get_top_pages(10, 1, "T1") == [(1, "P1"), (2, "P3"), (3, "P2")]
    assert get_top_pages(2, 1, "T1") == [(1, "P1"), (2, "P3")]
    assert get_top_pages(10, 2, "T2") == []


def test_summary_merge_inserts_changed_count_and_keeps_existing_row(frame):
    existing_df = frame([(1, "T", "P", 5)], PAGE_POPULARITY.schema)
    incoming_df = frame([(1, "T", "P", 5), (1, "T", "P", 3)], PAGE_POPULARITY.schema)
    assert rows(
        page_counts.merge_page_summaries(existing_df, incoming_df), "visits"
    ) == [(3,), (5,)]


def test_windows_are_end_exclusive_and_may_share_a_label(frame):
    views_df = frame([(5_000,), (60_000,)], "event_ms bigint")
    labelled_df = label_views(assign_sliding_windows(views_df), "min_event")
    assert rows(labelled_df, "window_start_ms", "event_ms", "period_ms") == [
        (-60_000, 5_000, 5_000),
        (0, 5_000, 5_000),
        (0, 60_000, 5_000),
        (60_000, 60_000, 60_000),
    ]
    assert rows(assign_sliding_windows(views_df, Windows(60, 60))) == [
        (5_000, 0),
        (60_000, 60_000),
    ]
    with pytest.raises(ValueError):
        Windows(60, 120)


def test_page_transitions_span_minute_boundaries_but_not_session_gaps(frame):
    clickstream = [
        (0, "a"),
        (1, "b"),
        (1, "b"),
        (59, "c"),
        (60, "c"),
        (1_860, "d"),
        (3_661, "e"),
    ]
    views_df = frame(
        [("A", second * 1000, "T", page) for second, page in clickstream],
        "client_id string, event_ms bigint, topic string, page string",
    )
    assert rows(get_page_transitions(views_df), "page", "next_page") == [
        ("a", "b"),
        ("b", "c"),
        ("c", "d"),
    ]
