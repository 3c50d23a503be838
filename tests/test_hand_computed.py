"""Test reports against hand-computed results on small inputs."""

import pytest

from clickreel.graph import network
from clickreel.plans import graph, reports, streams
from clickreel.recommender.biases import fit_biases
from tests import datasets
from tests.support import (
    assert_same_rows,
    timestamp_at,
    epoch_ms_at,
    payload,
    rows,
    timestamp_string_at,
)

ACTS_IN = "actor_id bigint, movie_id bigint"


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, datasets.write(tmp_path, tables)))


def view(client_id, seconds, page, topic="news"):
    return (
        1,
        timestamp_at(0),
        client_id,
        timestamp_string_at(seconds),
        {"topic": topic, "page": page},
    )


def test_backtest_recommends_unseen_pages_to_next_minute_visitors(answer):
    views = [
        view("a", 10, "x"),
        view("b", 20, "y"),
        view("a", 120, "y"),
        view("c", 179, "z"),
    ]
    # Window [0, 120) recommends page y to client a (a hit) and both pages to client c (no hits).
    backtest = answer(reports.backtest_page_recommendations, page_views=views)
    assert backtest == [(epoch_ms_at(0), "news", 2, 3, 1)]


def test_trending_pages_require_visitor_growth(answer):
    views = [view("a", 0, "x"), view("a", 0, "y"), view("a", 120, "y")]
    views += [view(client, 120, "x") for client in "abcc"]
    initial_ranking = [(1, "y", 1, 0, 1), (2, "x", 1, 0, 1)]
    assert answer(reports.trending_pages, page_views=views) == [
        *[
            (epoch_ms_at(start), "news", *row)
            for start in (-60, 0)
            for row in initial_ranking
        ],
        *[(epoch_ms_at(start), "news", 1, "x", 3, 1, 2) for start in (60, 120)],
    ]


def test_rollup_counts_distinct_clients_at_each_level(answer):
    views = [view("a", 0, "x"), view("a", 1, "x", "sport")]
    views += [view("a", 3_600, "x"), view("b", 3_600, "y")]
    assert answer(reports.topic_audience_rollup, page_views=views) == [
        ("all", None, None, 4, 2, 3),
        ("hour", epoch_ms_at(0), None, 2, 1, 2),
        ("hour", epoch_ms_at(3_600), None, 2, 2, 2),
        ("hour_topic", epoch_ms_at(0), "news", 1, 1, 1),
        ("hour_topic", epoch_ms_at(0), "sport", 1, 1, 1),
        ("hour_topic", epoch_ms_at(3_600), "news", 2, 2, 2),
        ("topic", None, "news", 3, 2, 2),
        ("topic", None, "sport", 1, 1, 1),
    ]


def test_feed_health_counts_duplicate_malformed_and_late_messages(answer):
    late_message = (1, timestamp_at(9), payload("a", -52, "x"))
    messages = [
        late_message,
        late_message,
        (2, timestamp_at(0), payload("a", -60, "x")),
        (3, timestamp_at(10), "ping"),
    ]
    messages += [(4, timestamp_at(35), payload("a", 40, "x"))]
    assert answer(streams.stream_feed_health, view_messages=messages) == [
        (epoch_ms_at(0), 3, 1, 0, 2, 61_000),
        (epoch_ms_at(10), 1, 0, 1, 0, None),
        (epoch_ms_at(30), 1, 0, 0, 0, -5_000),
    ]


def test_fan_suggestions_rank_unrated_films_by_director_affinity(answer):
    films = {1: [10, 11, 12, 13, 14, 30], 2: [20, 21, 22, 30], 3: [40, 41]}
    credits = [
        (director, film, "DIRECTED") for director in films for film in films[director]
    ]
    stars = {10: 4.0, 11: 5.0, 12: 4.5, 13: None, 20: 4.0, 21: 4.0, 40: 5.0}
    edges = [(film, 7, film, stars[film]) for film in stars]
    suggestions = answer(
        graph.director_fan_suggestions, credits=credits, rated_edges=edges
    )
    assert suggestions == [(7, 1, 14, 3), (7, 2, 30, 3), (7, 3, 22, 2)]


def test_dense_matrix_biases_are_regularized_row_and_column_means(frame):
    ratings = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 2, 0.0)]
    biases_df = fit_biases(
        frame(ratings, "user_id bigint, item_id bigint, rating double")
    )
    expected = [("item", 1, 2, 3 / 12), ("item", 2, 2, -3 / 12)]
    assert_same_rows(
        rows(biases_df), expected + [("user", 1, 2, 2 / 12), ("user", 2, 2, -2 / 12)]
    )


def test_influence_matches_closed_form_pagerank_on_star_graph(frame):
    # Each iteration maps the hub's rank x to 0.05 + 0.85 (1 - x), which converges to 18/37 as the
    # error is multiplied by -0.85.
    prev_rank, hub_rank = (
        18 / 37 + (1 / 3 - 18 / 37) * (-0.85) ** iterations for iterations in (19, 20)
    )
    casts = [(1, 2), (1, 2), (1, 2), (1, 3)]
    acts_in_df = frame(
        [(actor, film) for film, cast in enumerate(casts) for actor in cast], ACTS_IN
    )
    expected = [
        (1, hub_rank),
        (2, 0.05 + 0.85 * prev_rank * 3 / 4),
        (3, 0.05 + 0.85 * prev_rank / 4),
    ]
    assert_same_rows(rows(network.influence(acts_in_df)), expected)


def test_one_shared_film_does_not_merge_communities(frame):
    casts = [(1, 2, 3), (1, 2, 3), (7, 8), (7, 8), (3, 7, 9)]
    acts_in_df = frame(
        [(actor, film) for film, cast in enumerate(casts) for actor in cast], ACTS_IN
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2), (9, 9, 1)]
    assert rows(network.communities(acts_in_df)) == expected
