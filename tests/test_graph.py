"""Test pattern queries, graph loading and network algorithms on synthetic graphs."""

import random
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from clickreel.graph import costars, fans, network
from clickreel.graph.model import FilmGraph
from clickreel.jobs import graph_load
from clickreel.sources.dataset import SCHEMAS
from tests.support import rows

ACTS_IN = "actor_id bigint, movie_id bigint"
SCORED_SCHEMA = "line_no bigint, user_id bigint, title string, stars double"


@pytest.fixture
def build(frame):
    def build_graph(acting, directing, ratings, movies=(), people=()):
        credits = [(*c, "ACTS_IN") for c in acting] + [
            (*c, "DIRECTED") for c in directing
        ]
        return FilmGraph(
            frame(movies, SCHEMAS["movies"]),
            frame(people, SCHEMAS["people"]),
            frame(credits, SCHEMAS["credits"]),
            frame(
                [(n, *rating) for n, rating in enumerate(ratings)],
                SCHEMAS["rated_edges"],
            ),
        )

    return build_graph


@pytest.fixture
def graph(build):
    filmographies = {1: [1, 2, 3, 4, 4], 2: [1, 2, 3, 4, 5, 6], 3: [1, 2, 3, 7]}
    ratings = {
        1: {1: 4.0, 2: 5.0, 5: 4.5},
        2: {5: 5.0, 7: 2.0},
        3: {1: 4.5, 3: 3.9},
        4: {6: 4.0},
    }
    return build(
        acting=[
            (actor, film) for actor, films in filmographies.items() for film in films
        ],
        directing=[(11, 1), (11, 2), (12, 5), (13, 3)],
        ratings=[
            (user, *rating) for user in ratings for rating in ratings[user].items()
        ],
        movies=[(film, f"Film {min(film, 6)}") for film in range(1, 8)],
        people=[
            (1, "Ana"),
            (2, "Bo"),
            (3, "Ana"),
            (11, "Dee"),
            (12, "Eli"),
            (13, "Eli"),
        ],
    )


def test_director_fans_filters_by_name(graph):
    assert rows(fans.director_fans(graph, "Dee"), "user_id") == [(1,), (1,), (3,)]
    assert rows(fans.director_fans(graph, "Dee", distinct=True), "user_id") == [
        (1,),
        (3,),
    ]
    assert rows(fans.director_repeat_fans(graph, "Dee")) == [(11, "Dee", 1, 2)]
    assert rows(fans.director_fans(graph, "Nobody")) == []


def test_directors_with_same_name_are_matched_separately(graph):
    fans_df = fans.director_fans(graph, "Eli", min_stars=3.0)
    assert rows(fans_df, "director_id", "user_id") == [(12, 1), (12, 2), (13, 3)]


def test_directors_with_fans_and_rated_titles(graph):
    assert rows(fans.directors_with_fans(graph)) == [
        (11, "Dee", 3, 2),
        (12, "Eli", 2, 2),
    ]
    assert rows(fans.rated_movie_titles(graph)) == [
        (f"Film {n}",) for n in (1, 2, 3, 5, 6)
    ]


def test_frequent_costars_threshold_is_exclusive(graph):
    assert rows(costars.frequent_costars(graph, "Ana")) == [(1, 2, "Bo", 4)]
    lower_threshold_df = costars.frequent_costars(graph, "Bo", more_than=2)
    assert rows(lower_threshold_df, "costar_id", "shared_movies") == [(1, 4), (3, 3)]


def test_costar_liked_movies_and_untapped_audience_for_named_actor(graph):
    assert rows(costars.costar_liked_movies(graph, "Ana"), "movie_id") == [(5,), (5,)]
    assert rows(costars.costar_liked_movies(graph, "Ana", distinct=True)) == [
        (1, 5, "Film 5")
    ]
    assert rows(costars.costar_untapped_audience(graph, "Ana")) == [(1, 2, 1)]


def test_movies_without_actor_requires_both_actors_to_exist(graph, frame):
    pairs_df = frame(
        [(2, 1), (2, 1), (2, 99), (99, 2)], "actor_id bigint, excluded_id bigint"
    )
    movies_df = costars.movies_without_actor(graph, pairs_df)
    assert rows(movies_df) == [(2, 1, 5, "Film 5"), (2, 1, 6, "Film 6")]


def test_load_fans_out_on_duplicate_titles_and_skips_unmatched_rows(
    graph, frame, store
):
    scored_df = frame(
        [(1, 9, "Film 6", 4.2), (2, 8, "film 6", 5.0), (3, 7, None, 5.0)], SCORED_SCHEMA
    )
    store.apply(graph_load.EXISTING_GRAPH_LOAD, graph_load.import_graph, graph.rated)
    for _ in range(2):
        store.apply("monday", graph_load.append_rating_edges, graph.movies, scored_df)
    edges_df = graph_load.read_rows_for_load(store, graph_load.RATED, "monday")
    assert rows(edges_df, "user_id", "movie_id", "stars") == [(9, 6, 4.2), (9, 7, 4.2)]
    assert store.note("unmatched_rows") == 2

    store.apply("tuesday", graph_load.append_rating_edges, graph.movies, scored_df)
    store.apply("users only", graph_load.merge_user_vertices, graph.movies, scored_df)
    assert (
        store.read(graph_load.RATED).select("edge_id").distinct().count() == 8 + 2 + 2
    )
    assert rows(store.read(graph_load.USERS), "user_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]


@pytest.mark.parametrize(("at_least", "large_cast"), [(1, 4), (2, 0), (4, 6)])
def test_large_cast_skew_handling_preserves_all_pairs(frame, at_least, large_cast):
    rng = random.Random(6)
    casts = [
        rng.sample(range(25), size) for size in [25, 20, 20, 12, 8, 8, 7] + [4] * 30
    ]
    pair_counts = Counter(pair for cast in casts for pair in permutations(cast, 2))
    acts_in_df = frame(
        [(actor, film) for film, cast in enumerate(casts) for actor in cast], ACTS_IN
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    )
    assert (
        rows(costars.find_costar_pairs(acts_in_df, at_least, large_cast, tile_actors=5))
        == expected
    )


def test_large_cast_pairs_are_distributed_across_partitions(spark):
    cast_df = spark.range(5_000).selectExpr("id AS actor_id", "7 AS movie_id")
    tile_sizes_df = costars.build_cast_tiles(cast_df, 256).selectExpr(
        "spark_partition_id() AS task", "size(actors) * size(costars) AS pairs"
    )
    pairs_per_task = [
        pairs for _, pairs in tile_sizes_df.groupBy("task").sum("pairs").collect()
    ]
    assert max(pairs_per_task) < sum(pairs_per_task) / 4


def test_frequent_costars_for_named_actor_avoids_full_self_join(spark, build):
    """Self-joining these six casts would produce 15 billion rows, even with three excluded."""
    large_casts_df = spark.range(600_000).selectExpr("id DIV 6", "id % 6", "'ACTS_IN'")
    base_graph = build([], [], [], people=[(5, "Ana")])
    costars_df = costars.frequent_costars(
        replace(base_graph, credits=base_graph.credits.union(large_casts_df)), "Ana"
    )
    assert rows(costars_df.groupBy("actor_id", "shared_movies").count()) == [
        (5, 6, 99_999)
    ]


def test_costar_pairs_avoid_self_join_on_three_largest_casts(spark, frame):
    """Self-joining these three casts would produce 30 billion rows."""
    large_casts_df = spark.range(300_000).selectExpr(
        "id DIV 3 AS actor_id", "id % 3 AS movie_id"
    )
    acts_in_df = large_casts_df.union(frame([(5, 9), (6, 9)], ACTS_IN))
    assert rows(costars.find_costar_pairs(acts_in_df, 4)) == [(5, 6, 4), (6, 5, 4)]


def test_fan_queries_avoid_director_rater_join_explosion(spark, build):
    """Joining this film's directors and raters would produce 10 billion rows."""
    ids_df = spark.range(100_000)
    base_graph = build([], [(5, 1)], [(7, 1, 5.0), (-1, 1, 5.0)])
    graph = replace(
        base_graph,
        credits=base_graph.credits.union(ids_df.selectExpr("id", "0", "'DIRECTED'")),
        rated=base_graph.rated.union(ids_df.selectExpr("id + 2", "id", "0", "5.0")),
    )
    assert rows(fans.director_repeat_fans(graph)) == [(5, None, 7, 2)]
    counts_df = fans.directors_with_fans(graph).groupBy("high_ratings", "fans").count()
    assert rows(counts_df) == [(100_000, 100_000, 99_999), (100_002, 100_001, 1)]


def test_long_chain_is_one_connected_component(spark):
    chain_df = spark.range(4_000).selectExpr(
        "(id + 1) DIV 2 AS actor_id", "id DIV 2 AS movie_id"
    )
    assert rows(network.components(chain_df)) == [
        (actor, 0, 2_001) for actor in range(2_001)
    ]


def test_separation_traverses_entire_chain(spark):
    chain_df = spark.range(24).selectExpr(
        "(id + 1) DIV 2 AS actor_id", "id DIV 2 AS movie_id"
    )
    expected = [(0, 0, None)] + [(actor, actor, actor - 1) for actor in range(1, 13)]
    assert rows(network.separation(chain_df, centre=0)) == expected


def test_separation_from_given_source_actor(frame):
    casts = [[1, 5], [1, 3], [5, 4], [3, 4], [4, 2], [8, 9]]
    acts_in_df = frame(
        [(actor, film) for film, cast in enumerate(casts) for actor in cast], ACTS_IN
    )
    assert rows(network.separation(acts_in_df, centre=2)) == [
        (1, 3, 3),
        (2, 0, None),
        (3, 2, 4),
        (4, 1, 2),
        (5, 2, 4),
        (8, None, None),
        (9, None, None),
    ]
