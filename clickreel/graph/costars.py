"""Queries for frequent co-stars and the audiences of their films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    pmod,
    size,
    struct,
    transform,
)

from clickreel.graph.model import HIGH_RATING_THRESHOLD, FilmGraph
from clickreel.operators.joins import (
    symmetrize_pairs,
    lookup_join,
    matching,
    union_all,
    with_group_size,
)
from clickreel.operators.ranking import top_k
from clickreel.session import parallelism
from clickreel.storage.scratch import materialize

FREQUENT_COSTAR_THRESHOLD = 3
LARGE_CAST_THRESHOLD = 32
ACTORS_PER_BLOCK = 256

_PAIR_KEYS = ["actor_id", "costar_id"]


def find_costar_pairs(
    acts_in: DataFrame,
    min_shared: int,
    large_cast_threshold: int = LARGE_CAST_THRESHOLD,
    tile_actors: int = ACTORS_PER_BLOCK,
) -> DataFrame:
    """Find pairs of actors who share at least ``min_shared`` films.

    Returns (actor_id, costar_id, shared_movies), with each pair in both directions.

    Uses prefix filtering: a qualifying pair still shares a film after deferring each actor's
    ``min_shared - 1`` films with the largest casts. Candidate pairs are generated from the
    remaining credits, then checked against the deferred films. Any large casts that remain are
    paired in tiles spread across tasks. ``acts_in`` is scanned several times.
    """
    deferred_films = materialize(
        _select_large_cast_films(acts_in, min_shared - 1, large_cast_threshold)
    )
    eligible_actors = (
        acts_in.groupBy("actor_id").count().filter(col("count") >= min_shared)
    )
    prefix_credits = materialize(
        lookup_join(
            acts_in,
            eligible_actors.join(deferred_films, "actor_id", "left"),
            "actor_id",
        )
        .filter("aside IS NULL OR NOT array_contains(aside, movie_id)")
        .select("actor_id", "movie_id")
    )
    candidate_pairs = (
        build_cast_tiles(prefix_credits, tile_actors)
        .select(explode("actors").alias("actor_id"), "costars", "diagonal")
        .select("actor_id", explode("costars").alias("costar_id"), "diagonal")
        .filter(~col("diagonal") | (col("actor_id") < col("costar_id")))
        .groupBy(
            least(*_PAIR_KEYS).alias("actor_id"),
            greatest(*_PAIR_KEYS).alias("costar_id"),
        )
        .agg(count("*").alias("counted"))
    )
    return symmetrize_pairs(
        _add_deferred_film_counts(candidate_pairs, deferred_films, acts_in, min_shared),
        *_PAIR_KEYS,
    )


def build_cast_tiles(acts_in: DataFrame, tile_actors: int) -> DataFrame:
    """Split each cast into blocks of about ``tile_actors`` actors and pair the blocks.

    Returns one (actors, costars, diagonal) tile per block pair. Tiles are repartitioned before
    being exploded, because adaptive query execution would underestimate the work from their
    small size.
    """
    with_cast_size = with_group_size(acts_in, "movie_id", "cast").filter(
        col("cast") > 1
    )
    block_id = pmod(F.hash("actor_id"), ceil(col("cast") / tile_actors)).alias("block")
    blocks = with_cast_size.groupBy("movie_id", block_id).agg(
        collect_list("actor_id").alias("actors")
    )
    return (
        lookup_join(
            blocks, blocks.toDF("movie_id", "other_block", "costars"), "movie_id"
        )
        .filter(col("block") <= col("other_block"))
        .repartition(
            parallelism(acts_in.sparkSession), "movie_id", "block", "other_block"
        )
        .select(
            "actors", "costars", (col("block") == col("other_block")).alias("diagonal")
        )
    )


def _select_large_cast_films(
    acts_in: DataFrame, max_films: int, large_cast_threshold: int
) -> DataFrame:
    """Return (actor_id, aside) with each actor's top ``max_films`` large-cast films by size."""
    large_casts = (
        acts_in.groupBy("movie_id").count().filter(col("count") > large_cast_threshold)
    )
    large_cast_credits = lookup_join(acts_in, large_casts, "movie_id")
    top_credits = top_k(
        large_cast_credits, ["actor_id"], [desc("count"), "movie_id"], max_films
    )
    return top_credits.groupBy("actor_id").agg(collect_list("movie_id").alias("aside"))


def _add_deferred_film_counts(
    candidate_pairs: DataFrame,
    deferred_films: DataFrame,
    acts_in: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Add shared deferred films to each pair's count and keep pairs reaching ``min_shared``."""

    def build_credit_key(actor_column: str, movie_id: Column) -> Column:
        return struct(col(actor_column).alias("actor"), movie_id.alias("film"))

    actor_deferred, costar_deferred = (
        coalesce(name, array()) for name in ("aside", "costar_aside")
    )
    lookup_keys = concat(
        transform(
            actor_deferred, lambda movie_id: build_credit_key("costar_id", movie_id)
        ),
        transform(
            array_except(costar_deferred, actor_deferred),
            lambda movie_id: build_credit_key("actor_id", movie_id),
        ),
    )
    with_actor_deferred = lookup_join(
        candidate_pairs, deferred_films, "actor_id", "left"
    )
    candidate_credits = (
        lookup_join(
            with_actor_deferred,
            deferred_films.toDF("costar_id", "costar_aside"),
            "costar_id",
            "left",
        )
        .filter(
            col("counted") + size(actor_deferred) + size(costar_deferred) >= min_shared
        )
        .select(*_PAIR_KEYS, "counted", explode_outer(lookup_keys).alias("credit"))
    )
    credits = acts_in.select(
        build_credit_key("actor_id", col("movie_id")).alias("credit"), "movie_id"
    )
    return (
        lookup_join(candidate_credits, credits, "credit", "left")
        .groupBy(_PAIR_KEYS)
        .agg((F.max("counted") + count("movie_id")).alias("shared_movies"))
        .filter(col("shared_movies") >= min_shared)
    )


def frequent_costars(
    graph: FilmGraph,
    name: str | None = None,
    more_than: int = FREQUENT_COSTAR_THRESHOLD,
) -> DataFrame:
    """Return co-stars sharing more than ``more_than`` films, optionally filtered by actor name."""
    pairs = _find_frequent_pairs(graph, materialize(graph.acts_in()), name, more_than)
    with_names = graph.with_name(pairs, "costar")
    return with_names.select("actor_id", "costar_id", "costar_name", "shared_movies")


def movies_without_actor(graph: FilmGraph, pairs: DataFrame | None = None) -> DataFrame:
    """For each (actor_id, excluded_id) pair, return films with the first actor but not the second.

    ``pairs`` defaults to all frequent co-stars. A pair with an unknown actor produces no rows.
    """
    acts_in = materialize(graph.acts_in())
    if pairs is None:
        pairs = find_costar_pairs(acts_in, FREQUENT_COSTAR_THRESHOLD + 1).select(
            "actor_id", "costar_id"
        )
    else:
        matched_pairs = matching(
            pairs, acts_in.withColumnRenamed("actor_id", "excluded_id"), "excluded_id"
        )
        pairs = matched_pairs.select("actor_id", "excluded_id").distinct()
    pairs = pairs.toDF("actor_id", "excluded_id")
    films = _join_unshared_films(pairs, acts_in, "actor_id", "excluded_id")
    return graph.with_title(films).select(
        "actor_id", "excluded_id", "movie_id", "title"
    )


def answer_name_requests(graph: FilmGraph, requests: DataFrame) -> DataFrame:
    """Return the films that feature each request's actor but not its excluded actor.

    ``requests`` has columns (request_id, actor_name, excluded_name). A name matches every actor
    with that name, and each is reported separately. Name pairs are deduplicated, so repeated
    requests are computed only once.
    """
    actors = matching(
        graph.people.toDF("actor_id", "actor_name"), graph.acts_in(), "actor_id"
    )
    actors = materialize(actors)
    name_columns = ["actor_name", "excluded_name"]
    with_actor_ids = lookup_join(
        requests.select(name_columns).distinct(), actors, "actor_name"
    )
    excluded_actors = actors.toDF("excluded_id", "excluded_name")
    pairs = materialize(lookup_join(with_actor_ids, excluded_actors, "excluded_name"))
    results = lookup_join(
        movies_without_actor(graph, pairs), pairs, ["actor_id", "excluded_id"]
    )
    return lookup_join(requests, results, name_columns).select(
        "request_id", "actor_id", "excluded_id", "movie_id", "title"
    )


def costar_liked_movies(
    graph: FilmGraph,
    name: str | None = None,
    more_than: int = FREQUENT_COSTAR_THRESHOLD,
    stars_above: float = HIGH_RATING_THRESHOLD,
    distinct: bool = False,
) -> DataFrame:
    """Return highly rated films that feature an actor's frequent co-stars but not the actor.

    Produces one row per actor, co-star and rating edge, or one per actor and film if
    ``distinct`` is set.
    """
    acts_in = materialize(graph.acts_in())
    pairs = _find_frequent_pairs(graph, acts_in, name, more_than)
    films = graph.with_title(
        _join_unshared_films(pairs, acts_in, "costar_id", "actor_id")
    )
    high_ratings = graph.rated_above(stars_above)
    if distinct:
        return (
            matching(films, high_ratings, "movie_id")
            .select("actor_id", "movie_id", "title")
            .distinct()
        )
    edges = lookup_join(high_ratings, films, "movie_id")
    return edges.select("actor_id", "costar_id", "edge_id", "movie_id", "title")


def costar_untapped_audience(
    graph: FilmGraph,
    name: str | None = None,
    more_than: int = FREQUENT_COSTAR_THRESHOLD,
    stars_above: float = HIGH_RATING_THRESHOLD,
) -> DataFrame:
    """Return users who rated a frequent co-star's film highly but never rated the actor's films."""
    acts_in = materialize(graph.acts_in())
    pairs = _find_frequent_pairs(graph, acts_in, name, more_than)
    films = _join_unshared_films(pairs, acts_in, "costar_id", "actor_id").select(
        "actor_id", "movie_id"
    )
    high_ratings = (
        graph.rated_above(stars_above).select("user_id", "movie_id").distinct()
    )
    candidates = materialize(
        lookup_join(high_ratings, films.distinct(), "movie_id")
        .groupBy("actor_id", "user_id")
        .agg(count("*").alias("loved_movies"))
    )
    existing_audience = _find_existing_audience(candidates, acts_in, graph.rated)
    return candidates.join(existing_audience, ["actor_id", "user_id"], "left_anti")


def _find_existing_audience(
    candidates: DataFrame, acts_in: DataFrame, rating_edges: DataFrame
) -> DataFrame:
    """Return (actor_id, user_id) pairs where the user has rated one of the actor's films.

    The result covers every such pair in ``candidates`` and may include others. Each credit is
    joined to the smaller of the film's raters and the actor's candidates, which avoids fanning
    out a popular film's ratings across its entire cast.
    """
    ratings = rating_edges.select("user_id", "movie_id").distinct()
    rater_counts = ratings.groupBy("movie_id").agg(count("*").alias("raters"))
    candidate_counts = candidates.groupBy("actor_id").agg(count("*").alias("prospects"))
    credits = materialize(
        lookup_join(
            lookup_join(acts_in, candidate_counts, "actor_id"), rater_counts, "movie_id"
        ).select(
            "actor_id", "movie_id", (col("raters") <= col("prospects")).alias("by_film")
        )
    )
    matches_by_film = lookup_join(ratings, credits.filter("by_film"), "movie_id")
    candidate_credits = lookup_join(
        candidates, credits.filter("NOT by_film"), "actor_id"
    )
    matches_by_actor = lookup_join(
        candidate_credits, ratings, ["user_id", "movie_id"], "left_semi"
    )
    return (
        union_all(matches_by_film, matches_by_actor)
        .select("actor_id", "user_id")
        .distinct()
    )


def _find_frequent_pairs(
    graph: FilmGraph, acts_in: DataFrame, name: str | None, more_than: int
) -> DataFrame:
    """Find pairs of actors who share more than ``more_than`` films.

    If ``name`` is given, only the matching actors' credits are joined to the casts, so the cost
    is linear in the size of those casts.
    """
    if name is None:
        return find_costar_pairs(acts_in, more_than + 1)
    actor_credits = materialize(graph.named(acts_in, "actor_id", name))
    return (
        lookup_join(acts_in.toDF("costar_id", "movie_id"), actor_credits, "movie_id")
        .filter(col("actor_id") != col("costar_id"))
        .groupBy(_PAIR_KEYS)
        .agg(count("*").alias("shared_movies"))
        .filter(col("shared_movies") > more_than)
    )


def _join_unshared_films(
    pairs: DataFrame, acts_in: DataFrame, included_key: str, excluded_key: str
) -> DataFrame:
    """Join each pair to every ``movie_id`` with its included actor but not its excluded actor."""
    films = lookup_join(
        pairs, acts_in.withColumnRenamed("actor_id", included_key), included_key
    )
    excluded_credits = acts_in.withColumnRenamed("actor_id", excluded_key)
    return lookup_join(films, excluded_credits, [excluded_key, "movie_id"], "left_anti")
