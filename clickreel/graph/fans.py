"""Queries for director fans and actor audiences, based on user ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from clickreel.graph.filmographies import FAN_KEYS, Filmographies
from clickreel.graph.model import HIGH_RATING_THRESHOLD, FilmGraph, has_min_stars
from clickreel.operators.joins import lookup_join, matching, union_all
from clickreel.operators.ranking import number_rows, top_k
from clickreel.operators.sketches import distinct_sketch
from clickreel.storage.scratch import materialize

REPEAT_FAN_MIN_MOVIES = 2


def director_fans(
    graph: FilmGraph,
    name: str | None = None,
    min_stars: float = HIGH_RATING_THRESHOLD,
    distinct: bool = False,
) -> DataFrame:
    """Return one row per director and high rating, or per director and fan if ``distinct``."""
    films = graph.with_name(graph.directed(name), "director")
    fans = lookup_join(graph.rated_at_least(min_stars), films, "movie_id")
    if distinct:
        return fans.select("director_id", "director_name", "user_id").distinct()
    return fans.select("director_id", "director_name", "edge_id", "user_id", "movie_id")


def director_repeat_fans(
    graph: FilmGraph,
    name: str | None = None,
    min_stars: float = HIGH_RATING_THRESHOLD,
    min_movies: int = REPEAT_FAN_MIN_MOVIES,
) -> DataFrame:
    """Return users who gave high ratings to ``min_movies`` or more distinct films by a director."""
    if min_movies < REPEAT_FAN_MIN_MOVIES:
        raise ValueError(
            "a repeat fan likes at least two films; use director_fans for one"
        )
    high_ratings = (
        graph.rated_at_least(min_stars).select("user_id", "movie_id").distinct()
    )
    fans = (
        Filmographies.of(graph.directed(name))
        .join(high_ratings)
        .groupBy(FAN_KEYS)
        .agg(count("*").alias("liked_movies"))
        .filter(col("liked_movies") >= min_movies)
    )
    with_names = graph.with_name(fans, "director")
    return with_names.select("director_id", "director_name", "user_id", "liked_movies")


def directors_with_fans(
    graph: FilmGraph, min_stars: float = HIGH_RATING_THRESHOLD
) -> DataFrame:
    """Count high ratings and distinct fans for each director with at least one high rating."""
    high_ratings = (
        graph.rated_at_least(min_stars).groupBy("user_id", "movie_id").count()
    )
    filmographies = Filmographies.of(graph.directed())
    film_counts = high_ratings.groupBy("movie_id").agg(
        F.sum("count").alias("high_ratings"), count("*").alias("fans")
    )
    director_film_counts = lookup_join(
        filmographies.films, film_counts, "movie_id"
    ).withColumn("fans", when(col("aside"), col("fans")))
    # A deferred film's fans are pre-aggregated, so only the other fans are counted individually.
    is_other_fan = ~bool_or("aside")
    other_fans = (
        filmographies.join(high_ratings)
        .groupBy(FAN_KEYS)
        .agg(when(is_other_fan, 1).alias("fans"))
    )
    director_counts = (
        union_all(director_film_counts, other_fans)
        .groupBy("director_id")
        .agg(F.sum("high_ratings").alias("high_ratings"), F.sum("fans").alias("fans"))
    )
    with_names = graph.with_name(director_counts, "director")
    return with_names.select("director_id", "director_name", "high_ratings", "fans")


def rated_movie_titles(graph: FilmGraph) -> DataFrame:
    """Return the distinct titles of films with at least one rating edge."""
    return matching(graph.movies, graph.rated, "movie_id").select("title").distinct()


def director_fan_suggestions(graph: FilmGraph, n: int = 10) -> DataFrame:
    """Recommend up to ``n`` unrated films per user, ranked by liked films from the same director.

    Only a director's first ``n`` unrated films can reach a fan's top ``n``, and they fall within
    the first ``n + rated`` positions, where ``rated`` counts the director's films that the fan has
    rated. Joining only those positions avoids joining each fan to an entire filmography.
    """
    directed = materialize(graph.directed())
    films = number_rows(directed, ["director_id"], ["movie_id"], "position")
    rated_films = graph.rated.groupBy("user_id", "movie_id").agg(
        bool_or(has_min_stars()).alias("liked")
    )
    candidate_positions = (
        Filmographies.of(directed)
        .join(rated_films)
        .groupBy(FAN_KEYS)
        .agg(count_if("liked").alias("strength"), count("*").alias("rated"))
        .filter(col("strength") >= REPEAT_FAN_MIN_MOVIES)
        .withColumn("position", explode(sequence(lit(1), col("rated") + n)))
    )
    candidates = (
        lookup_join(candidate_positions, films, ["director_id", "position"])
        .groupBy("user_id", "movie_id")
        .agg(F.max("strength").alias("strength"))
        .join(rated_films, ["user_id", "movie_id"], "left_anti")
    )
    ranked = top_k(candidates, ["user_id"], [desc("strength"), "movie_id"], n)
    return ranked.select("user_id", "place", "movie_id", "strength")


def compute_fan_changes(previous_graph: FilmGraph, new_edges: DataFrame) -> DataFrame:
    """Return the previous and current fan status of each director-user pair with a new edge."""
    films = materialize(previous_graph.directed())
    new_edge_stats = materialize(
        lookup_join(new_edges, films, "movie_id")
        .groupBy(FAN_KEYS)
        .agg(count("*").alias("new_edges"), F.max("stars").alias("best_stars"))
    )
    previous_high_ratings = matching(
        previous_graph.rated_at_least(), new_edges, "user_id"
    )
    previous_high_ratings = previous_high_ratings.select(
        "user_id", "movie_id"
    ).distinct()
    previous_fans = (
        Filmographies.of(films)
        .join(previous_high_ratings, new_edge_stats)
        .select(FAN_KEYS)
        .distinct()
    )
    return (
        new_edge_stats.join(
            previous_fans.withColumn("was_fan", lit(True)), FAN_KEYS, "left"
        )
        .fillna(False, "was_fan")
        .withColumn(
            "is_fan", col("was_fan") | (col("best_stars") >= HIGH_RATING_THRESHOLD)
        )
    )


def actor_audience(graph: FilmGraph) -> DataFrame:
    """Return each actor's number of rated films and approximate distinct count of raters.

    Raters are pre-aggregated into one HyperLogLog sketch per film, so each credit joins to a
    single row instead of every rating.
    """
    film_sketches = graph.rated.groupBy("movie_id").agg(
        distinct_sketch("user_id").alias("raters")
    )
    return (
        lookup_join(graph.acts_in(), film_sketches, "movie_id")
        .groupBy("actor_id")
        .agg(
            count("*").alias("rated_movies"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("audience"),
        )
    )
