"""Load and query the film graph. Passing ``name`` filters a query to all people with that name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from clickreel.graph import costars, fans, network, walks
from clickreel.jobs import graph_load
from clickreel.jobs.film_batch import PREDICTED_EDGES, load_predictions
from clickreel.jobs.graph_load import (
    EXISTING_GRAPH_LOAD,
    RATED,
    USERS,
    read_rows_for_load,
)
from clickreel.jobs.graph_questions import answer_questions, read_stored_answer
from clickreel.operators.joins import lookup_join, union_all
from clickreel.operators.ratings import to_titled_ratings
from clickreel.plans import inputs
from clickreel.plans.models import fit_on_training_rows
from clickreel.recommender.model import predict_ratings
from clickreel.session import run_in_parallel
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Store

# Grouping keys and aggregate expression used to summarize each graph query's result.
_DIGESTS = {
    "director_fans": (["director_id AS person_id", "user_id"], "count(*)"),
    "director_repeat_fans": (
        ["director_id AS person_id", "user_id"],
        "sum(liked_movies)",
    ),
    "costar_liked_movies": (["actor_id AS person_id", "movie_id"], "count(*)"),
    "costar_untapped_audience": (
        ["actor_id AS person_id", "user_id"],
        "sum(loved_movies)",
    ),
    "directors_with_fans": (["director_id AS person_id"], "sum(high_ratings)"),
    "rated_movie_titles": (["title"], "bigint(NULL)"),
}


def merge_user_vertices(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert missing vertices for users who rated at least one film in the graph."""
    store = inputs.store(spark, data_dir, out)
    graph = inputs.graph(spark, data_dir)
    store.apply(EXISTING_GRAPH_LOAD, graph_load.import_users, graph.rated)
    store.apply(
        "raters",
        graph_load.merge_user_vertices,
        graph.movies,
        _load_titled_ratings(spark, data_dir),
    )
    return store.read(USERS).select(
        "user_id", (col("load") != EXISTING_GRAPH_LOAD).alias("is_new")
    )


def append_rating_edges(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append observed ratings to the graph as edges, matching films by resolved title."""
    store = inputs.store(spark, data_dir, out)
    graph = inputs.graph(spark, data_dir)
    store.apply(EXISTING_GRAPH_LOAD, graph_load.import_graph, graph.rated)
    store.apply(
        "real_edges",
        graph_load.append_rating_edges,
        graph.movies,
        _load_titled_ratings(spark, data_dir),
    )
    is_new = (col("load") != EXISTING_GRAPH_LOAD).alias("is_new")
    return store.read(RATED).select("user_id", "movie_id", "stars", is_new)


def load_predictions_into_graph(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a 5% sample of the batch predictions into the graph and return the new edges."""
    store = _load_predicted_edges(inputs.store(spark, data_dir, out), data_dir)
    edges = inputs.graph(spark, data_dir).with_title(
        read_rows_for_load(store, RATED, PREDICTED_EDGES)
    )
    users = store.read(USERS).select(
        "user_id", (col("load") != EXISTING_GRAPH_LOAD).alias("new_user")
    )
    return lookup_join(edges, users, "user_id").select(
        "line_no", "movie_id", "user_id", "title", "stars", "new_user"
    )


def predicted_director_fans(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load predictions into the graph and find the fans each director gains from them."""
    store = _load_predicted_edges(inputs.store(spark, data_dir, out), data_dir)
    base_graph = replace(
        inputs.graph(spark, data_dir),
        rated=read_rows_for_load(store, RATED, EXISTING_GRAPH_LOAD),
    )
    return fans.compute_fan_changes(
        base_graph, read_rows_for_load(store, RATED, PREDICTED_EDGES)
    )


def query_loaded_graph(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load predictions, run six queries against the stored graph and store the results.

    Returns the union of the new edges and a summary of each result, labeled by ``question``.
    """
    ingest_store = inputs.store(spark, data_dir, out)
    run_in_parallel(
        spark,
        lambda: _load_predicted_edges(ingest_store, data_dir),
        lambda: ingest_store.apply(
            "films", graph_load.import_films, inputs.graph(spark, data_dir)
        ),
    )
    store = Store(spark, ingest_store.root)
    store.refresh(answer_questions, _DIGESTS)
    results = {"new_edges": read_rows_for_load(store, RATED, PREDICTED_EDGES)}
    for query_name, (group_keys, agg_expr) in _DIGESTS.items():
        grouped = read_stored_answer(store, query_name).groupBy(*map(expr, group_keys))
        results[query_name] = grouped.agg(expr(agg_expr).alias("matches"))
    combined = union_all(
        *[df.withColumn("question", lit(name)) for name, df in results.items()]
    )
    columns = (
        "question",
        "person_id",
        "user_id",
        "movie_id",
        "title",
        "stars",
        "matches",
    )
    return combined.select(*columns)


def director_fans(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return all ratings of 4.0 or above for each director's films."""
    return fans.director_fans(inputs.graph(spark, data_dir), name)


def director_repeat_fans(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """For each director, return the users who rated more than one of their films 4.0 or above."""
    return fans.director_repeat_fans(inputs.graph(spark, data_dir), name)


def directors_with_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high ratings and distinct fans for each director with at least one fan."""
    return fans.directors_with_fans(inputs.graph(spark, data_dir))


def director_fan_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten unrated films to each repeat fan, from directors they like."""
    return fans.director_fan_suggestions(inputs.graph(spark, data_dir))


def rated_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles of films with at least one rating."""
    return fans.rated_movie_titles(inputs.graph(spark, data_dir))


def approx_actor_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each actor, estimate the number of distinct users who rated any of their films."""
    return fans.actor_audience(inputs.graph(spark, data_dir))


def frequent_costars(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return each actor's co-stars with more than three shared films."""
    return costars.frequent_costars(inputs.graph(spark, data_dir), name)


def costar_liked_movies(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """For each actor, return highly rated films featuring a frequent co-star but not the actor."""
    return costars.costar_liked_movies(inputs.graph(spark, data_dir), name)


def costar_untapped_audience(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Find users who rated a frequent co-star's films highly but never rated the actor's films."""
    return costars.costar_untapped_audience(inputs.graph(spark, data_dir), name)


def movies_without_actor(
    spark: SparkSession, data_dir: str, pairs: DataFrame | None = None
) -> DataFrame:
    """Return films with actor_id but not excluded_id for each pair (default: frequent co-stars)."""
    return costars.movies_without_actor(inputs.graph(spark, data_dir), pairs)


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star network."""
    return network.components(inputs.graph(spark, data_dir).acts_in())


def costar_separation(
    spark: SparkSession, data_dir: str, centre: int | None = None
) -> DataFrame:
    """Compute degrees of separation from ``centre`` (default: the actor with the most films)."""
    return network.separation(inputs.graph(spark, data_dir).acts_in(), centre)


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's weighted PageRank in the co-star network."""
    return network.influence(inputs.graph(spark, data_dir).acts_in())


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of recurring co-stars using label propagation."""
    return network.communities(inputs.graph(spark, data_dir).acts_in())


def graph_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated films per user using random walks over ratings, casts and directors."""
    return walks.walk_recommendations(inputs.graph(spark, data_dir))


def _load_titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = inputs.ratings(spark, data_dir)
    titles = inputs.titles(spark, data_dir)
    return to_titled_ratings(ratings, titles, "rating")


def _load_predicted_edges(store: Store, data_dir: str) -> Store:
    spark = store.spark
    graph = inputs.graph(store.spark, data_dir)
    training_result, titles, _ = run_in_parallel(
        spark,
        lambda: fit_on_training_rows(store, data_dir),
        lambda: materialize(inputs.titles(spark, data_dir)),
        lambda: store.apply(EXISTING_GRAPH_LOAD, graph_load.import_graph, graph.rated),
    )
    predictions = predict_ratings(
        training_result.model, inputs.read_scoring_pairs(spark, data_dir)
    )
    load_predictions(store, predictions, titles, graph.movies)
    return store
