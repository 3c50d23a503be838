"""Load ratings or predictions into the stored film graph, joining on title.

Input rows are (line_no, user_id, title, stars). A row matches every film with exactly that title,
and unmatched rows add neither an edge nor a user. Each stored row records the ``load`` that added
it, and `Store.apply` makes retries idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, xxhash64

from clickreel.graph.model import FilmGraph
from clickreel.operators.joins import lookup_join, matching
from clickreel.session import run_in_parallel
from clickreel.sources.dataset import SCHEMAS
from clickreel.storage.store import Commit, Store, Table

USERS = Table("users", "user_id bigint, load string")
RATED = Table(
    "rated",
    "edge_id bigint, user_id bigint, movie_id bigint, stars double, line_no bigint, load string",
)
MOVIES, PEOPLE, CREDITS = (
    Table(name, SCHEMAS[name]) for name in ("movies", "people", "credits")
)

EXISTING_GRAPH_LOAD = "existing_graph"


def import_films(commit: Commit, graph: FilmGraph) -> None:
    """Overwrite the stored films, people and credits with those from ``graph``."""
    run_in_parallel(
        commit.spark,
        lambda: commit.replace(MOVIES, graph.movies),
        lambda: commit.replace(PEOPLE, graph.people),
        lambda: commit.replace(CREDITS, graph.credits),
    )


def read_stored_graph(store: Store) -> FilmGraph:
    """Read the current snapshot of the graph, including edges from all loads."""
    snapshot = store.snapshot()
    if not snapshot.locate(MOVIES)[0]:
        raise FileNotFoundError(f"no films have been imported into {store.root}")
    return FilmGraph(
        *(snapshot.read(table) for table in (MOVIES, PEOPLE, CREDITS, RATED))
    )


def import_users(commit: Commit, rated_edges: DataFrame) -> None:
    """Import users from an external graph."""
    _add_missing_users(commit, rated_edges)


def import_graph(commit: Commit, rated_edges: DataFrame) -> None:
    """Import rating edges and users from an external graph."""
    edges = rated_edges.withColumns({"line_no": lit(None), "load": lit(commit.load)})
    run_in_parallel(
        commit.spark,
        lambda: commit.append(RATED, edges),
        lambda: import_users(commit, edges),
    )


def merge_user_vertices(commit: Commit, movies: DataFrame, scored: DataFrame) -> None:
    """Insert missing users that have at least one row matching a film title."""
    _add_missing_users(commit, matching(scored, movies, "title"))


def append_rating_edges(commit: Commit, movies: DataFrame, scored: DataFrame) -> None:
    """Append an edge per row and matching film, without deduplicating, and insert missing users.

    The ``unmatched_rows`` note counts this load's rows that matched no film title.
    """
    observation = Observation()
    is_matched = col("movie_id").isNotNull()
    edges = (
        lookup_join(scored, movies, "title", "left")
        .observe(observation, count_if(~is_matched).alias("unmatched"))
        .filter(is_matched)
        .withColumn("load", lit(commit.load))
        .withColumn("edge_id", xxhash64("load", "line_no", "movie_id"))
    )
    _add_missing_users(commit, commit.append(RATED, edges))
    commit.notes["unmatched_rows"] = observation.get["unmatched"]


def read_rows_for_load(store: Store, table: Table, load: str) -> DataFrame:
    """Return the users or edges added by the given load."""
    return store.read(table).filter(col("load") == load)


def _add_missing_users(commit: Commit, df: DataFrame) -> None:
    new_users = (
        df.select("user_id").distinct().join(commit.read(USERS), "user_id", "left_anti")
    )
    commit.append(USERS, new_users.withColumn("load", lit(commit.load)))
