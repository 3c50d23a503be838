"""Run named queries against the latest snapshot of the stored film graph."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from clickreel.graph import costars, fans
from clickreel.jobs.graph_load import read_stored_graph
from clickreel.session import run_in_parallel
from clickreel.storage.store import Commit, Store, Table

# Each query takes a graph; those with a ``name`` parameter can filter by person name.
QUESTIONS: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        fans.director_fans,
        fans.director_repeat_fans,
        fans.directors_with_fans,
        fans.director_fan_suggestions,
        fans.rated_movie_titles,
        costars.frequent_costars,
        costars.costar_liked_movies,
        costars.costar_untapped_audience,
        costars.movies_without_actor,
    )
}


def answer_questions(commit: Commit, questions: Iterable[str]) -> None:
    """Run each named query and overwrite the table of the same name with its full result."""
    graph = read_stored_graph(commit.store)

    def run_query(query_name: str) -> None:
        result = QUESTIONS[query_name](graph)
        commit.notes[f"{query_name}_schema"] = schema = ", ".join(
            map(" ".join, result.dtypes)
        )
        commit.replace(Table(query_name, schema), result)

    run_in_parallel(
        commit.spark, *[partial(run_query, query_name) for query_name in questions]
    )


def read_stored_answer(store: Store, query_name: str) -> DataFrame:
    """Read the latest result that `answer_questions` stored for a query."""
    return store.read(Table(query_name, store.note(f"{query_name}_schema")))
