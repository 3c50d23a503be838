"""End-to-end film job: build titles, model, recommendations, scores and edges from four files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from clickreel.jobs import films, graph_load
from clickreel.operators.joins import union_all
from clickreel.operators.ratings import sample_predictions
from clickreel.recommender.evaluation import rating_rmse
from clickreel.recommender.model import (
    DEFAULT_SETTINGS,
    ITEM_FACTORS,
    USER_FACTORS,
    AlsSettings,
    RatingModel,
)
from clickreel.session import run_in_parallel
from clickreel.storage.store import Store

PREDICTED_EDGES = "predicted_edges"


@dataclass(frozen=True)
class FilmInputs:
    """Raw lines from the four input files, plus the existing graph's films and rating edges."""

    catalog_lines: DataFrame
    canonical_lines: DataFrame
    rating_lines: DataFrame
    pair_lines: DataFrame
    movies: DataFrame
    rated_edges: DataFrame


def run_film_batch(
    store: Store, inputs: FilmInputs, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write all outputs from a single train/test split and model, and return a summary report.

    Each output is committed separately, so a rerun on the same store skips completed steps.
    Independent steps run in parallel.
    """

    def train_model() -> None:
        store.apply("ratings", films.add_ratings, inputs.rating_lines)
        store.apply("model", films.train_model, settings=settings)

    def reconcile_titles() -> None:
        store.apply(
            "titles",
            films.reconcile_titles,
            inputs.catalog_lines,
            inputs.canonical_lines,
        )

    def import_graph() -> None:
        store.apply(
            graph_load.EXISTING_GRAPH_LOAD, graph_load.import_graph, inputs.rated_edges
        )

    run_in_parallel(store.spark, train_model, reconcile_titles, import_graph)
    model = RatingModel.load(store)
    titles = store.read(films.TITLES)
    test = store.read(films.TEST_RATINGS)
    ratings = union_all(store.read(films.TRAIN_RATINGS), test)

    def score_and_load_pairs() -> None:
        store.apply("predictions", films.score_pairs, model, inputs.pair_lines)
        load_predictions(store, store.read(films.PREDICTIONS), titles, inputs.movies)

    run_in_parallel(
        store.spark,
        score_and_load_pairs,
        lambda: store.apply("recommendations", films.recommend_films, model, titles),
        lambda: store.apply("rating_samples", films.sample_ratings, ratings, titles),
        lambda: store.apply("evaluation", films.evaluate, model, test),
    )
    return build_report(store)


def load_predictions(
    store: Store, predictions: DataFrame, titles: DataFrame, movies: DataFrame
) -> None:
    """Idempotently load a sample of the predictions into the graph as users and rating edges."""
    sample = sample_predictions(predictions, titles)
    store.apply(PREDICTED_EDGES, graph_load.append_rating_edges, movies, sample)


def build_report(store: Store) -> DataFrame:
    """Return the row count of each stored output, plus the evaluation RMSE."""
    tables = (
        films.TITLES,
        USER_FACTORS,
        ITEM_FACTORS,
        films.RECOMMENDATIONS,
        films.RATING_SAMPLES,
        films.PREDICTIONS,
    )
    outputs = {table.name: store.read(table) for table in tables}
    outputs["new_edges"] = graph_load.read_rows_for_load(
        store, graph_load.RATED, PREDICTED_EDGES
    )
    outputs["new_users"] = graph_load.read_rows_for_load(
        store, graph_load.USERS, PREDICTED_EDGES
    )
    metrics = {
        name: df.agg(count("*").alias("row_count")) for name, df in outputs.items()
    }
    metrics["evaluation"] = rating_rmse(store.read(films.EVALUATION)).toDF(
        "row_count", "rmse"
    )
    return union_all(
        *[
            df.select(lit(name).alias("output_name"), "*")
            for name, df in metrics.items()
        ]
    )
