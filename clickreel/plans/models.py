"""Train, evaluate and apply matrix factorization models. Every query saves the model it uses."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickreel.jobs import films
from clickreel.jobs.film_batch import FilmInputs, run_film_batch
from clickreel.operators import ratings as rating_ops
from clickreel.operators.ratings import side, split_ratings
from clickreel.plans import inputs
from clickreel.recommender import evaluation, implicit, lists
from clickreel.recommender.fold_in import flag_established_users
from clickreel.recommender.model import (
    DEFAULT_SETTINGS,
    AlsSettings,
    RatingModel,
    predict_ratings,
    load_factors,
)
from clickreel.recommender.search import NEARLY_EXACT
from clickreel.recommender.segments import cluster_users
from clickreel.session import run_in_parallel
from clickreel.sinks.exports import ExportFormat, read_predictions
from clickreel.sources.dataset import read_for_parsing
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Store

TUNING_SPLIT = {"fitting": 0.64, "validation": 0.16, "test": 0.2}
TUNING_GRID = tuple(
    AlsSettings(rank=rank, regularisation=regularisation)
    for rank in (5, 10, 20)
    for regularisation in (0.01, 0.1)
)
LAST_TRAINING = date(2022, 10, 1)


class TrainingResult(NamedTuple):
    """A saved model and its train/test split of the ratings."""

    model: RatingModel
    split: DataFrame

    @property
    def train(self) -> DataFrame:
        """The ratings used to train the model."""
        return side(self.split, "train")

    @property
    def test(self) -> DataFrame:
        """The held-out ratings."""
        return side(self.split, "test")


def fit_on_training_rows(store: Store, data_dir: str) -> TrainingResult:
    """Split the ratings 80/20, fit the default model on the training set and save it."""
    ratings = inputs.ratings(store.spark, data_dir).drop("raw_line", "day")
    split_df = materialize(split_ratings(ratings))
    store.apply("model", films.train_model, side(split_df, "train"))
    return TrainingResult(RatingModel.load(store), split_df)


def film_ratings_batch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the full film batch job on its four text files and report the size of each output."""
    names = ("catalog_lines", "canonical_lines", "rating_lines", "pair_lines")
    files = run_in_parallel(
        spark, *[partial(inputs.text_file, spark, data_dir, n) for n in names]
    )
    graph = inputs.graph(spark, data_dir)
    store = inputs.store(spark, data_dir, out)
    return run_film_batch(store, FilmInputs(*files, graph.movies, graph.rated))


def train_rating_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a model on the ratings file with a 20% holdout, and return its factors."""
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "ratings", films.add_ratings, inputs.text_file(spark, data_dir, "rating_lines")
    )
    store.apply("model", films.train_model, settings=settings)
    return load_factors(store)


def evaluate_rating_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare the model's training and test error with a constant baseline."""
    result = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir)
    return evaluation.evaluate_model(*result)


def compare_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return actual and predicted ratings on the test set for error analysis."""
    result = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir)
    test_df = result.test.select("line_no", "user_id", "item_id", "rating")
    return evaluation.compare_predictions(result.model, test_df)


def evaluate_film_ranking(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute top-10 ranking metrics per user against the held-out films they rated highly."""
    result = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir)
    return evaluation.ranking_metrics(result.model, result.train, result.test)


def tune_rating_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tune rank and regularisation on a validation set; refit, save and test the best model."""
    ratings = inputs.ratings(spark, data_dir).select("user_id", "item_id", "rating")
    split_df = materialize(split_ratings(ratings, TUNING_SPLIT))
    trials = evaluation.run_trials(split_df, TUNING_GRID)
    best = evaluation.best_trial(trials)
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "model",
        films.train_model,
        side(split_df, "fitting", "validation"),
        best.settings,
    )
    predictions = evaluation.compare_predictions(
        RatingModel.load(store), side(split_df, "test")
    )
    return evaluation.tuning_report(trials, evaluation.rating_rmse(predictions))


def recommend_films(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Export the top 10 films, with titles, for each of the given users (default: all users)."""
    store = inputs.store(spark, data_dir, out)
    result, titles = run_in_parallel(
        spark,
        lambda: fit_on_training_rows(store, data_dir),
        lambda: materialize(inputs.titles(spark, data_dir)),
    )
    store.refresh(films.recommend_films, result.model, titles, users)
    return store.read(films.RECOMMENDATIONS)


def user_reports_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Report each user's top 10 films and a sample of their actual ratings.

    The model is saved once and reused. ``users`` defaults to the users in the scoring pairs file.
    """
    store = inputs.store(spark, data_dir, out)
    read_lines = partial(read_for_parsing, spark, data_dir)

    def train_model() -> None:
        store.apply("ratings", films.add_ratings, read_lines("rating_lines"))
        store.apply("model", films.train_model)

    def reconcile_titles() -> None:
        catalog = read_lines("catalog_lines")
        canonical = read_lines("canonical_lines")
        store.apply("titles", films.reconcile_titles, catalog, canonical)

    run_in_parallel(spark, train_model, reconcile_titles)
    report_store = Store(spark, f"{store.root}/{films.USER_REPORTS}")
    target_users = (
        inputs.read_scoring_pairs(spark, data_dir) if users is None else users
    )
    report_store.refresh(films.report_on_users, Store(spark, store.root), target_users)
    return films.user_reports(report_store)


def recommend_unseen_films(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the top 10 films for each user, excluding films they have already rated."""
    model, split_df = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir)
    return lists.recommend_items(model, exclude=split_df)


def approx_film_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Approximate each user's top 10 films by pruning candidates unlikely to rank highly."""
    model = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir).model
    return lists.recommend_items(model, reach=NEARLY_EXACT)


def film_target_audience(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each film's top 10 users by predicted rating, excluding users who have rated it."""
    result = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir)
    return lists.target_audience(*result)


def similar_films_by_factors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the 10 most similar films for each film, based on item factors."""
    result = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir)
    return lists.similar_items(result.model)


def user_taste_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by their latent factors."""
    return cluster_users(
        fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir).model
    )


def score_rating_pairs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    user_first: bool = True,
    fmt: ExportFormat = "text",
) -> DataFrame:
    """Score the pairs file with the saved model, and export the predictions."""
    store = inputs.store(spark, data_dir, out)
    lines = inputs.text_file(spark, data_dir, "pair_lines")
    model = fit_on_training_rows(store, data_dir).model
    store.apply("predictions", films.score_pairs, model, lines, user_first, fmt)
    return store.read(films.PREDICTIONS)


def export_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export batch predictions to text files and read them back as a downstream consumer would."""
    store = inputs.store(spark, data_dir, out)
    score_rating_pairs(spark, data_dir, store.root)
    return read_predictions(spark, store.note(films.PREDICTION_EXPORT))


def sample_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the 5% sample of batch predictions, with titles, that a graph load tries to insert."""
    model = fit_on_training_rows(inputs.store(spark, data_dir, out), data_dir).model
    predictions = predict_ratings(model, inputs.read_scoring_pairs(spark, data_dir))
    return rating_ops.sample_predictions(predictions, inputs.titles(spark, data_dir))


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = LAST_TRAINING,
) -> DataFrame:
    """Train on users with ratings before ``cutoff``, then fold in new users without retraining."""
    ratings = inputs.ratings(spark, data_dir).select(
        "user_id", "item_id", "rating", "day"
    )
    flagged_df = materialize(
        flag_established_users(materialize(ratings), cutoff).drop("day")
    )
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "model", films.train_model, flagged_df.filter("established"), given=cutoff
    )
    store.apply("newcomers", films.add_newcomers, flagged_df.filter("NOT established"))
    return store.read(films.NEWCOMERS).withColumnRenamed(
        "training_rows", "used_ratings"
    )


def implicit_page_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recommend 10 unseen pages per client, training on all views except the latest delivery."""
    history = inputs.views(spark, data_dir).filter(
        ~inputs.is_latest_delivery(spark, data_dir)
    )
    store = inputs.store(spark, data_dir, out)
    store.apply("page_model", implicit.train_page_model, history)
    return implicit.recommend_new_pages(store)
