"""Film pipeline steps, from raw lines to stored titles, models and scores.

Each step is a load for `Store.apply`, so its tables, exports and quarantined lines are committed
atomically. Raw input is (line_no, raw_line) rows, as read by `clickreel.sources.text_files`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from clickreel.functions.sampling import DEFAULT_SEED
from clickreel.operators import ratings as rating_ops
from clickreel.operators import titles as title_ops
from clickreel.operators.joins import lookup_join, union_all
from clickreel.recommender.evaluation import compare_predictions
from clickreel.recommender.fold_in import fold_in_users
from clickreel.recommender.lists import recommend_items
from clickreel.recommender.model import (
    DEFAULT_SETTINGS,
    USER_FACTORS,
    AlsSettings,
    RatingModel,
    predict_ratings,
    train_als,
)
from clickreel.session import run_in_parallel
from clickreel.sinks.exports import (
    ExportFormat,
    export_predictions,
    export_title_scores,
)
from clickreel.sources import film_lines
from clickreel.sources.validation import (
    OnError,
    accepted,
    enforce_error_policy,
    get_rejected_rows,
)
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Commit, Store, Table

QUARANTINE = Table(
    "quarantine", "source_name string, line_no bigint, raw_line string, reason string"
)
CATALOG = Table(
    "catalog",
    "line_no bigint, item_id bigint, release_year bigint, title string, title_key string, "
    "full_title string, full_key string",
)
CANONICAL_INDEX = Table(
    "canonical_index",
    "release_year bigint, title_key string, candidates bigint, title string",
)
TITLES = Table(
    "titles",
    "item_id bigint, release_year bigint, title string, candidates bigint, matched boolean",
)
TRAIN_RATINGS = Table(
    "train_ratings",
    "line_no bigint, user_id bigint, item_id bigint, rating double, split_name string",
)
TEST_RATINGS = Table("test_ratings", TRAIN_RATINGS.schema)
RECOMMENDATIONS = Table(
    "recommendations",
    "user_id bigint, place int, item_id bigint, title string, score double",
)
RATING_SAMPLES = Table(
    "rating_samples",
    "user_id bigint, place int, item_id bigint, title string, rating double",
)
EVALUATION = Table(
    "evaluation",
    "line_no bigint, user_id bigint, item_id bigint, rating double, prediction double, "
    "residual double",
)
PREDICTIONS = Table(
    "predictions", "line_no bigint, user_id bigint, item_id bigint, prediction double"
)
NEWCOMERS = Table(
    "newcomers",
    "user_id bigint, training_rows bigint, factors array<float>, fit_rmse double",
)
UNKNOWN_USERS = Table("unknown_users", "user_id bigint")

DEFAULT_WEIGHTS = tuple(rating_ops.TRAIN_TEST.values())

# Subdirectory of a saved model that holds the store for per-user reports.
USER_REPORTS = "user_reports"

# Note keys under which a store records each export path.
RECOMMENDATION_EXPORT = "recommendation_lines"
RATING_SAMPLE_EXPORT = "rating_sample_lines"
PREDICTION_EXPORT = "prediction_export"


def quarantine_lines(
    commit: Commit, checked: Mapping[str, DataFrame], on_error: OnError = "drop"
) -> None:
    """Quarantine rejected lines from parsed files, keyed by source name, and apply ``on_error``."""
    rejected = union_all(
        *[
            get_rejected_rows(lines)
            .withColumn("source_name", lit(name))
            .selectExpr(*QUARANTINE.casts)
            for name, lines in checked.items()
        ]
    )
    enforce_error_policy(commit.append(QUARANTINE, rejected), on_error)


def ingest_catalog(commit: Commit, lines: DataFrame) -> None:
    """Store every valid catalogue line with match keys for its title and full title."""
    films = _quarantine_invalid_lines(
        commit, "catalog", film_lines.parse_catalog(lines)
    )
    keyed_films = title_ops.add_title_keys(
        title_ops.add_title_keys(films), "full_title", "full_key"
    )
    commit.replace(CATALOG, keyed_films)


def index_canonical_titles(commit: Commit, lines: DataFrame) -> None:
    """Store the canonical titles indexed by year and match key."""
    canonical = film_lines.parse_canonical_titles(lines)
    commit.replace(CANONICAL_INDEX, title_ops.index_canonical_titles(canonical))


def reconcile_titles(
    commit: Commit,
    catalog_lines: DataFrame,
    canonical_lines: DataFrame,
    keep_commas: bool = False,
) -> None:
    """Store every catalogue item with its title resolved against the canonical list."""
    index = title_ops.index_canonical_titles(
        film_lines.parse_canonical_titles(canonical_lines)
    )
    films = _quarantine_invalid_lines(
        commit, "catalog", film_lines.parse_catalog(catalog_lines)
    )
    catalog = title_ops.latest_catalog(films)
    commit.replace(TITLES, title_ops.resolve_titles(catalog, index, keep_commas))


def add_ratings(
    commit: Commit,
    lines: DataFrame,
    weights: tuple[float, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Split valid ratings and append them to the training and test tables."""
    split_weights = dict(zip(rating_ops.TRAIN_TEST, weights, strict=True))
    checked = rating_ops.split_ratings(
        film_lines.parse_ratings(lines).drop("day"), split_weights, seed
    )
    valid_ratings = _quarantine_invalid_lines(commit, "ratings", checked)
    run_in_parallel(
        commit.spark,
        lambda: commit.append(TRAIN_RATINGS, rating_ops.side(valid_ratings, "train")),
        lambda: commit.append(TEST_RATINGS, rating_ops.side(valid_ratings, "test")),
    )


def train_model(
    commit: Commit,
    train: DataFrame | None = None,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit an ALS model on ``train`` (default: the stored training set) and save it to the store."""
    train_als(commit.read(TRAIN_RATINGS) if train is None else train, settings).save(
        commit
    )


def add_newcomers(
    commit: Commit,
    ratings: DataFrame,
    regularisation: float = DEFAULT_SETTINGS.regularisation,
) -> None:
    """Fold new users into the stored model without changing existing factors."""
    model = RatingModel.load(commit.store)
    new_user_ratings = lookup_join(ratings, model.users, "user_id", "left_anti")
    new_factors = commit.replace(
        NEWCOMERS, fold_in_users(model, new_user_ratings, regularisation)
    )
    commit.append(USER_FACTORS, new_factors)


def recommend_films(
    commit: Commit,
    model: RatingModel,
    titles: DataFrame,
    users: DataFrame | None = None,
) -> None:
    """Store and export the top ten recommendations per user, optionally limited to ``users``."""
    recommendations = title_ops.attach_titles(recommend_items(model, users), titles)
    stored = commit.replace(RECOMMENDATIONS, recommendations)
    export_title_scores(stored, commit.export_path(RECOMMENDATION_EXPORT))


def sample_ratings(
    commit: Commit,
    ratings: DataFrame,
    titles: DataFrame,
    users: DataFrame | None = None,
) -> None:
    """Store and export a sample of actual ratings per user, optionally limited to ``users``."""
    stored = commit.replace(
        RATING_SAMPLES, rating_ops.sample_user_ratings(ratings, titles, users)
    )
    export_title_scores(stored, commit.export_path(RATING_SAMPLE_EXPORT), "rating")


def report_on_users(commit: Commit, saved: Store, users: DataFrame) -> None:
    """Store and export recommendations and rating samples for ``users`` from the ``saved`` store.

    Does not retrain the model or modify ``saved``. Read the result with `user_reports`.
    """
    model = RatingModel.load(saved)
    titles = saved.read(TITLES)
    ratings = saved.read(TRAIN_RATINGS).union(saved.read(TEST_RATINGS))
    users = materialize(users.select("user_id").distinct())
    run_in_parallel(
        commit.spark,
        lambda: recommend_films(commit, model, titles, users),
        lambda: sample_ratings(commit, ratings, titles, users),
        lambda: commit.replace(
            UNKNOWN_USERS, users.join(model.users, "user_id", "anti")
        ),
    )


def user_reports(store: Store) -> DataFrame:
    """Union the latest user reports, with ``section`` set to "recommended", "rated" or "unknown"."""
    snapshot = store.snapshot()
    sections = {
        "recommended": snapshot.read(RECOMMENDATIONS).withColumnRenamed(
            "score", "stars"
        ),
        "rated": snapshot.read(RATING_SAMPLES).withColumnRenamed("rating", "stars"),
        "unknown": snapshot.read(UNKNOWN_USERS).withColumn("place", lit(1)),
    }
    combined = union_all(
        *[df.withColumn("section", lit(name)) for name, df in sections.items()]
    )
    return combined.select("user_id", "section", "place", "item_id", "title", "stars")


def evaluate(commit: Commit, model: RatingModel, test: DataFrame) -> None:
    """Store actual and predicted ratings for the held-out rows that the model can score."""
    commit.replace(EVALUATION, compare_predictions(model, test))


def score_pairs(
    commit: Commit,
    model: RatingModel,
    lines: DataFrame,
    user_first: bool = True,
    fmt: ExportFormat = "text",
) -> None:
    """Store and export user-item predictions; the ``unscored_pairs`` note counts skipped pairs."""
    observation = Observation()
    is_scored = col("prediction").isNotNull()
    pairs = _quarantine_invalid_lines(
        commit, "pairs", film_lines.parse_scoring_pairs(lines, user_first)
    )
    scored = predict_ratings(model, pairs, keep_unscored=True)
    scored = scored.observe(observation, count_if(~is_scored).alias("unscored")).filter(
        is_scored
    )
    stored = commit.replace(PREDICTIONS, scored)
    export_predictions(stored, commit.export_path(PREDICTION_EXPORT), fmt)
    commit.notes["unscored_pairs"] = observation.get["unscored"]


def _quarantine_invalid_lines(
    commit: Commit, source_name: str, checked: DataFrame
) -> DataFrame:
    """Quarantine rejected lines and return valid ones, materializing to avoid parsing twice."""
    rejected_line = when(col("reason").isNotNull(), col("raw_line"))
    checked = materialize(checked.withColumn("raw_line", rejected_line), commit.spark)
    quarantine_lines(commit, {source_name: checked})
    return accepted(checked).drop("raw_line")
