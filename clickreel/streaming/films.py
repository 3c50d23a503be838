"""Streaming jobs that score user-item pairs and retrain the model on new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from clickreel.jobs import films
from clickreel.recommender.model import (
    DEFAULT_SETTINGS,
    AlsSettings,
    RatingModel,
    predict_with_fallback,
)
from clickreel.sources.film_lines import parse_scoring_pairs
from clickreel.sources.validation import accepted
from clickreel.storage.store import Commit, Table
from clickreel.streaming.runner import StreamJob

ITEM_MEANS = Table("item_means", "item_id bigint, item_mean double, ratings bigint")
STREAMED_PREDICTIONS = Table(
    "streamed_predictions",
    "line_no bigint, user_id bigint, item_id bigint, basis string, prediction double",
)


def save_fallbacks(commit: Commit, train: DataFrame) -> None:
    """Save the per-item and overall mean ratings that `score_stream` uses for cold starts."""
    rating_count = count("*").alias("ratings")
    item_means = train.groupBy("item_id").agg(
        avg("rating").alias("item_mean"), rating_count
    )
    overall_mean = F.sum(col("item_mean") * col("ratings")) / F.sum("ratings")
    commit.notes["overall_mean"] = (
        commit.replace(ITEM_MEANS, item_means).agg(overall_mean).first()[0]
    )


def score_stream(pair_lines: DataFrame) -> StreamJob:
    """Build a job that scores each valid user-item pair and appends to `STREAMED_PREDICTIONS`.

    Each batch loads the latest model and fallback means from the store.
    """

    def score_batch(commit: Commit, pairs: DataFrame) -> None:
        store = commit.store
        model = RatingModel.load(store)
        item_means = store.read(ITEM_MEANS)
        predictions = predict_with_fallback(
            model, pairs, item_means, store.note("overall_mean")
        )
        commit.append(STREAMED_PREDICTIONS, predictions)

    pairs = accepted(parse_scoring_pairs(pair_lines)).drop("raw_line")
    return StreamJob("scoring", pairs, score_batch)


def refresh_model(
    rating_lines: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> StreamJob:
    """Build a job that appends each batch's ratings and retrains on all ratings in one commit.

    Each model version therefore depends only on the ratings, not on batch boundaries. Use a trigger
    interval longer than the training time, and serve new users between refreshes with
    `films.add_newcomers`.
    """

    def append_and_retrain(commit: Commit, lines: DataFrame) -> None:
        films.add_ratings(commit, lines)
        films.train_model(commit, settings=settings)

    return StreamJob("model_refresh", rating_lines, append_and_retrain, settings)
