"""Holdout evaluation and hyperparameter tuning for rating models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    inline,
    least,
    lit,
    log2,
    nullif,
    sequence,
    sqrt,
    struct,
    var_pop,
    when,
)

from clickreel.operators.joins import lookup_join
from clickreel.operators.ratings import HIGH_RATING, side
from clickreel.recommender.lists import DEFAULT_LIST_LENGTH, recommend_items
from clickreel.recommender.model import (
    AlsSettings,
    RatingModel,
    fit,
    index_ratings,
    predict_ratings,
)
from clickreel.session import run_in_parallel
from clickreel.storage.scratch import materialize


@dataclass(frozen=True)
class Trial:
    """Validation RMSE for one set of hyperparameters, over the rows the model could score."""

    settings: AlsSettings
    scored_rows: int
    rmse: float | None


def compare_predictions(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``residual`` columns, dropping ratings the model cannot score."""
    predictions = predict_ratings(model, ratings)
    return predictions.withColumn("residual", col("prediction") - col("rating"))


def rating_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the scored row count and the RMSE, which is null for empty input."""
    rmse = _root_mean_square(col("residual"))
    return predictions.agg(count("*").alias("scored_rows"), rmse.alias("rmse"))


def evaluate_model(model: RatingModel, split_ratings: DataFrame) -> DataFrame:
    """Return one row of counts and RMSE metrics, scoring training and test rows in one pass."""
    is_train, is_test = (col("split_name") == name for name in ("train", "test"))
    is_scored = is_test & col("prediction").isNotNull()
    rating = col("rating")
    residual = col("prediction") - col("rating")
    baseline_mse = _mean_predictor_mse(when(is_train, rating), when(is_scored, rating))
    return predict_ratings(model, split_ratings, keep_unscored=True).agg(
        count_if(is_train).alias("training_rows"),
        count_if(is_test).alias("test_rows"),
        count_if(is_scored).alias("scored_rows"),
        _root_mean_square(when(is_train, residual)).alias("training_rmse"),
        _root_mean_square(when(is_scored, residual)).alias("rmse"),
        sqrt(baseline_mse).alias("constant_rmse"),
    )


def baseline_errors(split_ratings: DataFrame) -> DataFrame:
    """Compute the test RMSE of predicting the overall, item and user mean training ratings.

    Each group's MSE is derived from its means and variance, which avoids joining ratings to
    predictions.
    """
    group_keys = {
        "overall_mean": lit(0),
        "item_mean": col("item_id"),
        "user_mean": col("user_id"),
    }
    train_rating, test_rating = (
        when(col("split_name") == s, col("rating")) for s in ("train", "test")
    )
    key_by_predictor = create_map(
        *[c for name, key in group_keys.items() for c in (lit(name), key)]
    )
    group_errors = (
        split_ratings.select(
            "split_name", "rating", explode(key_by_predictor).alias("predictor", "key")
        )
        .groupBy("predictor", "key")
        .agg(
            count(test_rating).alias("rows"),
            _mean_predictor_mse(train_rating, test_rating).alias("error"),
        )
        .filter(col("error").isNotNull())
    )

    def aggregate_metrics(name: str) -> Column:
        row_count = when(col("predictor") == name, col("rows"))
        return struct(
            lit(name).alias("predictor"),
            coalesce(F.sum(row_count), lit(0)).alias("scored_rows"),
            sqrt(F.sum(row_count * col("error")) / F.sum(row_count)).alias("rmse"),
        )

    return group_errors.agg(
        array(*map(aggregate_metrics, group_keys)).alias("results")
    ).select(inline("results"))


def ranking_metrics(
    model: RatingModel, train: DataFrame, test: DataFrame, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Compute per-user precision, recall and NDCG at ``n``.

    Highly rated test items count as relevant. Recommendations exclude the user's training items.
    """
    relevant_items = (
        test.filter(col("rating") >= HIGH_RATING)
        .select("user_id", "item_id")
        .distinct()
    )
    ranked_items = array_sort(collect_list(struct("place", "item_id")))
    recommendations = (
        recommend_items(model, users=relevant_items, n=n, exclude=train)
        .groupBy("user_id")
        .agg(ranked_items["item_id"].alias("recommended"))
    )
    all_user_recommendations = model.users.join(
        recommendations, "user_id", "left"
    ).select("user_id", coalesce("recommended", array()).alias("recommended"))
    hit_rank = nullif(array_position("recommended", col("item_id")), lit(0))
    user_stats = (
        lookup_join(relevant_items, all_user_recommendations, "user_id")
        .groupBy("user_id", "recommended")
        .agg(
            count("*").alias("relevant"),
            count(hit_rank).cast("int").alias("hits"),
            coalesce(F.sum(_dcg_discount(hit_rank)), lit(0.0)).alias("gain"),
        )
    )
    ideal_ranks = sequence(lit(1), least("relevant", lit(n)))
    ideal_dcg = aggregate(
        ideal_ranks, lit(0.0), lambda acc, rank: acc + _dcg_discount(rank)
    )
    return user_stats.select(
        "user_id",
        "relevant",
        "recommended",
        "hits",
        (col("hits") / n).alias(f"precision_at_{n}"),
        (col("hits") / col("relevant")).alias(f"recall_at_{n}"),
        (col("gain") / ideal_dcg).alias(f"ndcg_at_{n}"),
    )


def run_trials(
    split_ratings: DataFrame, candidates: Sequence[AlsSettings]
) -> list[Trial]:
    """Fit each candidate on the ``fitting`` split and evaluate it on the ``validation`` split."""
    indexed = index_ratings(side(split_ratings, "fitting"))
    indexed = replace(indexed, ratings=materialize(indexed.ratings))

    def run_trial(settings: AlsSettings) -> Trial:
        model = fit(indexed, settings, concurrent=len(candidates))
        predictions = compare_predictions(model, side(split_ratings, "validation"))
        return Trial(settings, *rating_rmse(predictions).first())

    return run_in_parallel(
        split_ratings.sparkSession,
        *[partial(run_trial, settings) for settings in candidates],
    )


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest RMSE, or the first trial if none could be scored."""
    return min(trials, key=lambda trial: math.inf if trial.rmse is None else trial.rmse)


def tuning_report(trials: Sequence[Trial], test_metrics: DataFrame) -> DataFrame:
    """Return one row per trial, with the test RMSE set for the best trial only.

    ``test_metrics`` must contain a single row.
    """
    best = best_trial(trials)

    def build_report_row(trial: Trial) -> Column:
        return struct(
            lit(trial.settings.rank).alias("model_rank"),
            lit(round(trial.settings.regularisation * 100)).alias("reg_percent"),
            lit(trial.scored_rows).cast("bigint").alias("validation_rows"),
            lit(trial.rmse).cast("double").alias("validation_rmse"),
            lit(trial is best).alias("chosen"),
            when(lit(trial is best), col("rmse")).alias("test_rmse"),
        )

    return test_metrics.select(inline(array(*map(build_report_row, trials))))


def _root_mean_square(value: Column) -> Column:
    return sqrt(avg(value * value))


def _mean_predictor_mse(train_rating: Column, test_rating: Column) -> Column:
    """Return the MSE of predicting the mean of ``train_rating`` for every ``test_rating``."""
    return var_pop(test_rating) + F.pow(avg(test_rating) - avg(train_rating), 2)


def _dcg_discount(rank: Column) -> Column:
    return 1 / log2(rank + 1)
