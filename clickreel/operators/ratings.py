"""Splitting, sampling and summarising ratings."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from clickreel.functions.parsing import prevent_pushdown
from clickreel.functions.sampling import DEFAULT_SEED, hash_user_item, to_percent_bucket
from clickreel.operators.joins import lookup_join, matching
from clickreel.operators.ranking import top_k
from clickreel.operators.titles import attach_titles
from clickreel.storage.scratch import materialize

TRAIN_TEST: Mapping[str, float] = {"train": 0.8, "test": 0.2}
HIGH_RATING = 4


def split_ratings(
    ratings: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``, splitting ratings in proportion to ``weights`` to the nearest percent.

    The assignment depends only on the seed, user and item, so repeated ratings of a pair share a
    split and adding new ratings never reassigns existing ones.
    """
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative and must not all be zero")
    thresholds = [
        round(100 * weight / total) for weight in accumulate(weights.values())
    ]
    split_cases = [
        when(col("_percent") < n, name)
        for name, n in zip(weights, thresholds, strict=True)
    ]
    bucketed = ratings.withColumn(
        "_percent", prevent_pushdown(to_percent_bucket(hash_user_item(seed)))
    )
    return bucketed.withColumn("split_name", coalesce(*split_cases)).drop("_percent")


def side(split_df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows assigned to the named splits."""
    return split_df.filter(col("split_name").isin(*split_names))


def sample_user_ratings(
    ratings: DataFrame,
    titles: DataFrame,
    users: DataFrame | None = None,
    percent: int = 10,
    n: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample up to ``n`` titled ratings per user, limited to ``users`` if given."""
    if users is not None:
        ratings = matching(ratings, users, "user_id")
    hashed = ratings.withColumn("draw", hash_user_item(seed, "sample"))
    candidates = hashed.filter(to_percent_bucket(col("draw")) < percent)
    sample = top_k(candidates, ["user_id"], ["draw", "item_id", "line_no"], n)
    return attach_titles(sample, titles).select(
        "user_id", "place", "item_id", "title", "rating"
    )


def sample_predictions(
    predictions: DataFrame,
    titles: DataFrame,
    percent: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample predictions as (line_no, user_id, title, stars) for the graph."""
    sample = predictions.filter(
        to_percent_bucket(hash_user_item(seed, "graph")) < percent
    )
    return to_titled_ratings(sample, titles, "prediction")


def to_titled_ratings(
    scores: DataFrame, titles: DataFrame, score_col: str
) -> DataFrame:
    """Map ratings or predictions to (line_no, user_id, title, stars); the graph has no item IDs."""
    with_titles = attach_titles(scores, titles)
    return with_titles.select(
        "line_no", "user_id", "title", col(score_col).alias("stars")
    )


def film_rating_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the title, rating counts and mean rating of every rated or catalogued item."""
    count_cols = ["ratings", "raters", "high_ratings"]
    summary = ratings.groupBy("item_id").agg(
        count("*").alias("ratings"),
        count_distinct("user_id").alias("raters"),
        count_if(col("rating") >= HIGH_RATING).alias("high_ratings"),
        avg("rating").alias("mean_rating"),
    )
    return (
        titles.select("item_id", "title")
        .join(summary, "item_id", "full")
        .fillna(0, count_cols)
    )


def audit_scoring_pairs(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Report whether a model fitted on ``train`` can score each pair, as is or with IDs swapped."""
    is_user = col("is_user")
    known_ids = materialize(
        train.withColumn("is_user", explode(lit([True, False])))
        .groupBy(when(is_user, col("user_id")).otherwise(col("item_id")).alias("id"))
        .agg(bool_or(is_user).alias("user"), bool_or(~is_user).alias("item"))
    )
    for prefix, key in (("first", "user_id"), ("second", "item_id")):
        id_flags = known_ids.toDF(key, f"{prefix}_is_user", f"{prefix}_is_item")
        pairs = lookup_join(pairs, id_flags, key, "left").fillna(
            False, id_flags.columns[1:]
        )
    user_known = col("first_is_user")
    item_known = col("second_is_item")
    status = (
        when(user_known & item_known, "scorable")
        .when(item_known, "cold_user")
        .when(user_known, "cold_item")
        .otherwise("cold_both")
    )
    scorable_if_swapped = col("second_is_user") & col("first_is_item")
    return pairs.select(
        "line_no",
        "user_id",
        "item_id",
        status.alias("status"),
        scorable_if_swapped.alias("scorable_if_swapped"),
    )
