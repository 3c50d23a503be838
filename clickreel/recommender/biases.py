"""Baseline predictors that separate item bias from user bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from clickreel.operators.iteration import run_iterations
from clickreel.operators.joins import lookup_join
from clickreel.recommender.model import union_users_and_items
from clickreel.storage.scratch import materialize


def fit_biases(
    train: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Alternately fit item and user biases relative to the global mean rating.

    Biases start at 0 and items are fitted first. ``damping`` acts as that many extra ratings at
    the mean, shrinking the biases of IDs with few ratings towards 0.
    Returns (side, entity_id, training_rows, bias).
    """
    ratings = materialize(train.select("user_id", "item_id", "rating"))
    global_mean = ratings.agg(avg("rating")).first()[0]
    rating_count = count("*")
    bias = F.sum(col("rating") - lit(global_mean) - col("bias")) / (
        rating_count + damping
    )

    def estimate_biases(ratings_with_bias: DataFrame, key: str) -> DataFrame:
        return ratings_with_bias.groupBy(key).agg(
            rating_count.alias("training_rows"), bias.alias("bias")
        )

    def fit_user_biases(item_biases: DataFrame) -> DataFrame:
        return estimate_biases(lookup_join(ratings, item_biases, "item_id"), "user_id")

    def update_item_biases(item_biases: DataFrame, _: int) -> DataFrame:
        return estimate_biases(
            lookup_join(ratings, fit_user_biases(item_biases), "user_id"), "item_id"
        )

    item_biases = run_iterations(
        estimate_biases(ratings.withColumn("bias", lit(0.0)), "item_id"),
        update_item_biases,
        iterations - 1,
    )
    return union_users_and_items(
        fit_user_biases(item_biases), item_biases, "training_rows", "bias"
    )
