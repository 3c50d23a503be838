"""ALS fold-in: compute factors for new users without retraining the model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickreel.operators.joins import lookup_join
from clickreel.recommender.model import DEFAULT_SETTINGS, RatingModel
from clickreel.recommender.ridge import solve_least_squares


def flag_established_users(ratings: DataFrame, cutoff: date) -> DataFrame:
    """Add an ``established`` flag that is true if the user has any rating before ``cutoff``."""
    established_users = ratings.filter(col("day") < cutoff).select("user_id").distinct()
    flagged_ratings = lookup_join(
        ratings,
        established_users.withColumn("established", lit(True)),
        "user_id",
        "left",
    )
    return flagged_ratings.fillna(False, "established")


def fold_in_users(
    model: RatingModel,
    ratings: DataFrame,
    regularisation: float = DEFAULT_SETTINGS.regularisation,
) -> DataFrame:
    """Solve each user's ridge regression with the item factors fixed, as in one ALS half-step.

    Returns (user_id, training_rows, factors, fit_rmse). Spark aggregates the normal equations, so
    the solver receives one row per user regardless of their number of ratings.
    """
    ratings_with_factors = lookup_join(
        ratings, model.items.select("item_id", "factors"), "item_id"
    )
    return solve_least_squares(
        ratings_with_factors, ["user_id"], model.rank, regularisation
    )
