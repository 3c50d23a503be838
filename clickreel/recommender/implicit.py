"""Personalised page recommendations using visit counts as implicit feedback."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, log1p

from clickreel.operators.joins import lookup_join
from clickreel.recommender.lists import DEFAULT_LIST_LENGTH
from clickreel.recommender.model import AlsSettings, fit, index_ratings
from clickreel.recommender.search import find_top_k_matches
from clickreel.session import run_in_parallel
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Commit, Store, Table

CLIENT_FACTORS = Table(
    "client_factors", "user_index int, client_id string, factors array<float>"
)
PAGE_FACTORS = Table(
    "page_factors", "item_index int, topic string, page string, factors array<float>"
)
PAGE_HISTORY = Table("page_history", "user_index int, item_index int, rating float")

PAGE_MODEL_SETTINGS = AlsSettings(regularisation=0.1, confidence=10.0)


def train_page_model(
    commit: Commit, views: DataFrame, settings: AlsSettings = PAGE_MODEL_SETTINGS
) -> None:
    """Fit an implicit-feedback model and save the client factors, page factors and visit history.

    Confidence is log-scaled in the visit count so that high-traffic gateways do not dominate
    (Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008).
    """
    visits = views.groupBy("client_id", "topic", "page").agg(
        log1p(count("*")).alias("rating")
    )
    indexed = index_ratings(materialize(visits), ["client_id"], ["topic", "page"])
    # Materialize to avoid recomputing the joins: ALS reads these rows twice, and the history write
    # reads them again.
    indexed = replace(indexed, ratings=materialize(indexed.ratings))
    model = fit(indexed, settings)
    run_in_parallel(
        commit.spark,
        lambda: commit.replace(PAGE_HISTORY, indexed.ratings),
        lambda: commit.replace(CLIENT_FACTORS, model.users),
        lambda: commit.replace(PAGE_FACTORS, model.items),
    )


def recommend_new_pages(store: Store, n: int = DEFAULT_LIST_LENGTH) -> DataFrame:
    """Return each client's top ``n`` unvisited pages, scored by the saved page model."""
    client_factors = store.read(CLIENT_FACTORS)
    page_factors = store.read(PAGE_FACTORS)
    matches = find_top_k_matches(
        client_factors.select("user_index", "factors"),
        page_factors.select("item_index", "factors"),
        n,
        store.read(PAGE_HISTORY).select("user_index", "item_index"),
    ).toDF("user_index", "place", "item_index", "score")
    recommendations = lookup_join(
        lookup_join(matches, client_factors, "user_index"), page_factors, "item_index"
    )
    return recommendations.select("client_id", "place", "topic", "page", "score")
