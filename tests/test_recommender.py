"""Tests for recommender models and item similarity on synthetic data with known structure."""

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from clickreel.operators.ratings import sample_user_ratings, side, split_ratings
from clickreel.recommender import evaluation, overlap
from clickreel.recommender.model import (
    AlsSettings,
    RatingModel,
    fit,
    index_ratings,
    predict_ratings,
    train_als,
)
from clickreel.recommender.overlap import find_similar_items_by_fans
from clickreel.recommender.segments import cluster_users
from tests.support import assert_same_rows, rows

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"
# Multiples of this id collide if truncated to 32 bits.
LARGE_ID = 2**32


@pytest.fixture(scope="module")
def planted(frame):
    rng = np.random.default_rng(4)
    scores = rng.uniform(0.2, 1.6, (60, 2)) @ rng.uniform(0.2, 1.6, (2, 40))
    scores += rng.normal(0, 0.05, scores.shape)
    ratings = [
        (user * LARGE_ID, -item * LARGE_ID, score)
        for (user, item), score in np.ndenumerate(scores)
    ]
    return split_ratings(frame(ratings, RATING_SCHEMA))


@pytest.fixture
def fixed_model(frame):
    def make_factors(id_col, vectors):
        return frame(
            list(enumerate(vectors, 1)), f"{id_col} bigint, factors array<float>"
        )

    users_df = make_factors("user_id", [[1.0, 0.0], [0.0, 1.0], [0.0, 1.0]])
    return RatingModel(
        users_df, make_factors("item_id", [[7.0, -1.0], [2.0, 2.0], [0.0, 0.0]]), 2
    )


def test_model_recovers_low_rank_ratings_with_64_bit_ids(planted):
    model = train_als(side(planted, "train"), AlsSettings(rank=3, iterations=12))
    metrics = evaluation.evaluate_model(model, planted).first()
    assert model.users.count() == 60 and model.items.count() == 40
    assert metrics.training_rmse < metrics.rmse < 0.25 * metrics.constant_rmse


def test_hot_item_is_salted_across_indices_without_losing_ratings(frame, planted):
    rng = random.Random(9)
    train_df = side(planted, "train").drop("split_name")
    hot_item_ratings = [
        (u, i, r + rng.gauss(0, 0.05)) for u, i, r in rows(train_df) * 20 if i == 0
    ]
    skewed_df = train_df.union(frame(hot_item_ratings, RATING_SCHEMA))
    salted = index_ratings(skewed_df, max_ratings=250)
    unsalted = index_ratings(skewed_df)
    sizes = [size for _, size in salted.ratings.groupBy("item_index").count().collect()]
    assert len(sizes) > 42 and max(sizes) < 300 and sum(sizes) == skewed_df.count()
    pairs_df = planted.select("user_id", "item_id")
    settings = AlsSettings(rank=3, iterations=12)
    salted_scores, unsalted_scores = (
        np.array(
            [
                score
                for *_, score in rows(predict_ratings(fit(indexed, settings), pairs_df))
            ]
        )
        for indexed in (salted, unsalted)
    )
    assert np.sqrt(np.mean((salted_scores - unsalted_scores) ** 2)) < 0.01


@pytest.mark.parametrize("confidence", [None, 10.0], ids=["explicit", "implicit"])
def test_salted_id_factors_solve_full_normal_equations(frame, planted, confidence):
    train_df = planted.drop("split_name").union(
        frame([(0, 0, 3.0)] * 5_000, RATING_SCHEMA)
    )
    indexed = index_ratings(train_df, max_ratings=500)
    for index_col in ("user_index", "item_index"):
        assert (
            max(
                size for _, size in indexed.ratings.groupBy(index_col).count().collect()
            )
            < 600
        )
    model = fit(indexed, AlsSettings(rank=3, confidence=confidence))
    items = dict(rows(model.items, "item_id", "factors"))
    user_ratings = rows(train_df.filter("user_id = 0"), "item_id", "rating")
    x = np.array([items[item] for item, _ in user_ratings])
    y = np.array([rating for _, rating in user_ratings])
    gram_matrix, rhs = x.T @ x, x.T @ y
    if confidence:
        item_matrix = np.array(list(items.values()))
        gram_matrix = item_matrix.T @ item_matrix + (x.T * confidence * y) @ x
        rhs = x.T @ (1 + confidence * y)
    expected = np.linalg.solve(gram_matrix + 0.01 * len(y) * np.eye(3), rhs)
    factors = model.users.filter("user_id = 0").first().factors
    np.testing.assert_allclose(factors, expected, rtol=1e-4)


def test_large_ratings_are_fitted_at_original_scale(planted):
    scaled_df = planted.selectExpr("user_id", "item_id", "20000 * rating AS rating")
    model = train_als(scaled_df, AlsSettings(rank=3, iterations=12))
    assert (
        evaluation.rating_rmse(evaluation.compare_predictions(model, scaled_df))
        .first()
        .rmse
        < 1_100
    )


def test_training_error_identifies_extreme_ratings(frame, planted):
    extreme_df = frame([(0, 0, 9e18), (1, 1, -9e18), (1, 2, 3.0)], RATING_SCHEMA)
    with pytest.raises(ValueError, match=r"'item_id': 1, 'rating': -9e\+18"):
        train_als(planted.drop("split_name").union(extreme_df))


def test_training_does_not_depend_on_partitioning(planted):
    train_df = side(planted, "train")
    first, second = (
        [factors for _, factors in rows(train_als(df).users, "user_id", "factors")]
        for df in (train_df, train_df.repartition(5, "rating"))
    )
    np.testing.assert_allclose(first, second, atol=1e-3)


def test_split_respects_weights_and_seed(planted):
    ratings_df = planted.drop("split_name")
    weights = {"a": 1, "b": 0, "c": 3}
    first_df, second_df = (split_ratings(ratings_df, weights, seed) for seed in (1, 2))
    counts = dict(first_df.groupBy("split_name").count().collect())
    assert counts.keys() == {"a", "c"} and counts["a"] == pytest.approx(600, rel=0.15)
    assert rows(first_df) != rows(second_df)
    with pytest.raises(ValueError):
        split_ratings(ratings_df, {"a": 2, "b": -1})


def test_scores_are_unclipped_and_unknown_ids_are_dropped(frame, fixed_model):
    pairs_df = frame(
        [(1, 1), (1, 1), (2, 1), (9, 1), (1, 9)], "user_id bigint, item_id bigint"
    )
    assert rows(predict_ratings(fixed_model, pairs_df)) == [
        (1, 1, 7.0),
        (1, 1, 7.0),
        (2, 1, -1.0),
    ]


def test_segment_count_is_capped_by_distinct_factor_vectors(fixed_model):
    first, second, third = rows(
        cluster_users(fixed_model), "user_id", "segment", "distance"
    )
    assert first[1] != second[1] == third[1] and first[2] == second[2] == 0
    identical_users_model = replace(
        fixed_model, users=fixed_model.users.filter("user_id > 1")
    )
    assert (
        rows(cluster_users(identical_users_model), "segment", "centre", "distance")
        == [(0, [0, 1], 0)] * 2
    )


def brute_force_most_similar(fans, n):
    expected = []
    for item, item_fans in fans.items():
        candidates = [
            (
                -len(item_fans & other_fans) / len(item_fans | other_fans),
                other,
                len(item_fans & other_fans),
            )
            for other, other_fans in fans.items()
            if other != item and item_fans & other_fans
        ]
        top_n = enumerate(sorted(candidates)[:n], 1)
        expected += [
            (item, rank, other, num_shared, -score)
            for rank, (score, other, num_shared) in top_n
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    "prolific_likes", [1_000, 30, 1], ids=["none", "a few", "more than fit"]
)
def test_jaccard_similarity_is_exact_for_any_prolific_user_threshold(
    frame, prolific_likes
):
    rng, fans = random.Random(5), defaultdict(set)
    for user, num_likes in enumerate([110, 70, 40] + [6] * 12 + [2] * 30):
        for item in rng.sample(range(120), num_likes):
            fans[item].add(user)
    ratings_df = frame(
        [(user, item, 4.0) for item in fans for user in fans[item]], RATING_SCHEMA
    )
    assert_same_rows(
        rows(find_similar_items_by_fans(ratings_df, 4, prolific_likes)),
        brute_force_most_similar(fans, 4),
    )


@pytest.mark.parametrize(("popular_items", "prolific_likes"), [(0, 1_000), (25, 100)])
def test_pruning_rare_items_and_splitting_users_preserves_neighbours(
    frame, monkeypatch, popular_items, prolific_likes
):
    monkeypatch.setattr(overlap, "_ITEMS_PER_LIST", 16)
    monkeypatch.setattr(overlap, "_TILES_PER_TASK", 40)
    rng = random.Random(8)
    fans = defaultdict(set)
    item_weights = [1 / (n + 1) for n in range(400)]
    for user, num_likes in enumerate([900, 120, 60] + [12] * 80 + [2] * 60):
        for item in rng.choices(range(400), item_weights, k=num_likes):
            fans[item].add(user)
    ratings_df = frame(
        [(user, item, 5.0) for item in fans for user in fans[item]], RATING_SCHEMA
    )
    result_df = find_similar_items_by_fans(ratings_df, 4, prolific_likes, popular_items)
    assert_same_rows(rows(result_df), brute_force_most_similar(fans, 4))
