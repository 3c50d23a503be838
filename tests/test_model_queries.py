"""Tests for model queries, validated against the saved factors and held-out ratings."""

from collections import defaultdict

import numpy as np
import pytest

from clickreel.jobs import films, graph_load
from clickreel.plans import films_sql, graph_sql
from clickreel.plans.inputs_sql import GRAPH, PAIRS, RATINGS, TITLES, VIEWS, draw
from clickreel.recommender.model import RatingModel
from clickreel.sinks.exports import read_predictions, read_title_scores
from tests.support import rows, table_rows

VISIT_KEY_SQL = "client_id, topic, page"
KNOWN_USER_AND_ITEM_SQL = (
    "user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)"
)
NEW_EDGES_SQL = f"""{RATINGS}, {PAIRS}, {TITLES},
new_edges AS (
    SELECT line_no, movie_id, user_id, title,
        user_id NOT IN (SELECT user_id FROM rated_edges) AS new_user
    FROM pairs JOIN titles USING (item_id) JOIN movies USING (title)
    WHERE {KNOWN_USER_AND_ITEM_SQL} AND {draw("42:graph")} % 100 < 5
)"""
BASELINE_RMSE_SQL = f"""WITH {RATINGS}
SELECT sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) FROM test WHERE {KNOWN_USER_AND_ITEM_SQL}"""


def parametrize_datasets(*query_names):
    """Run each query on the edge-case dataset and on sf0.01, whose ratings are learnable."""
    cases = [
        pytest.param(
            dataset == "sf0.01",
            id=f"{name}-{dataset}",
            marks=pytest.mark.query(name, dataset),
        )
        for name in query_names
        for dataset in ("awkward", "sf0.01")
    ]
    return pytest.mark.parametrize("learnable", cases)


def load_saved_factors(run):
    model = RatingModel.load(run.store)
    factor_tables = (model.users.collect(), model.items.collect())
    return [{row[0]: np.array(row.factors) for row in table} for table in factor_tables]


def ratings(run, source="ratings"):
    return table_rows(
        run.sql(f"WITH {RATINGS} SELECT user_id, item_id, rating FROM {source}")
    )


def rmse(run, source):
    users, items = load_saved_factors(run)
    scorable = [
        row for row in ratings(run, source) if row[0] in users and row[1] in items
    ]
    return np.sqrt(
        np.mean([(users[user] @ items[item] - r) ** 2 for user, item, r in scorable])
    )


def assert_predictions(run, where="true"):
    users, items = load_saved_factors(run)
    scored = table_rows(
        run.sql(f"SELECT user_id, item_id, prediction FROM result WHERE {where}")
    )
    expected = [users[user] @ items[item] for user, item, _ in scored]
    assert [score for *_, score in scored] == pytest.approx(expected)


def recall(ranked_rows, queries, targets, excluded_pairs=()):
    """Validate ranked (query, place, target, score) rows and return recall against the exact top 10."""
    rankings, hits = defaultdict(list), []
    for query, *entry in ranked_rows:
        rankings[query].append(entry)
    assert rankings.keys() <= queries.keys()
    for query, vector in queries.items():
        exact_scores = {
            t: vector @ other
            for t, other in targets.items()
            if (query, t) not in excluded_pairs
        }
        top_scores = sorted(exact_scores.values(), reverse=True)[:10]
        ranks, ids, scores = ([entry[n] for entry in rankings[query]] for n in range(3))
        assert ranks == list(range(1, len(top_scores) + 1)) and len(set(ids)) == len(
            ids
        )
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx([exact_scores[t] for t in ids])
        )
        hits += [score >= top_scores[-1] - 1e-6 for score in scores]
    return np.mean(hits)


def get_ranked_rows(run, query_col, target_col, score_col="score"):
    return table_rows(run.table.select([query_col, "place", target_col, score_col]))


def assert_recommendations_rated_above_average(run, join_key):
    assert run.value(f"""WITH {RATINGS}
        SELECT avg(mean) > (SELECT avg(rating) FROM train)
        FROM result JOIN (SELECT {join_key}, avg(rating) AS mean FROM train GROUP BY ALL)
        USING ({join_key})""")


@parametrize_datasets("train_rating_model", "stream_refresh_rating_model")
def test_every_trained_id_has_finite_factors(run, learnable):
    run.assert_equals(
        f"""WITH {RATINGS}
        SELECT 'user' AS side, user_id AS entity_id, count(*) AS training_rows
        FROM train GROUP BY ALL
        UNION ALL SELECT 'item', item_id, count(*) FROM train GROUP BY ALL""",
        "SELECT * EXCLUDE (factors) FROM result",
    )
    factors = np.array(run.table["factors"].to_pylist())
    assert factors.shape[1] == 10 and np.isfinite(factors).all()
    if learnable:
        baseline_rmse = run.value(BASELINE_RMSE_SQL)
        assert (
            rmse(run, "train") < 0.6 * baseline_rmse
            and rmse(run, "test") < 0.9 * baseline_rmse
        )


@parametrize_datasets("evaluate_rating_model")
def test_evaluation_metrics_match_saved_model(run, learnable):
    counts = [
        len(ratings(run, source))
        for source in ("train", "test", f"test WHERE {KNOWN_USER_AND_ITEM_SQL}")
    ]
    errors = [rmse(run, "train"), rmse(run, "test"), run.value(BASELINE_RMSE_SQL)]
    assert table_rows(run.table) == [pytest.approx((*counts, *errors))]
    assert not learnable or errors[0] < errors[1] < 0.9 * errors[2]


@parametrize_datasets("compare_predictions")
def test_each_scorable_test_row_is_compared_once(run, learnable):
    columns = "line_no, user_id, item_id, rating"
    run.assert_equals(
        f"WITH {RATINGS} SELECT {columns} FROM test WHERE {KNOWN_USER_AND_ITEM_SQL}",
        f"SELECT {columns} FROM result WHERE residual = prediction - rating",
    )
    assert_predictions(run)


@parametrize_datasets("score_rating_pairs")
def test_scoring_exports_predictions_and_quarantines_invalid_pairs(run, learnable):
    run.assert_equals(
        f"WITH {RATINGS}, {PAIRS} SELECT * FROM pairs WHERE {KNOWN_USER_AND_ITEM_SQL}",
        "SELECT * EXCLUDE (prediction) FROM result",
    )
    assert_predictions(run)
    exported_df = read_predictions(
        run.store.spark, run.store.note(films.PREDICTION_EXPORT)
    )
    assert rows(exported_df) == table_rows(run.table.drop_columns("line_no"))
    valid_count = run.value(f"WITH {PAIRS} SELECT count(*) FROM pairs")
    assert run.store.note("unscored_pairs") == valid_count - run.table.num_rows
    quarantined_count = run.store.read(films.QUARANTINE).count()
    assert (
        quarantined_count == run.value("SELECT count(*) FROM pair_lines") - valid_count
    )


@pytest.mark.query("export_predictions", "awkward")
def test_text_export_contains_every_scorable_pair(run):
    run.assert_equals(
        f"WITH {RATINGS}, {PAIRS} SELECT user_id, item_id FROM pairs WHERE {KNOWN_USER_AND_ITEM_SQL}",
        "SELECT user_id, item_id FROM result",
    )
    assert_predictions(run)


@pytest.mark.query("sample_predictions", "awkward")
def test_prediction_sample_keeps_untitled_items(run):
    run.assert_equals(
        f"""WITH {RATINGS}, {PAIRS}, {TITLES}
        SELECT line_no, user_id, title FROM pairs LEFT JOIN titles USING (item_id)
        WHERE {KNOWN_USER_AND_ITEM_SQL} AND {draw("42:graph")} % 100 < 5""",
        "SELECT line_no, user_id, title FROM result WHERE isfinite(stars)",
    )


@parametrize_datasets("stream_score_pairs")
def test_streamed_pairs_fall_back_to_mean_ratings(run, learnable):
    run.assert_equals(
        f"""WITH {RATINGS}, {PAIRS}
        SELECT line_no, CASE WHEN {KNOWN_USER_AND_ITEM_SQL} THEN 'model' WHEN mean IS NULL THEN 'overall_mean'
            ELSE 'item_mean' END AS basis,
            if({KNOWN_USER_AND_ITEM_SQL}, NULL, coalesce(mean, (SELECT avg(rating) FROM train))) AS fallback
        FROM pairs LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM train GROUP BY ALL)
        USING (item_id)""",
        "SELECT line_no, basis, if(basis = 'model', NULL, prediction) AS fallback FROM result",
    )
    assert_predictions(run, "basis = 'model'")


@parametrize_datasets("recommend_films")
def test_recommendations_are_exact_top_ten_with_titles(run, learnable):
    assert (
        recall(get_ranked_rows(run, "user_id", "item_id"), *load_saved_factors(run))
        == 1
    )
    run.assert_equals(
        f"WITH {TITLES} SELECT item_id, titles.title FROM result LEFT JOIN titles USING (item_id)",
        "SELECT item_id, title FROM result",
    )
    exported_df = read_title_scores(
        run.store.spark, run.store.note(films.RECOMMENDATION_EXPORT)
    )
    assert rows(exported_df, "user_id", "place") == table_rows(
        run.table.select(["user_id", "place"])
    )
    if learnable:
        assert_recommendations_rated_above_average(run, "item_id")


@parametrize_datasets("approx_film_recommendations")
def test_approximate_recommendations_have_high_recall(run, learnable):
    assert (
        recall(get_ranked_rows(run, "user_id", "item_id"), *load_saved_factors(run))
        >= 0.95
    )
    if learnable:
        assert_recommendations_rated_above_average(run, "item_id")


@parametrize_datasets("recommend_unseen_films")
def test_unseen_recommendations_exclude_items_rated_in_train_or_test(run, learnable):
    rated_pairs = {(user, item) for user, item, _ in ratings(run)}
    assert (
        recall(
            get_ranked_rows(run, "user_id", "item_id"),
            *load_saved_factors(run),
            rated_pairs,
        )
        == 1
    )
    if learnable:
        assert_recommendations_rated_above_average(run, "item_id")


@parametrize_datasets("film_target_audience")
def test_target_audience_is_top_scoring_users_excluding_existing_raters(run, learnable):
    (users, items), rated_pairs = load_saved_factors(run), {
        (item, user) for user, item, _ in ratings(run)
    }
    assert (
        recall(get_ranked_rows(run, "item_id", "user_id"), items, users, rated_pairs)
        == 1
    )
    if learnable:
        assert_recommendations_rated_above_average(run, "user_id")


@parametrize_datasets("similar_films_by_factors")
def test_similar_films_approximate_cosine_nearest_neighbours(run, learnable):
    items = {
        item: v / (np.linalg.norm(v) or 1)
        for item, v in load_saved_factors(run)[1].items()
    }
    neighbours = get_ranked_rows(run, "item_id", "similar_id", "similarity")
    assert recall(neighbours, items, items, {(item, item) for item in items}) >= 0.95


@parametrize_datasets("evaluate_film_ranking")
def test_ranking_metrics_match_recommendation_lists(run, learnable):
    (users, items), liked, ranked_rows = load_saved_factors(run), defaultdict(set), []
    for user, item, _ in ratings(run, "test WHERE rating >= 4"):
        liked[user].add(item)
    assert sorted(run.table["user_id"].to_pylist()) == sorted(
        liked.keys() & users.keys()
    )
    for user, num_relevant, recommended, *metrics in table_rows(run.table):
        gains = [
            1 / np.log2(n + 1)
            for n, item in enumerate(recommended, 1)
            if item in liked[user]
        ]
        ideal_dcg = sum(1 / np.log2(n + 2) for n in range(min(10, num_relevant)))
        hits = len(gains)
        assert num_relevant == len(liked[user])
        assert metrics == pytest.approx(
            [hits, hits / 10, hits / num_relevant, sum(gains) / ideal_dcg]
        )
        ranked_rows += [
            (user, n, i, users[user] @ items[i]) for n, i in enumerate(recommended, 1)
        ]
    train_pairs = {(user, item) for user, item, _ in ratings(run, "train")}
    evaluated_users = {user: users[user] for user in liked if user in users}
    assert recall(ranked_rows, evaluated_users, items, train_pairs) == 1


@parametrize_datasets("tune_rating_model")
def test_tuning_reports_test_rmse_only_for_best_validation_trial(run, learnable):
    trials = run.table.to_pylist()
    param_grid = {(trial["model_rank"], trial["reg_percent"]) for trial in trials}
    (best_trial,) = [
        trial for trial in trials if trial["chosen"] or trial["test_rmse"] is not None
    ]
    assert param_grid == {
        (rank, percent) for rank in (5, 10, 20) for percent in (1, 10)
    }
    assert best_trial["validation_rmse"] == min(
        trial["validation_rmse"] for trial in trials
    )
    assert best_trial["test_rmse"] == pytest.approx(rmse(run, "test"))
    assert RatingModel.load(run.store).rank == best_trial["model_rank"]
    scorable_count = run.value(
        f"""WITH {RATINGS}, fitting AS (FROM train WHERE {draw("42")} % 100 < 64)
        SELECT count(*) FROM train ANTI JOIN fitting USING (line_no)
        WHERE {KNOWN_USER_AND_ITEM_SQL.replace("train", "fitting")}"""
    )
    assert {trial["validation_rows"] for trial in trials} == {scorable_count}
    assert not learnable or best_trial["test_rmse"] < 0.9 * run.value(BASELINE_RMSE_SQL)


@parametrize_datasets("fold_in_new_users")
def test_fold_in_computes_least_squares_factors_for_new_users(run, learnable):
    (users, items), histories = load_saved_factors(run), defaultdict(list)
    new_user_ratings_sql = f"""SELECT user_id, item_id, rating FROM ({films_sql.INGEST_RATINGS})
        QUALIFY coalesce(min(day) OVER (PARTITION BY user_id) >= DATE '2022-10-01', true)"""
    for user, item, rating in table_rows(run.sql(new_user_ratings_sql)):
        if item in items:
            histories[user].append([*items[item], rating])
    assert sorted(run.table["user_id"].to_pylist()) == sorted(histories) != []
    for user, num_ratings, factors, fit_rmse in table_rows(run.table):
        x = np.array(histories[user])[:, :-1]
        y = np.array(histories[user])[:, -1]
        expected = np.linalg.solve(x.T @ x + 0.01 * len(y) * np.eye(10), x.T @ y)
        assert num_ratings == len(y) and factors == users[
            user
        ].tolist() == pytest.approx(expected, abs=1e-5)
        assert fit_rmse == pytest.approx(
            np.sqrt(np.mean((x @ factors - y) ** 2)), abs=1e-6
        )
    assert not learnable or run.value("SELECT avg(fit_rmse) FROM result") < 0.7


@parametrize_datasets("user_taste_segments")
def test_every_user_is_assigned_to_nearest_centroid(run, learnable):
    ids, factors, segments, centroids, distances = map(
        np.array, run.table.to_pydict().values()
    )
    assert sorted(ids) == sorted(load_saved_factors(run)[0]) and set(segments) == set(
        range(8)
    )
    distance_matrix = np.linalg.norm(
        factors[:, None] - np.unique(centroids, axis=0), axis=2
    )
    assert distance_matrix.shape[1] == 8
    np.testing.assert_allclose(distances, distance_matrix.min(axis=1), atol=1e-6)
    np.testing.assert_allclose(
        distances, np.linalg.norm(factors - centroids, axis=1), atol=1e-9
    )
    assert np.sum(distances**2) < 0.8 * np.sum((factors - factors.mean(axis=0)) ** 2)


@parametrize_datasets("implicit_page_recommendations")
def test_implicit_recommendations_are_unseen_and_comparable_to_popularity_baseline(
    run, learnable
):
    ctes = f"""WITH {VIEWS},
    marked AS (
        SELECT *, delivered_at = (SELECT max(delivered_at) FROM page_views) AS held FROM views
    ),
    history AS (SELECT DISTINCT client_id, topic, page FROM marked WHERE NOT held),
    later AS (FROM marked WHERE held),
    popular AS (
        SELECT client_id, topic, page,
            row_number() OVER (PARTITION BY client_id ORDER BY fans DESC, topic, page)::INT AS place
        FROM (
            FROM (SELECT DISTINCT client_id FROM history),
                (SELECT topic, page, count(*) AS fans FROM history GROUP BY ALL)
        ) ANTI JOIN history USING (client_id, topic, page) QUALIFY place <= 10
    )"""
    run.assert_equals(
        f"{ctes} SELECT client_id, place FROM popular",
        f"{ctes} SELECT client_id, place FROM result ANTI JOIN history USING ({VISIT_KEY_SQL})",
    )
    model_hits, baseline_hits = (
        run.value(
            f"{ctes} SELECT count(*) FROM {name} SEMI JOIN later USING ({VISIT_KEY_SQL})"
        )
        for name in ("result", "popular")
    )
    assert not learnable or model_hits >= 0.5 * baseline_hits > 0


@parametrize_datasets("load_predictions_into_graph")
def test_sampled_predictions_are_loaded_as_edges_and_users(run, learnable):
    run.assert_equals(
        f"WITH {NEW_EDGES_SQL} FROM new_edges", "SELECT * EXCLUDE (stars) FROM result"
    )
    edges_sql = (
        "SELECT user_id, movie_id FROM (FROM rated_edges UNION ALL BY NAME FROM result)"
    )
    stored_edges_df = run.store.read(graph_load.RATED)
    assert rows(stored_edges_df, "user_id", "movie_id") == table_rows(
        run.sql(edges_sql)
    )
    expected_users = run.sql(f"SELECT DISTINCT user_id FROM ({edges_sql})")
    assert rows(run.store.read(graph_load.USERS), "user_id") == table_rows(
        expected_users
    )
    user_factors, item_factors = load_saved_factors(run)
    predictions_sql = (
        f"WITH {PAIRS} SELECT user_id, item_id, stars FROM result NATURAL JOIN pairs"
    )
    for user, item, stars in table_rows(run.sql(predictions_sql)):
        assert stars == pytest.approx(user_factors[user] @ item_factors[item])


@parametrize_datasets("predicted_director_fans")
def test_directors_gain_fans_from_predicted_edges(run, learnable):
    run.assert_equals(
        f"""WITH {NEW_EDGES_SQL}, {GRAPH},
        fans AS (SELECT DISTINCT director_id, user_id, 1 AS fan FROM high NATURAL JOIN directed)
        SELECT director_id, user_id, count(*) AS new_edges, count(fan) > 0 AS was_fan
        FROM new_edges JOIN directed USING (movie_id) LEFT JOIN fans USING (director_id, user_id)
        GROUP BY ALL""",
        """SELECT * EXCLUDE (best_stars, is_fan) FROM result
        WHERE is_fan = (was_fan OR best_stars >= 4)""",
    )


@parametrize_datasets("film_ratings_batch")
def test_batch_job_reports_every_output(run, learnable):
    def count_rows(source):
        return run.value(f"WITH {NEW_EDGES_SQL} SELECT count(*) FROM {source}")

    num_users = count_rows("(SELECT DISTINCT user_id FROM train)")
    assert table_rows(run.table) == [
        (
            "evaluation",
            count_rows(f"test WHERE {KNOWN_USER_AND_ITEM_SQL}"),
            pytest.approx(rmse(run, "test")),
        ),
        ("item_factors", count_rows("(SELECT DISTINCT item_id FROM train)"), None),
        ("new_edges", count_rows("new_edges"), None),
        (
            "new_users",
            count_rows("(SELECT DISTINCT user_id FROM new_edges WHERE new_user)"),
            None,
        ),
        ("predictions", count_rows(f"pairs WHERE {KNOWN_USER_AND_ITEM_SQL}"), None),
        ("rating_samples", run.sql(films_sql.SAMPLE_USER_RATINGS).num_rows, None),
        ("recommendations", 10 * num_users, None),
        ("titles", count_rows("titles"), None),
        ("user_factors", num_users, None),
    ]


@pytest.mark.query("query_loaded_graph", "sf0.01")
def test_loaded_graph_queries_include_existing_and_new_edges(run):
    def build_result_sql(query_name, columns):
        return f"SELECT {columns} FROM result WHERE question = '{query_name}'"

    run.assert_equals(
        f"WITH {NEW_EDGES_SQL} SELECT user_id, movie_id FROM new_edges",
        build_result_sql("new_edges", "user_id, movie_id"),
    )
    added_edges_sql = build_result_sql("new_edges", "NULL, user_id, movie_id, stars")
    all_edges_cte = (
        f"WITH rated_edges AS (FROM main.rated_edges UNION ALL {added_edges_sql})"
    )
    aggregations = {
        "director_fans": ("director_id", "user_id,", "count(*)"),
        "director_repeat_fans": ("director_id", "user_id,", "max(liked_movies)"),
        "costar_liked_movies": ("actor_id", "movie_id,", "count(*)"),
        "costar_untapped_audience": ("actor_id", "user_id,", "max(loved_movies)"),
        "directors_with_fans": ("director_id", "", "max(high_ratings)"),
    }
    for query_name, (person_col, extra_key, agg_expr) in aggregations.items():
        reference_sql = getattr(graph_sql, query_name.upper())
        columns = f"{person_col} AS person_id, {extra_key} {agg_expr} AS matches"
        run.assert_equals(
            f"{all_edges_cte} SELECT {columns} FROM ({reference_sql}) GROUP BY ALL",
            build_result_sql(query_name, f"person_id, {extra_key} matches"),
        )
    titles_sql = f"{all_edges_cte} FROM ({graph_sql.RATED_MOVIE_TITLES})"
    run.assert_equals(titles_sql, build_result_sql("rated_movie_titles", "title"))


@pytest.mark.query("user_reports_from_saved_model", "sf0.01")
def test_user_reports_include_recommendations_samples_and_unknown_users(run):
    build_section_sql = "SELECT {} FROM result WHERE section = '{}'".format
    requested_users_sql = f"WITH {PAIRS} SELECT user_id FROM pairs"
    run.assert_equals(
        f"FROM ({films_sql.SAMPLE_USER_RATINGS}) WHERE user_id IN ({requested_users_sql})",
        build_section_sql("user_id, place, item_id, title, stars AS rating", "rated"),
    )
    (users, items), requested = load_saved_factors(run), {
        user for (user,) in table_rows(run.sql(requested_users_sql))
    }
    unknown_rows = table_rows(
        run.sql(build_section_sql("user_id, place, item_id, title, stars", "unknown"))
    )
    assert unknown_rows == [
        (user, 1, None, None, None) for user in sorted(requested - users.keys())
    ]
    item_matrix = np.array(list(items.values()))
    top_scores = [
        np.sort(item_matrix @ users[user])[:-11:-1]
        for user in sorted(requested & users.keys())
    ]
    scores = table_rows(
        run.sql(build_section_sql("user_id, place, stars", "recommended"))
    )
    assert [score for *_, score in scores] == pytest.approx(
        np.concatenate(top_scores).tolist()
    )
