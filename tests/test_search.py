"""Check top-k vector search against brute-force scoring."""

import numpy as np
import pytest

from clickreel.recommender.cones import Shard, unit
from clickreel.recommender.search import EXACT, NEARLY_EXACT, find_top_k_matches

ID_STEP = 3_000_000_007


@pytest.fixture
def search(frame):
    def make_vectors_df(matrix):
        records = [(n * ID_STEP, row) for n, row in enumerate(matrix.tolist())]
        return frame(records, "id bigint, vector array<double>")

    def run_search(queries, targets, k, exclusions=None, **options):
        if exclusions is not None:
            exclusions = frame(
                [(q * ID_STEP, t * ID_STEP) for q, t in exclusions],
                "q bigint, t bigint",
            )
        results = {query: [] for query in range(len(queries))}
        matches_df = find_top_k_matches(
            make_vectors_df(queries), make_vectors_df(targets), k, exclusions, **options
        )
        for query, rank, target, score in sorted(matches_df.collect()):
            results[query // ID_STEP].append((target // ID_STEP, score))
            assert rank == len(results[query // ID_STEP])
        return results

    return run_search


@pytest.mark.parametrize("limit", [10_000, 200], ids=["broadcast", "sharded"])
def test_exact_search_handles_duplicates_zero_vectors_and_exclusions(search, limit):
    rng = np.random.default_rng(1)
    targets = rng.normal(1, 1, (900, 6)) * rng.lognormal(0, 0.5, (900, 1))
    targets[:300], targets[300:305] = targets[0] * 3, 0
    queries = np.vstack(
        [rng.normal(0, 1, (60, 6)), np.zeros(6), -np.ones(6), targets[0]]
    )
    scores = queries @ targets.T
    allowed = rng.random(scores.shape) > 0.2
    allowed[0], allowed[1, 4:] = False, False
    exclusions = [*np.argwhere(~allowed).tolist(), (0, 0), (2, 5_000), (5_000, 2)]
    for query, matches in search(
        queries, targets, 10, exclusions, max_shard_targets=limit
    ).items():
        ids = [target for target, _ in matches]
        actual_scores = [score for _, score in matches]
        assert len(set(ids)) == len(ids) and allowed[query, ids].all()
        np.testing.assert_allclose(actual_scores, scores[query, ids], atol=1e-9)
        np.testing.assert_allclose(
            actual_scores, -np.sort(-scores[query, allowed[query]])[:10], atol=1e-5
        )


@pytest.mark.parametrize("limit", [100_000, 200], ids=["one shard", "many shards"])
@pytest.mark.parametrize(
    "scaled", [lambda vectors: vectors, unit], ids=["dot product", "cosine"]
)
def test_approximate_search_has_high_recall(search, limit, scaled):
    rng = np.random.default_rng(2)
    queries = rng.normal(0, 1, (150, 10))
    targets = scaled(rng.normal(0, 1, (4_000, 10)))
    thresholds = np.sort(queries @ targets.T, axis=1)[:, -10] - 1e-9
    results = search(queries, targets, 10, reach=NEARLY_EXACT, max_shard_targets=limit)
    hit_count = sum(
        score >= thresholds[query] for query in results for _, score in results[query]
    )
    assert all(len(matches) == 10 for matches in results.values())
    assert hit_count >= 0.95 * 10 * len(queries)


def test_returns_all_targets_when_fewer_than_k(search):
    assert search(np.array([[1.0]]), np.array([[-2.0], [3.0]]), 10) == {
        0: [(1, 3.0), (0, -2.0)]
    }


def test_cone_index_prunes_most_of_long_tail_catalog():
    rng = np.random.default_rng(3)
    targets = rng.normal(0, 1, (40_000, 4)) * rng.lognormal(0, 0.5, (40_000, 1))
    queries = rng.normal(0, 1, (50, 4))
    thresholds = np.sort(queries @ targets.T, axis=1)[:, -10]
    cones = Shard(np.arange(len(targets)), targets).cones
    assert cones.worth_visiting(queries, thresholds, EXACT).mean() < 0.2
