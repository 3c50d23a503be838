"""Test nearest-neighbour recall, scores and ranking against brute-force search."""

import math

import numpy as np

from clickreel.llm import queries
from clickreel.llm.graph_partition import partition_graph, find_nearest_rows
from clickreel.llm.neighbours import IndexOptions, build_index
from tests.support import assert_same_rows, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(num_vectors, num_clusters=40):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(num_clusters, 24))
    return (
        centroids[np.arange(num_vectors) % num_clusters]
        + rng.normal(0, 0.3, (num_vectors, 24))
    ).astype("f4")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


def recall(results, vectors, query_ids, k=5):
    """Return recall@k, asserting that each query has k ranked results with exact cosine scores."""
    hits = 0
    assert [row[:2] for row in results] == [
        (n, rank + 1) for n in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        similarities = l2_normalize(vectors) @ l2_normalize(vectors)[query_id]
        similarities[query_id] = -np.inf
        _, _, ids, scores = zip(*results[k * i : k * i + k])
        np.testing.assert_allclose(scores, similarities[list(ids)], rtol=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return hits / len(results)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = find_nearest_rows(
        l2_normalize(generate_clustered_vectors(2_000)), np.arange(2_000), 10
    )
    labels = partition_graph(neighbours, 10, np.random.default_rng(2))
    assert 190 <= np.bincount(labels).min() and np.bincount(labels).max() <= 210
    assert (labels[neighbours] != labels[:, None]).mean() < 0.1


def test_clustered_vectors_need_few_probes_beyond_training_sample(frame):
    vectors = generate_clustered_vectors(6_000)
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(
        vectors_df, IndexOptions(sample_rows=2_000, partitions=20, tile_rows=100)
    )
    assert index.sizes.sum() == 6_000 and index.router.probes <= 3
    results = rows(index.search(vectors_df.filter("vec_id % 10 = 0"), 5))
    assert recall(results, vectors, range(0, 6_000, 10)) >= 0.95


def test_search_meets_recall_target_on_unclustered_vectors(frame):
    vectors = np.random.default_rng(3).normal(size=(5_000, 64)).astype("f4")
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df, IndexOptions(sample_rows=2_000))
    assert index.router.probes < len(index.sizes)
    results = rows(index.search(vectors_df.filter("vec_id % 50 = 0"), 5))
    assert recall(results, vectors, range(0, 5_000, 50)) >= 0.9


def test_duplicate_vectors_across_tiles_break_ties_by_lowest_id(frame):
    vectors = generate_clustered_vectors(1_500)
    vectors[::3] = vectors[0]
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df, IndexOptions(tile_rows=64))
    result_df = index.search(vectors_df.filter("vec_id IN (3, 900)"), 3)
    assert [vec_id for *_, vec_id in rows(result_df, "query_id", "rank", "vec_id")] == [
        0,
        6,
        9,
        0,
        3,
        6,
    ]


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(
    frame, with_clashes
):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 3.0]), (2, [0.0, 3.0]), (3, [-1e-30, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = with_clashes(
        frame(
            [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
            VECTOR_SCHEMA,
        )
    )
    expected = [(1, 1, 2, 0.0), (1, 2, 3, -1.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0)]
    expected += [(3, 1, 2, 0.0), (3, 2, 1, -1.0)]
    assert_same_rows(rows(build_index(vectors_df).search(vectors_df, 5)), expected)


def test_handles_empty_tables(frame):
    empty_df = frame([], VECTOR_SCHEMA)
    one_row_df = frame([(1, [1.0])], VECTOR_SCHEMA)
    assert (
        rows(build_index(empty_df).search(one_row_df, 5))
        == rows(build_index(one_row_df).search(empty_df, 5))
        == []
    )


def test_report_meets_recall_target_on_corpus_embeddings(spark, corpus_dir, supplied):
    embeddings = supplied("embeddings", "embedding")
    vectors = np.array([embeddings[n] for n in range(len(embeddings))])
    results = rows(queries.nearest_embeddings(spark, corpus_dir))
    assert recall(results, vectors, range(0, len(vectors), 50)) >= 0.9
