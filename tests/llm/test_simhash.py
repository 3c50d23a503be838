"""Test SimHash fingerprints and near-duplicate clusters against reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from clickreel.llm import queries
from clickreel.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_classes,
    find_near_duplicate_edges,
)
from tests.support import rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(vertices, edges):
    parents = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parents[vertex] != vertex:
            vertex = parents[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {vertex: find_root(vertex) for vertex in vertices}


def reference_hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprint_matches_reference_on_edge_case_texts(docs):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        "É é\xa0x\x1cy\x0bz",
        "w x " * 70_000,
    ]
    actual = rows(docs(texts).select("doc_id", fingerprint("text")))
    assert [value % 2**64 for _, value in actual] == [
        reference_simhash(text) for text in texts
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(docs):
    assert rows(docs(["a b c"]).select(fingerprint("text") == xxhash64("text"))) == [
        (True,)
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(frame, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit for bit in rng.sample([*range(10), 63], rng.randint(1, 5))
            )
            fingerprints.add(value - 2**64 * (value >= 2**63))
    edges = rows(
        find_near_duplicate_edges(
            frame([(value,) for value in fingerprints], "fingerprint bigint"), distance
        )
    )
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if reference_hamming_distance(*pair) <= distance
    ]
    assert all(reference_hamming_distance(*edge) <= distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def brute_force_clusters(texts):
    """Return (doc_id, fingerprint, component_id) rows by comparing all pairs of documents."""
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    near_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if reference_hamming_distance(hashes[a], hashes[b]) <= 2
    ]
    components = reference_connected_components(hashes, near_pairs)
    return [(doc_id, hashes[doc_id], components[doc_id]) for doc_id in sorted(hashes)]


def test_near_duplicates_are_clustered_transitively(docs):
    words = [f"w{n}" for n in range(700)]
    texts = {-start: " ".join(words[start : start + 600]) for start in range(100)}
    expected = brute_force_clusters(texts)
    assert any(
        a[2] == b[2] and reference_hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )
    actual = rows(near_duplicate_classes(docs(texts.items())))
    assert [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ] == expected


def test_report_matches_brute_force(spark, corpus_dir, supplied):
    expected = brute_force_clusters(supplied("documents", "text"))
    report_df = queries.near_duplicate_documents(spark, corpus_dir)
    assert rows(report_df) == [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]


EDGE_CASE_DOCUMENTS = [
    (5, "a b c"),
    (5, "a b c"),
    (7, "A  B c"),
    (None, "a b c"),
    (5, "other"),
    (None, "nameless"),
]
EDGE_CASE_DOCUMENTS += [(9, None), (8, ""), (None, "also nameless")]


def test_clustering_includes_every_edge_case_row(docs, with_clashes):
    components = rows(
        near_duplicate_classes(with_clashes(docs(EDGE_CASE_DOCUMENTS))),
        "doc_id",
        "component_id",
    )
    assert (
        components
        == [(5, 5)] * 3 + [(7, 5), (8, 8), (9, 8), (None, 5)] + [(None, None)] * 2
    )


def test_keeps_exactly_one_row_per_cluster(docs, with_clashes, either_join):
    input_df = with_clashes(docs(EDGE_CASE_DOCUMENTS))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert rows(deduped_df, "doc_id", "text", "key") == [
        (*row, "mine")
        for row in [
            EDGE_CASE_DOCUMENTS[0],
            (5, "other"),
            (8, ""),
            (None, "also nameless"),
            (None, "nameless"),
        ]
    ]


def test_handles_empty_input(docs):
    assert rows(drop_near_duplicates(docs([]))) == []
