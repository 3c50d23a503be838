"""Near-duplicate detection with SimHash and a meet-in-the-middle neighbour search.

Two fingerprints within Hamming distance ``d`` share a variant at most ``ceil(d / 2)`` bits from
each, so a single shuffle on those variants co-locates every near-duplicate pair.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    first,
    lit,
)

from clickreel.llm.batches import map_texts
from clickreel.llm.frames import document_key, get_unique_column_name, exclude_keys
from clickreel.operators.components import find_connected_components
from clickreel.operators.joins import lookup_join
from clickreel.session import parallelism
from clickreel.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_MAX_SUPPORTED_DISTANCE = 4


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle is treated as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text, lambda texts: [_simhash(t, shingle_words) for t in texts], "long"
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(hashes, np.uint64)
        .view(np.uint8)
        .reshape(-1, _FINGERPRINT_BITS // 8)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_BATCH])
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hash_bytes)).view(np.int64).item()


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified (fingerprint, neighbour) edges connecting all pairs within ``max_distance``.

    ``fingerprints`` must be distinct, which limits each variant to one Hamming ball: 65
    fingerprints at the default distance. Each is paired only with the one nearest to the variant.
    This preserves connectivity, because the fingerprint nearest to the midpoint of a near-duplicate
    pair is within ``max_distance`` of both.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {_MAX_SUPPORTED_DISTANCE} bits"
        )
    partitioned = fingerprints.repartition(
        parallelism(fingerprints.sparkSession), "fingerprint"
    )
    exploded = partitioned.select(
        "fingerprint", explode(_build_bit_masks((max_distance + 1) // 2)).alias("mask")
    )
    variants = exploded.select(
        col("fingerprint").bitwiseXOR(col("mask")).alias("variant"), "mask"
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    collisions = variants.withColumn("nearest", first("mask").over(variant_window))
    pairs = collisions.filter(col("mask") != col("nearest")).select(
        col("variant").bitwiseXOR(col("mask")).alias("fingerprint"),
        col("variant").bitwiseXOR(col("nearest")).alias("neighbour"),
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("neighbour")))
    return pairs.distinct().filter(hamming_distance <= max_distance)


def _build_bit_masks(radius: int) -> Column:
    """Return an array of all longs with at most ``radius`` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    return lit(masks.view(np.int64))


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return (key, fingerprint, first) per row, where ``first`` is its cluster's smallest key."""
    key = document_key(id_col, text_col).alias("key")
    simhash = fingerprint(text_col, shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select(key, simhash))
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first_equal"))
    )
    edges = find_near_duplicate_edges(fingerprints.select("fingerprint"), max_distance)
    components = find_connected_components(edges, "fingerprint", "neighbour").toDF(
        "fingerprint", "group"
    )
    members = materialize(fingerprints.join(components, "fingerprint"))
    min_keys = members.groupBy("group").agg(F.min("first_equal").alias("first_near"))
    canonical_keys = lookup_join(members, min_keys, "group").select(
        "fingerprint", "first_near"
    )
    clusters = fingerprints.join(canonical_keys, "fingerprint", "left").select(
        "fingerprint", coalesce("first_near", "first_equal").alias("first")
    )
    return lookup_join(doc_fingerprints, clusters, "fingerprint")


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, fingerprint, component_id) for each input row, including duplicate rows.

    ``component_id`` is the smallest id reachable through fingerprints at most ``max_distance`` bits
    apart; it is null only if every id in the cluster is null. Texts with no words form one cluster.
    Fingerprints are deduplicated first, so exact duplicates do not add to the cost of the search.
    """
    return _cluster_near_duplicates(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with columns unchanged."""
    clusters = _cluster_near_duplicates(
        docs, shingle_words, max_distance, id_col, text_col
    )
    key_counts = clusters.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicates, (num_keys_to_restore,) = materialize_with_metrics(
        key_counts.filter(~col("stays") | (col("count") > 1)), count_if("stays")
    )
    key = document_key(id_col, text_col)
    key_col = get_unique_column_name(docs, "key")
    unique_docs = exclude_keys(docs, key, duplicates.select("key"))
    if not num_keys_to_restore:
        return unique_docs
    keys_to_restore = duplicates.filter("stays").select(col("key").alias(key_col))
    deduped = (
        docs.withColumn(key_col, key)
        .join(keys_to_restore, key_col, "left_semi")
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduped.drop(key_col))
