"""Item-to-item recommendations by exact Jaccard similarity of the items' fan sets.

Co-occurrence counts (shared fans) are a sparse matrix product computed in two parts. A fixed number
of popular items account for most likes, and their pairs repeat across users, so they are aggregated
in tiles: each user's likes are shuffled as a few short lists, regardless of catalogue size. Pairs
involving any other item are pruned before the shuffle unless they could rank in the top n. The
ratio of two items' fan counts is an upper bound on their similarity, and must reach a known lower
bound on the item's n-th highest similarity.

The few prolific users who like much of the catalogue would still make the product dense, so they
are excluded from it. Instead, each item has a bitmask of the prolific users who like it. Counting
only those users, the items with the fewest fans for a given mask are the most similar to any other
item, so only they need to be added to the product's candidate pairs, and the result stays exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickreel.operators.joins import (
    symmetrize_pairs,
    lookup_join,
    union_all,
    with_group_size,
)
from clickreel.operators.ranking import top_k
from clickreel.operators.ratings import HIGH_RATING
from clickreel.recommender.lists import DEFAULT_LIST_LENGTH
from clickreel.session import parallelism
from clickreel.storage.scratch import materialize, materialize_with_count

PROLIFIC_LIKES = 2_000
POPULAR_ITEMS = 2_048
_MASK_BITS = 10
_BLOCKS = 11
_ITEMS_PER_LIST = 1_024
_LIKES_PER_TASK = 100_000
_TILES_PER_TASK = 8
_PROFILE = ("id", "fans", "mask")
# Flat grouping columns keep an aggregation in Spark's fast hash map.
_ITEM, _OTHER = (
    [f"{side}_{field}" for field in _PROFILE] for side in ("item", "other")
)


def find_similar_items_by_fans(
    ratings: DataFrame,
    n: int = DEFAULT_LIST_LENGTH,
    prolific_likes: int = PROLIFIC_LIKES,
    popular_items: int = POPULAR_ITEMS,
) -> DataFrame:
    """Return each item's ``n`` most similar items among those that share a fan with it.

    ``prolific_likes`` and ``popular_items`` only tune performance and never change the result.
    """
    high_ratings = ratings.filter(col("rating") >= HIGH_RATING)
    likes, like_count = materialize_with_count(
        high_ratings.select("user_id", "item_id").distinct()
    )
    prolific_users = _find_prolific_users(likes, prolific_likes)
    user_bits = [
        when(col("user_id") == user, 1 << bit)
        for bit, user in enumerate(prolific_users)
    ]
    profile = struct(
        col("item_id").alias("id"),
        count("*").alias("fans"),
        bit_or(coalesce(*user_bits, lit(0))).alias("mask"),
    )
    items = materialize(likes.groupBy("item_id").agg(profile.alias("item")))
    regular_likes = lookup_join(
        likes.filter(~col("user_id").isin(prolific_users)), items, "item_id"
    )
    num_partitions = max(parallelism(likes.sparkSession), like_count // _LIKES_PER_TASK)
    fan_cutoff = _get_fan_count_cutoff(items, popular_items)
    popular_pairs = _count_tiled_cooccurrences(
        regular_likes.filter(col("item.fans") > fan_cutoff), num_partitions
    )
    top_pairs = _score_and_rank_pairs(
        symmetrize_pairs(popular_pairs, "item", "other"), n
    )
    if fan_cutoff:
        top_pairs = materialize(top_pairs)
        rare_pairs = _score_and_rank_pairs(
            _count_candidate_pairs(
                regular_likes, top_pairs, fan_cutoff, n, num_partitions
            ),
            n,
        )
        top_pairs = _top_n_by_similarity(
            union_all(top_pairs, rare_pairs).drop("place"), n
        )
    if prolific_users:
        # Deduplicate with max: for a pair found by both methods, the product has the full count.
        candidates = union_all(
            top_pairs,
            _score_and_rank_pairs(
                _find_candidates_by_bitmask(items, len(prolific_users), n), n
            ),
        )
        deduplicated = candidates.groupBy("item_id", "similar_id").agg(
            F.max("shared_fans").alias("shared_fans"),
            F.max("similarity").alias("similarity"),
        )
        top_pairs = _top_n_by_similarity(deduplicated, n)
    return top_pairs.select(
        "item_id", "place", "similar_id", "shared_fans", "similarity"
    )


def _find_prolific_users(likes: DataFrame, more_than: int) -> list[int]:
    counts = likes.groupBy("user_id").count().filter(col("count") > more_than)
    return [
        row.user_id for row in counts.orderBy(desc("count"), "user_id").take(_MASK_BITS)
    ]


def _get_fan_count_cutoff(items: DataFrame, offset: int) -> int:
    """Return the fan count of the first item after the ``offset`` most popular, or 0 if none."""
    cutoff_row = items.select("item.fans").orderBy(desc("fans")).offset(offset).first()
    return cutoff_row.fans if cutoff_row else 0


def _count_tiled_cooccurrences(likes: DataFrame, num_partitions: int) -> DataFrame:
    """Return one (item, other, counted) row per unordered pair that shares a fan in ``likes``.

    More partitions do not shorten the item lists. Instead, each tile is salted by user and the
    partial counts are summed.
    """
    block = pmod(F.hash("item_id"), lit(_BLOCKS)).alias("row")
    item_lists = materialize(
        likes.groupBy("user_id", block).agg(collect_list("item").alias("items"))
    )
    salt_buckets = math.ceil(
        num_partitions * _TILES_PER_TASK / math.comb(_BLOCKS + 1, 2)
    )
    salt_cols = (
        [pmod(xxhash64("user_id"), lit(salt_buckets))] if salt_buckets > 1 else []
    )
    return (
        lookup_join(
            item_lists, item_lists.toDF("user_id", "column", "others"), "user_id"
        )
        .filter(col("row") <= col("column"))
        .repartition(num_partitions, "row", "column", *salt_cols)
        .select("row", "column", "others", inline("items").alias(*_ITEM))
        .select("*", inline("others").alias(*_OTHER))
        .filter((col("row") < col("column")) | (col("item_id") < col("other_id")))
        .groupBy("row", "column", *_ITEM, *_OTHER)
        .agg(count("*").alias("counted"))
        .select(_profile_struct("item"), _profile_struct("other"), "counted")
    )


def _count_candidate_pairs(
    likes: DataFrame, top_pairs: DataFrame, fan_cutoff: int, n: int, num_partitions: int
) -> DataFrame:
    """Return (item, other, counted) for pairs with a rare item that could rank in the top ``n``.

    A user with many likes is split into several item lists, which are joined to those likes in
    different tasks.
    """
    sized_likes = materialize(with_group_size(likes, "user_id", "liked"))
    num_chunks = ceil(col("liked") / _ITEMS_PER_LIST)
    by_chunk = sized_likes.groupBy(
        "user_id", pmod(xxhash64("item_id"), num_chunks).alias("part")
    )
    item_lists = materialize(by_chunk.agg(collect_list("item").alias("others")))
    probes = lookup_join(
        sized_likes,
        _compute_similarity_lower_bounds(item_lists, top_pairs, n),
        "item_id",
        "left",
    ).select(
        "user_id",
        explode(sequence(lit(0), num_chunks - 1)).alias("part"),
        coalesce("floor", lit(0.0)).alias("floor"),
        *[col("item")[field].alias(name) for field, name in zip(_PROFILE, _ITEM)],
    )
    min_fans = least("item_fans", "other_fans")
    max_fans = greatest("item_fans", "other_fans")
    return (
        probes.repartition(num_partitions, "user_id", "part")
        .join(item_lists, ["user_id", "part"])
        .select(*_ITEM, "floor", inline("others").alias(*_OTHER))
        .filter((col("item_id") != col("other_id")) & (min_fans <= fan_cutoff))
        .filter(min_fans / max_fans >= col("floor"))
        .groupBy(*_ITEM, *_OTHER)
        .agg(count("*").alias("counted"))
        .select(_profile_struct("item"), _profile_struct("other"), "counted")
    )


def _compute_similarity_lower_bounds(
    item_lists: DataFrame, top_pairs: DataFrame, n: int
) -> DataFrame:
    """Return (item_id, floor): a lower bound on the item's ``n``-th highest similarity, or null.

    The bound is the greater of the similarity at rank ``n`` in ``top_pairs`` and the similarity
    that a single shared fan guarantees with the rarest items of a list containing the item.
    """
    list_cutoffs = item_lists.select(
        "others", get(sort_array("others.fans"), n).alias("fans")
    )
    single_fan_bounds = list_cutoffs.select(
        "fans", explode("others").alias("item")
    ).select(
        col("item.id").alias("item_id"),
        _jaccard(lit(1), col("item.fans"), col("fans")).alias("similarity"),
    )
    nth_rank_bounds = top_pairs.filter(col("place") == n).select(
        "item_id", "similarity"
    )
    by_item = union_all(single_fan_bounds, nth_rank_bounds).groupBy("item_id")
    return by_item.agg(F.max("similarity").alias("floor"))


def _profile_struct(side: str) -> Column:
    return struct([col(f"{side}_{field}").alias(field) for field in _PROFILE]).alias(
        side
    )


def _find_candidates_by_bitmask(items: DataFrame, bit_count: int, n: int) -> DataFrame:
    """Return the pairs that could rank in an item's top ``n`` through prolific users alone."""
    order_by = ["other.fans", "other.id"]
    masked_items = items.select("item.mask", "item").filter(col("mask") != 0)
    rarest_per_mask = top_k(
        masked_items.toDF("other_mask", "other"), ["other_mask"], order_by, n + 1
    )
    bit = explode(lit([1 << position for position in range(bit_count)]))
    rarest_per_mask = rarest_per_mask.withColumn("bit", bit).filter(
        "other_mask & bit != 0"
    )
    masks = (
        masked_items.select("mask")
        .distinct()
        .withColumn("bit", bit)
        .filter("mask & bit != 0")
    )
    overlaps = masks.join(rarest_per_mask, "bit").groupBy("mask", "other").count()
    candidates = top_k(overlaps, ["mask", "count"], order_by, n + 1)
    pairs = lookup_join(masked_items, candidates, "mask").filter(
        col("item.id") != col("other.id")
    )
    return pairs.select("item", "other", lit(0).cast("bigint").alias("counted"))


def _score_and_rank_pairs(pairs: DataFrame, n: int) -> DataFrame:
    shared_fans = col("counted") + F.bit_count(
        col("item.mask").bitwiseAND(col("other.mask"))
    )
    scored = pairs.select(
        col("item.id").alias("item_id"),
        col("other.id").alias("similar_id"),
        shared_fans.alias("shared_fans"),
        _jaccard(shared_fans, col("item.fans"), col("other.fans")).alias("similarity"),
    )
    return _top_n_by_similarity(scored, n)


def _top_n_by_similarity(scored: DataFrame, n: int) -> DataFrame:
    return top_k(scored, ["item_id"], [desc("similarity"), "similar_id"], n)


def _jaccard(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    return intersection_size / (left_size + right_size - intersection_size)
