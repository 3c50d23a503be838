"""Approximate audience metrics using mergeable sketches, whose size is independent of traffic."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    left,
    length,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    split,
    struct,
    substr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from clickreel.functions.time import HOUR_MS, floor_ms
from clickreel.operators.ranking import number_rows
from clickreel.storage.scratch import materialize_with_count

# 2^14 registers or samples give a standard error of about 0.8%.
SKETCH_BITS = 14

# The error of a frequent-items sketch with m counters is at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Pre-merge map-side sketches across this many tasks to avoid a single-task bottleneck.
_MERGE_TASKS = 64


def distinct_sketch(column: str) -> Column:
    """Return an aggregate expression that builds a HyperLogLog (HLL) sketch of a column.

    Values are hashed first because the sketch ignores empty strings.
    """
    return hll_sketch_agg(xxhash64(column), SKETCH_BITS)


def sketch_topic_hours(views: DataFrame) -> DataFrame:
    """Count views and build an HLL sketch of clients per topic and hour."""
    return views.groupBy("topic", floor_ms("event_ms", HOUR_MS).alias("hour_ms")).agg(
        count("*").alias("views"), distinct_sketch("client_id").alias("clients")
    )


def merge_topic_hours(sketches: DataFrame) -> DataFrame:
    """Merge sketches built from disjoint sets of views by topic and hour."""
    return sketches.groupBy("topic", "hour_ms").agg(
        F.sum("views").alias("views"), hll_union_agg("clients").alias("clients")
    )


def topic_reach(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative unique visitors per topic."""
    cumulative = Window.partitionBy("topic").orderBy("hour_ms")
    return sketches.select(
        "topic",
        "hour_ms",
        "views",
        hll_sketch_estimate("clients").alias("visitors"),
        hll_sketch_estimate(hll_union_agg("clients").over(cumulative)).alias(
            "visitors_so_far"
        ),
    )


def topic_overlap(views: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of topics.

    Each topic is aggregated to one theta sketch first, which avoids a self-join on client ID.
    """
    audience = theta_sketch_agg(xxhash64("client_id"), SKETCH_BITS).alias("audience")
    sketches, num_topics = materialize_with_count(views.groupBy("topic").agg(audience))
    topics = number_rows(sketches, [], ["topic"], "number")
    left_topics = topics.filter(col("number") < num_topics).select(
        col("topic").alias("topic_a"),
        col("audience").alias("audience_a"),
        explode(sequence(col("number") + 1, lit(num_topics))).alias("number"),
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience")
    )
    return left_topics.join(topics.hint("shuffle_hash"), "number").select(
        "topic_a",
        col("topic").alias("topic_b"),
        least(intersection_size, union_size).alias("shared_clients"),
        union_size.alias("either_clients"),
    )


def heavy_hitters(
    views: DataFrame, min_share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find pages and clients with at least ``min_share`` of all views, without shuffling views.

    Counts are never underestimated, and are overestimated by at most ``error`` times total views.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    entities = array(
        struct(
            lit("page").alias("kind"),
            _encode_composite_key("topic", "page").alias("name"),
        ),
        struct(
            lit("client").alias("kind"),
            _encode_composite_key(lit(""), "client_id").alias("name"),
        ),
    )
    frequent_items = (
        views.select(inline(entities))
        .withColumn("task", pmod(spark_partition_id(), lit(_MERGE_TASKS)))
        .groupBy("kind", "task")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(name, {num_counters})").alias("sketch"),
        )
        .groupBy("kind")
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(
            "kind",
            "total",
            expr(f"inline(approx_top_k_estimate(sketch, {num_counters}))"),
        )
        .filter(col("count") >= F.round(col("total") * min_share, 6))
    )
    topic_length, key_text = (split("item", ":", 2)[i] for i in (0, 1))
    return frequent_items.select(
        "kind",
        left(key_text, topic_length.cast("int")).alias("topic"),
        substr(key_text, topic_length.cast("int") + 1).alias("entity"),
        col("count").alias("views"),
    )


def _encode_composite_key(topic: Column | str, entity: str) -> Column:
    """Encode a topic and entity as a length-prefixed key, so both can contain any character."""
    return concat(length(topic).cast("string"), lit(":"), topic, entity)


def arrival_delays(views: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delay percentiles per topic and arrival hour, within ``1 / accuracy`` rank error."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    delay = col("arrival_ms") - col("event_ms")
    return (
        views.groupBy("topic", floor_ms("arrival_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("views"),
            percentile_approx(delay, list(percentiles.values()), accuracy).alias(
                "delays"
            ),
        )
        .withColumns({name: col("delays")[i] for i, name in enumerate(percentiles)})
        .drop("delays")
    )
