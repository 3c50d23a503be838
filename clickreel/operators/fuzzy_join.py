"""An exact edit-distance join that uses shared segments as blocking keys.

If a text is split into ``k + 1`` segments, any text within ``k`` edits contains one of them
unchanged at nearly the same position (Li et al., "Pass-Join", 2011). Segments can therefore serve
as equi-join keys. When many texts share a segment, as titles with a common prefix do, the same
property holds for the remaining text, so oversized blocks are split recursively before comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from clickreel.operators.joins import lookup_join, union_all
from clickreel.storage.scratch import materialize, materialize_with_count

MAX_COMPARISONS_PER_TEXT = 64


def fuzzy_join_texts(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    max_comparisons: int = MAX_COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Join (scope, text) rows with the same scope and an edit distance of at most ``max_edits``.

    Returns distinct (scope, left_text, right_text, edits). ``max_comparisons`` only controls when a
    block is split further; it does not affect the result.
    """
    texts = union_all(
        left.withColumn("is_left", lit(True)), right.withColumn("is_left", lit(False))
    ).withColumns({"block": xxhash64("scope"), "rest": col("text")})
    final_blocks, oversized_count = [], 1
    while oversized_count:
        blocks = materialize(_split_into_blocks(texts, max_edits))
        oversized, oversized_count = materialize_with_count(
            _find_oversized_blocks(blocks, max_edits, max_comparisons)
        )
        final_blocks.append(
            lookup_join(blocks, oversized, "block", "left_anti")
            if oversized_count
            else blocks
        )
        texts = lookup_join(blocks, oversized, "block", "left_semi").distinct()

    blocks = union_all(*final_blocks)
    left_texts = blocks.filter("is_left").select(
        "block", "scope", col("text").alias("left_text")
    )
    right_texts = blocks.filter("NOT is_left").select(
        "block", "scope", col("text").alias("right_text")
    )
    return (
        left_texts.join(right_texts, ["block", "scope"])
        .withColumn("edits", levenshtein("left_text", "right_text", max_edits))
        .filter(col("edits") >= 0)
        .drop("block")
        .distinct()
    )


def _split_into_blocks(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign right texts to one block per segment, and left texts to all blocks they may match."""
    offsets = range(-max_edits, max_edits + 1)
    segments = range(max_edits + 1)
    # Some unchanged segment i has at most i edits before it and the remaining edits after it.
    # Earlier edits move it by ``shift``; all edits change the left text's length by ``length_delta``.
    probes = [
        (segment, shift, length_delta)
        for segment in segments
        for shift in offsets
        for length_delta in offsets
        if abs(shift) <= segment and abs(length_delta - shift) <= max_edits - segment
    ]
    segment_specs = when(col("is_left"), _build_segment_array(probes)).otherwise(
        _build_segment_array([(i, 0, 0) for i in segments])
    )
    start, end = (
        expr(f"int((segment + {n}) * length DIV {len(segments)})") for n in (0, 1)
    )
    segmented = (
        texts.select("scope", "text", "is_left", "block", "rest", inline(segment_specs))
        .withColumn("length", length("rest") - col("growth"))
        .withColumns({"start": start + col("shift"), "end": end + col("shift")})
        .filter("length >= 0 AND start >= 0 AND end <= length(rest)")
    )
    segment_text = substr("rest", col("start") + 1, col("end") - col("start"))
    return segmented.select(
        "scope",
        "text",
        "is_left",
        "length",
        xxhash64("block", "length", "segment", segment_text).alias("block"),
        concat(F.left("rest", "start"), substr("rest", col("end") + 1)).alias("rest"),
    )


def _build_segment_array(specs: list[tuple[int, int, int]]) -> Column:
    structs = (
        f"named_struct('segment', {i}, 'shift', {s}, 'growth', {g})"
        for i, s, g in specs
    )
    return expr(f"array({', '.join(structs)})")


def _find_oversized_blocks(
    blocks: DataFrame, max_edits: int, max_comparisons: int
) -> DataFrame:
    """Return blocks that exceed ``max_comparisons`` per text and have enough text left to split."""
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    comparisons = left_count.cast("double") * right_count / count("*")
    return (
        blocks.filter(col("length") > max_edits)
        .groupBy("block")
        .agg(comparisons.alias("comparisons"))
        .filter(col("comparisons") > max_comparisons)
        .select("block")
    )
