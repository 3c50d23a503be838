"""Exact and fuzzy line deduplication using a deletion-neighbourhood join.

Lines within the maximum edit distance share a deletion variant (Bocek, Hunt and Stiller, 2007).
Exact duplicates are removed first, so even a heavily repeated line enters the join only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from clickreel.llm.edits import VariantHasher, is_within_edit_distance
from clickreel.llm.frames import (
    document_key,
    broadcast_if_small,
    get_unique_column_name,
)
from clickreel.operators.joins import lookup_join
from clickreel.session import parallelism
from clickreel.storage.scratch import materialize

_VARIANT_SCHEMA = "variant long, turn long, closed byte, spare byte"
_VARIANTS_PER_BATCH = 1 << 18


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove duplicate lines from each text and list their line numbers in ``removed_lines``.

    A line is removed if it is within ``max_edits`` character insertions, deletions or substitutions
    of any earlier line in the corpus, ordered by id and then by zero-based line number. Lines are
    split on line feeds. Blank lines are kept, as are null texts and documents that lose every line.
    Null ids sort last, and rows with the same id and text get the same result. An existing
    ``removed_lines`` column is replaced.

    Each near-duplicate candidate generates about ``(2 * length) ** max_edits`` variants, so
    ``max_edits`` above one is only practical for short lines.
    """
    temp_col = get_unique_column_name(docs, "cut")
    line_numbers = array_sort(collect_set("place.line_no")).alias("numbers")
    removals = (
        find_duplicate_lines(docs, max_edits, id_col, text_col)
        .groupBy("place.key")
        .agg(line_numbers)
    )
    removals = removals.select(struct("key", "numbers").alias(temp_col))
    removals = broadcast_if_small(removals, 4 * size(col(temp_col)["numbers"]) + 96)
    joined = docs.join(
        removals, document_key(id_col, text_col) == col(temp_col)["key"], "left"
    )
    removed_lines = col(temp_col)["numbers"]
    text = col(text_col)
    columns = {
        text_col: when(removed_lines.isNull(), text).otherwise(
            _remove_lines(text, removed_lines)
        ),
        "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
    }
    return joined.withColumns(columns).drop(temp_col)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the sorted ``line_numbers``, splitting the text only once."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(line_numbers, -1)
        stops = array_append(line_numbers, size(lines))
        return flatten(
            zip_with(starts, stops, lambda a, b: F.slice(lines, a + 2, b - a - 1))
        )

    return array_join(transform(array(split(text, "\n")), get_remaining_lines)[0], "\n")


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (place, earlier), locating each line ``dedup_lines`` removes and a line it duplicates.

    Both are structs of the document's ``key`` and the ``line_no``.
    """
    if max_edits < 0:
        raise ValueError("the edit bound cannot be negative")
    exploded = docs.select(
        document_key(id_col, text_col).alias("key"),
        posexplode(split(text_col, "\n")).alias("line_no", "line"),
    )
    lines = exploded.filter(col("line").rlike(r"\S"))
    lines = lines.select(struct("key", "line_no").alias("place"), "line")
    digest = unhex(md5("line")).alias("digest")
    digests = materialize(
        lines.select("place", digest, _hash_segments(max_edits).alias("segments"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("place").alias("earlier"), count("*").alias("n")
    )
    annotated = digests.join(
        broadcast_if_small(groups.filter(col("n") > 1).drop("n")), "digest", "left"
    )
    is_duplicate = coalesce(col("earlier") < col("place"), lit(False))
    exact_duplicates = annotated.filter(is_duplicate).select("place", "earlier")
    if max_edits == 0:
        return exact_duplicates
    candidate_positions = broadcast_if_small(
        _find_candidate_lines(annotated.filter(~is_duplicate))
    )
    candidates = lines.join(candidate_positions, "place", "left_semi")
    return exact_duplicates.union(
        _find_near_duplicate_lines(candidates.distinct(), max_edits)
    )


def _hash_segments(max_edits: int) -> Column:
    """Hash a line's segments so that any two lines within ``max_edits`` share at least one hash.

    If the shorter of two such lines is split into ``max_edits + 1`` segments, at least one is
    unedited. Each line therefore hashes the segments for every length that it or a shorter match
    may have, at every offset that edits before and after the segment can cause (Li et al., 2011).
    """
    length = F.length("line").cast("long")
    num_segments = max_edits + 1
    hashes = []
    for length_diff in range(num_segments):
        shorter_length = length - length_diff
        for segment in range(num_segments):
            start, stop = (
                floor(shorter_length * n / num_segments).cast("int")
                for n in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                content = substring("line", start + shift + 1, stop - start)
                hashes.append(xxhash64(shorter_length, lit(segment), content))
    return array_distinct(array(*hashes))


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return the positions of lines that share a segment hash; no others can be near-duplicates."""
    segments = distinct_lines.select("place", explode("segments").alias("segment"))
    shared_segments = segments.groupBy("segment").count().filter(col("count") > 1)
    candidates = segments.join(
        broadcast_if_small(shared_segments.select("segment"), 16),
        "segment",
        "left_semi",
    )
    return candidates.select("place").distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return (place, earlier) for each line within ``max_edits`` of an earlier line.

    The input lines must be distinct. Each variant is aggregated, with a map-side combine, to its
    earliest line per ``closed`` count. A line is compared only with that one, which avoids a
    quadratic number of pairs when many lines share a variant.
    """
    ordered = lines.repartitionByRange(parallelism(lines.sparkSession), "place")
    ordered = ordered.sortWithinPartitions("place")
    lines = materialize(ordered.withColumn("turn", monotonically_increasing_id()))
    repartitioned = lines.select("turn", "line").repartition(
        parallelism(lines.sparkSession), "turn"
    )
    variants = repartitioned.mapInArrow(
        lambda batches: _generate_variant_batches(batches, max_edits), _VARIANT_SCHEMA
    )

    line_id = col("turn")
    earliest_ids = [
        F.min(when(col("closed") <= n, line_id)) for n in range(max_edits + 1)
    ]
    shared_variants = variants.groupBy("variant").agg(
        array(*earliest_ids).alias("earliest"), F.max(line_id).alias("last")
    )
    shared_variants = shared_variants.filter(
        col("earliest")[max_edits] < col("last")
    ).drop("last")
    matches = variants.join(broadcast_if_small(shared_variants), "variant")
    matches = matches.select("turn", col("earliest")[col("spare")].alias("partner"))
    pairs = matches.filter(col("partner") < line_id).distinct()

    earlier_lines = lines.toDF("earlier", "earlier_line", "partner")
    pairs = lookup_join(lookup_join(pairs, earlier_lines, "partner"), lines, "turn")
    verified = pairs.filter(_make_edit_check_udf(max_edits)("line", "earlier_line"))
    return verified.groupBy("place").agg(F.min("earlier").alias("earlier"))


def _generate_variant_batches(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    hasher = VariantHasher(max_edits)
    buffer = []
    num_variants = 0
    for batch in batches:
        for line_id, line in zip(batch["turn"].to_pylist(), batch["line"].to_pylist()):
            for hashes, closed, spare in hasher.of(line):
                buffer.append((hashes, line_id, closed, spare))
                num_variants += len(hashes)
                if num_variants >= _VARIANTS_PER_BATCH:
                    yield _build_variant_batch(buffer)
                    buffer, num_variants = [], 0
    if buffer:
        yield _build_variant_batch(buffer)


def _build_variant_batch(
    groups: list[tuple[np.ndarray, int, int, int]],
) -> pa.RecordBatch:
    hashes, *metadata = zip(*groups)
    counts = [len(group) for group in hashes]
    line_ids, closed, spare = (np.repeat(values, counts) for values in metadata)
    columns = [
        np.concatenate(hashes),
        line_ids,
        closed.astype(np.int8),
        spare.astype(np.int8),
    ]
    return pa.record_batch(columns, names=["variant", "turn", "closed", "spare"])


def _make_edit_check_udf(max_edits: int) -> Callable[..., Column]:
    def check_edit_distance(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), other_lines.to_pylist())
        return pa.array(
            [is_within_edit_distance(*pair, max_edits) for pair in pairs], pa.bool_()
        )

    return arrow_udf(check_edit_distance, "boolean")
