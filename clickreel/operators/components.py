"""Connected components of an edge list of any size and diameter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from clickreel.operators.joins import symmetrize_pairs, lookup_join
from clickreel.storage.scratch import materialize, materialize_with_count


def find_connected_components(
    pairs: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (vertex, group) for each non-isolated vertex; ``group`` is a vertex of its component.

    Each iteration rehashes the vertices and contracts each into a nearby vertex with a minimal hash.
    This shrinks the graph by a constant factor regardless of its diameter (based on Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, edge_count = materialize_with_count(
        _deduplicate_edges(pairs, src_col, dst_col)
    )
    if not edge_count:
        return edges.toDF("vertex", "group")
    mappings = []
    while edge_count:
        mapping = materialize(_build_contraction_map(edges, salt=len(mappings)))
        mappings.append(mapping)
        relabelled = lookup_join(edges, mapping.toDF("a", "new_a"), "a")
        relabelled = lookup_join(relabelled, mapping.toDF("b", "new_b"), "b")
        edges, edge_count = materialize_with_count(
            _deduplicate_edges(relabelled, "new_a", "new_b")
        )
    return reduce(_compose_mappings, reversed(mappings))


def _deduplicate_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return edges.filter(col("a") != col("b")).distinct()


def _build_contraction_map(edges: DataFrame, salt: int) -> DataFrame:
    """Return the (vertex, group) mapping for one contraction step.

    Each vertex maps to its min-hash neighbour or to that neighbour's own min-hash neighbour,
    whichever hashes lower. Looking two hops ahead contracts a hub and all its leaves in one pass.
    """

    def vertex_hash(vertex_col: str) -> Column:
        return xxhash64(lit(salt), vertex_col)

    neighbours = symmetrize_pairs(edges, "a", "b").groupBy(col("a").alias("vertex"))
    min_neighbours = neighbours.agg(min_by("b", vertex_hash("b")).alias("near"))
    group = when(vertex_hash("near") < vertex_hash("far"), col("near")).otherwise(
        col("far")
    )
    two_hops = lookup_join(
        min_neighbours, min_neighbours.toDF("near", "far"), "near", "left"
    )
    return two_hops.select("vertex", group.alias("group"))


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two (vertex, group) mappings; groups missing from ``later`` are already final."""
    joined = lookup_join(earlier, later.toDF("group", "final"), "group", "left")
    return joined.select("vertex", coalesce("final", "group").alias("group"))
