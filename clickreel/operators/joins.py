"""Join helpers that handle skewed keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, struct

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Return ``df`` with its output partitioning hidden from the planner.

    Adaptive query execution splits a skewed key only if both sides of the join come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Grouping by the join key
    just before or after the join silently disables this optimization. Coalescing to more
    partitions than exist moves no data but stops the planner from reusing the partitioning.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a per-key lookup table.

    Spark broadcasts ``lookup_df`` if its measured size is under the broadcast threshold. Otherwise
    it shuffles and splits each skewed key of ``df`` across several tasks.
    """
    return hide_partitioning(df.join(hide_partitioning(lookup_df), on, how))


def shuffle_hash_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but without broadcasting or sorting either side.

    Spark estimates table size from compressed bytes, so repetitive or sparse data can fall under
    the broadcast threshold and still exhaust driver memory when decompressed.
    """
    return lookup_join(df, lookup_df.hint("shuffle_hash"), on, how)


def matching(df: DataFrame, other: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` (semi-join); either side may be skewed."""
    return lookup_join(df, other.select(on).distinct(), on, "left_semi").select(
        df.columns
    )


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per key as ``output_col``; scans ``df`` twice.

    Uses map-side aggregation, because a window would send an entire group to one task.
    """
    group_sizes = df.groupBy(key).agg(count("*").alias(output_col))
    return lookup_join(df, group_sizes, key).select(*df.columns, output_col)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetrize_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Emit each row twice, once with the two columns swapped, in a single pass over ``pairs``."""
    swapped = struct(col(second_col).alias(first_col), col(first_col).alias(second_col))
    other_cols = [name for name in pairs.columns if name not in (first_col, second_col)]
    return pairs.select(
        inline(array(struct(first_col, second_col), swapped)), *other_cols
    )
