"""Repartitioning by row count, so that per-task memory does not grow with table size.

Spark sizes input splits by compressed bytes and partially aggregates before a shuffle. With
high-cardinality keys, this just loads a whole split into a hash table and spills it. After
repartitioning with these helpers, a grouping that includes the partition columns needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
_FEWEST_ROWS_PER_TASK = 50_000


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that caps rows per task and uses all cores given enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _FEWEST_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / ROWS_PER_TASK))


def repartition_by_key(
    df: DataFrame, key: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Hash-partition ``df`` into bounded partitions; scans it twice if ``row_count`` is omitted."""
    row_count = df.count() if row_count is None else row_count
    # Use at least two partitions: a single one has no hash partitioning for a join to reuse.
    return df.repartition(
        max(2, compute_partition_count(df.sparkSession, row_count)), *key
    )


def repartition_by_range(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into bounded partitions; scans it three times."""
    return df.repartitionByRange(
        compute_partition_count(df.sparkSession, df.count()), *sort_cols
    )
