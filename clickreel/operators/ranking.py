"""Ranking within groups, without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from clickreel.operators.joins import lookup_join
from clickreel.storage.scratch import materialize

Order = Sequence[Column | str]


def top_k(rows: DataFrame, group: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in a new ``place`` column.

    For ``k`` up to the window group limit threshold, Spark limits each group to ``k`` rows per map
    task before the shuffle. Larger values fall back to range-partitioned row numbering.
    """
    if k <= _get_window_group_limit_threshold(rows):
        window = Window.partitionBy(*group).orderBy(*order)
        ranked_df = rows.withColumn("place", row_number().over(window))
    else:
        ranked_df = number_rows(rows, group, order, "place")
    return ranked_df.filter(col("place") <= k).withColumn(
        "place", col("place").cast("int")
    )


def top_k_with_group_limits(
    rows: DataFrame, limits_df: DataFrame, order: Order
) -> DataFrame:
    """Apply `top_k` to only the groups in ``limits_df``, using each group's ``k`` value.

    Groups whose ``k`` exceeds the window group limit threshold are ranked separately using the
    slower fallback. ``limits_df`` is read several times.
    """
    group = [name for name in limits_df.columns if name != "k"]
    k = col("k")
    is_small_k = k <= _get_window_group_limit_threshold(rows)
    max_small_k, max_large_k = limits_df.agg(
        F.max(when(is_small_k, k)), F.max(when(~is_small_k, k))
    ).first()
    ranked_df = top_k(
        lookup_join(rows, limits_df.filter(is_small_k), group),
        group,
        order,
        max_small_k or 1,
    )
    if max_large_k:
        large_k_df = lookup_join(rows, limits_df.filter(~is_small_k), group)
        ranked_df = ranked_df.unionByName(top_k(large_k_df, group, order, max_large_k))
    return ranked_df.filter(col("place") <= k).drop("k")


def _get_window_group_limit_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per group, for groups of any size. Keys must not be null."""
    sliced_df = _with_range_slices(rows, [*group, *order])
    numbered_df = materialize(
        _running_total_within_slices(sliced_df, group, order, lit(1), name)
    )
    return _add_slice_offsets(numbered_df, group, lit(1), name)


def with_next_value(rows: DataFrame, key: str, value_col: str, name: str) -> DataFrame:
    """Add the next greater value of ``value_col`` within each key, handling skewed keys.

    Values must be distinct within a key, and each key's last row is dropped. ``lead`` is computed
    within range slices; only a key's first and last rows per slice enter the cross-slice window.
    """
    slice_window = Window.partitionBy(key, "_slice").orderBy(value_col)
    within_slice_df = materialize(
        _with_range_slices(rows, [key, value_col]).withColumns(
            {
                name: lead(value_col).over(slice_window),
                "_opens": row_number().over(slice_window) == 1,
            }
        )
    )
    is_last_in_slice = col(name).isNull()
    cross_slice_df = (
        within_slice_df.filter(col("_opens") | is_last_in_slice)
        .withColumn(
            "_later", lead(value_col).over(Window.partitionBy(key).orderBy(value_col))
        )
        .filter(is_last_in_slice)
        .select(*rows.columns, col("_later").alias(name))
    )
    return (
        within_slice_df.select(cross_slice_df.columns)
        .union(cross_slice_df)
        .filter(~is_last_in_slice)
    )


def with_running_total(
    rows: DataFrame, order: Order, slice_by: Column, value: Column, name: str
) -> DataFrame:
    """Add a global running total of ``value``. Reads ``rows`` twice.

    ``slice_by`` must be non-decreasing in ``order``, e.g. the date when ordering by timestamp. Each
    slice is processed by a single task, and only one subtotal per slice is shared between tasks.
    """
    sliced_df = rows.withColumn("_slice", slice_by)
    partial_totals_df = _running_total_within_slices(sliced_df, [], order, value, name)
    return _add_slice_offsets(partial_totals_df, [], value, name)


def _with_range_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition into slices of similar size and add the partition ID as ``_slice``."""
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def _running_total_within_slices(
    sliced_df: DataFrame, group: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    cumulative_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sliced_df.withColumn(name, F.sum(value).over(cumulative_window))


def _add_slice_offsets(
    within: DataFrame, group: Sequence[str], value: Column, name: str
) -> DataFrame:
    preceding_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a group continuing from an earlier slice needs an offset, so at most one row per slice.
    offsets_df = (
        within.groupBy(*group, "_slice")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *group, "_slice", F.sum("_sum").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        within.join(offsets_df, [*group, "_slice"], "left")
        .withColumn(name, col(name) + coalesce("_carried", lit(0)))
        .drop("_slice", "_carried")
    )
