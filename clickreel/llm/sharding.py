"""Split a corpus into contiguous shards of nearly equal size, using only the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from clickreel.llm.frames import (
    document_key,
    row_key,
    get_unique_column_name,
    with_partition_offsets,
)
from clickreel.operators.joins import lookup_join
from clickreel.session import parallelism
from clickreel.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def assign_shards(
    docs: DataFrame, num_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (key, size, text_crc32, shard, slot) per input row; ``key.id`` is the document id.

    Documents are sorted by id, with duplicate texts next to their first occurrence, and split at
    evenly spaced byte offsets. A document's size is its UTF-8 length plus a separator. It is
    assigned to the shard containing its midpoint, so no shard deviates from the target size by more
    than the largest document. Duplicate texts stay in one shard unless their total size exceeds
    that of the largest document. Slots are zero-based.

    Null texts are treated as empty, null ids sort last, and each duplicate row gets its own slot.
    Some shards may be empty if there are few documents or one exceeds the target shard size. The
    text column is never shuffled.
    """
    return _compute_shard_assignments(
        docs, num_shards, document_key(id_col, text_col), text_col
    )


def _compute_shard_assignments(
    docs: DataFrame, num_shards: int, key: Column, text_col: str
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    content = coalesce(col(text_col), lit("")).cast("binary")
    doc_sizes = docs.select(
        key.alias("key"),
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes, (total_size, max_doc_size) = materialize_with_metrics(
        doc_sizes, F.sum("size"), F.max("size")
    )
    prefix_sums = _with_prefix_sums(_with_shard_units(doc_sizes, max_doc_size or 0))
    twice_midpoint = (2 * col("unit_end") - col("unit_size")).cast("decimal(27, 0)")
    shard = call_function(
        "div", twice_midpoint * num_shards, lit(2 * (total_size or 1))
    ).cast("int")
    assignments = materialize(
        prefix_sums.select("key", "size", "text_crc32", "rank", shard.alias("shard"))
    )
    first_ranks = assignments.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return lookup_join(assignments, first_ranks, "shard").select(
        "key",
        "size",
        "text_crc32",
        "shard",
        (col("rank") - col("first_rank")).alias("slot"),
    )


def _with_shard_units(doc_sizes: DataFrame, max_doc_size: int) -> DataFrame:
    """Add ``unit``, a sort key shared by rows that must stay in one shard, and ``unit_size``.

    An oversized group of duplicates is split into single-row units, which spread across tasks.
    """
    df = doc_sizes.withColumn("content", struct("key.text_hash", "text_crc32", "size"))
    groups = df.groupBy("content").agg(
        F.min("key").alias("first"), F.sum("size").alias("bytes")
    )
    duplicate_groups = groups.filter(col("bytes") > col("content.size"))
    fits_in_unit = col("bytes") <= max_doc_size
    unit = struct(
        coalesce("first", "key").alias("first"),
        when(~fits_in_unit, struct("key", "row")).alias("piece"),
    )
    unit_size = when(fits_in_unit, col("bytes")).otherwise(col("size"))
    return lookup_join(df, duplicate_groups, "content", "left").select(
        "key", "size", "text_crc32", unit.alias("unit"), unit_size.alias("unit_size")
    )


def _with_prefix_sums(units: DataFrame) -> DataFrame:
    """Add each row's global rank and the global byte offset of the end of its unit.

    Range boundaries are sampled, so partition ids are materialized before use. This keeps them
    consistent with the totals if data is recomputed after an executor is lost.
    """
    partitioned = units.repartitionByRange("unit")
    df = materialize(partitioned.withColumn("part", spark_partition_id()))
    df = with_partition_offsets(
        df, "part", bytes_before=col("size"), rows_before=lit(1)
    )
    window = Window.partitionBy("part")
    return df.repartitionById(parallelism(units.sparkSession), "part").withColumns(
        {
            "rank": col("rows_before")
            + row_number().over(window.orderBy("unit", "key")),
            "unit_end": col("bytes_before")
            + F.sum("size").over(window.orderBy("unit")),
        }
    )


def with_shards(
    docs: DataFrame, num_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns, as described in ``assign_shards``.

    Every input row is returned once with its original columns, and texts are shuffled once. Exact
    duplicate rows are deduplicated map-side, then replicated to fill each of their slots.
    """
    key_col = get_unique_column_name(docs, "key")
    assignment_col = get_unique_column_name(docs, "place")
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    assignments = _compute_shard_assignments(
        keyed, num_shards, col(key_col), text_col
    ).select(col("key").alias(key_col), struct("shard", "slot").alias(assignment_col))
    counts = assignments.groupBy(key_col).count()
    duplicate_keys, num_duplicate_keys = materialize_with_count(
        counts.filter(col("count") > 1).select(key_col)
    )
    unique_assignments = lookup_join(assignments, duplicate_keys, key_col, "left_anti")
    # Force a sort-merge join, or Spark may underestimate well-compressed texts and broadcast them.
    sharded = lookup_join(keyed.hint("merge"), unique_assignments, key_col)
    if num_duplicate_keys:
        deduped = lookup_join(
            keyed, duplicate_keys, key_col, "left_semi"
        ).dropDuplicates([key_col])
        sharded = sharded.unionByName(lookup_join(assignments, deduped, key_col))
    columns = {name: col(assignment_col)[name] for name in ("shard", "slot")}
    return sharded.withColumns(columns).drop(key_col, assignment_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``with_shards`` as Parquet, partitioned by shard and sorted by slot.

    A large shard is written by several tasks; sorting its files by name preserves slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
