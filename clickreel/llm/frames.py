"""Helpers for processing documents as narrow keyed tables and joining results back to the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from clickreel.storage.scratch import materialize_with_metrics

BROADCAST_BYTES = 16 << 20

_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def document_key(id_col: str, text_col: str) -> Column:
    """Return a compact, non-null document key that sorts by id, with null ids last.

    Rows with duplicate or null ids are distinguished by a hash of their text.
    """
    return struct(
        col(id_col).isNull().alias("anonymous"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Extend ``document_key`` with a hash of all other columns, so only identical rows share a key.

    The columns are hashed as JSON because Spark's hash functions reject maps and ignore the
    position of nulls.
    """
    other_cols_json = to_json(struct("*").dropFields(text_col), _EXACT_TIMES)
    return document_key(id_col, text_col).withField(
        "others_hash", xxhash64(other_cols_json)
    )


def uniform(*cols: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) from a hash of ``cols``."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most BROADCAST_BYTES.

    Broadcasting avoids shuffling the text on the other side of the join. A larger table is shuffled.
    """
    materialized_df, (total_bytes,) = materialize_with_metrics(
        df, F.sum(lit(row_bytes))
    )
    return (
        broadcast(materialized_df)
        if (total_bytes or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def exclude_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in the single-column DataFrame ``keys``."""
    key_col = get_unique_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(keys.toDF(key_col)), key == col(key_col), "left_anti"
    )


def with_partition_offsets(
    df: DataFrame, partition_col: str, **measures: Column
) -> DataFrame:
    """Add the cumulative sum of each measure over all partitions preceding the row's own.

    ``partition_col`` holds a materialized partition id, so the totals that are accumulated and
    broadcast have one row per partition, regardless of partition size.
    """
    totals_df = df.groupBy(partition_col).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    cumulative_window = Window.orderBy(partition_col)
    offsets = [
        (F.sum(name).over(cumulative_window) - col(name)).alias(name)
        for name in measures
    ]
    return df.join(broadcast(totals_df.select(partition_col, *offsets)), partition_col)
