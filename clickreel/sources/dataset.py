"""Schemas and readers for a dataset's raw tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickreel.storage.files import Folder

URL_TYPE = "struct<topic: string, page: string>"
LINES_SCHEMA = "line_no bigint, raw_line string"

SCHEMAS = {
    "page_views": (
        f"file_id bigint, delivered_at timestamp, client_id string, ts_text string, url {URL_TYPE}"
    ),
    "page_summaries": (
        f"file_id bigint, delivered_at timestamp, ts_text string, url {URL_TYPE}, visits string"
    ),
    "view_messages": "message_id bigint, arrival_time timestamp, payload string",
    "page_requests": (
        "request_id bigint, requested_at timestamp, request_kind string, client_id string, "
        "period_ms bigint, topic string, top_n int"
    ),
    "catalog_lines": LINES_SCHEMA,
    "canonical_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "pair_lines": LINES_SCHEMA,
    "movies": "movie_id bigint, title string",
    "people": "person_id bigint, person_name string",
    "credits": "person_id bigint, movie_id bigint, credit_kind string",
    "rated_edges": "edge_id bigint, user_id bigint, movie_id bigint, stars double",
}

_MIN_SPLIT_BYTES = 16 << 20
_PARSE_TASK_BYTES = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, repartitioning it if it has too few input splits to use the cores."""
    return repartition_small_table(read_table(spark, data_dir, name), data_dir, name)


def repartition_small_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition the scan of a small table across the available cores.

    Raw text compresses so well that a single input split can take seconds to parse. A large table
    already has enough splits and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= cores:
        return df
    size_bytes = Folder(df.sparkSession, data_dir).size_of(f"{name}.parquet")
    num_splits = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    num_partitions = min(cores, size_bytes // _PARSE_TASK_BYTES)
    return (
        df.repartition(num_partitions, col("_metadata.row_index"))
        if num_partitions > 2 * num_splits
        else df
    )
