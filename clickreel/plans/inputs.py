"""Read a dataset's raw tables as validated inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from clickreel.graph.model import FilmGraph
from clickreel.operators.page_queries import filter_valid_requests
from clickreel.operators.titles import (
    index_canonical_titles,
    latest_catalog,
    resolve_titles,
)
from clickreel.sinks.deliveries import write_numbered_lines
from clickreel.sources import film_lines
from clickreel.sources.dataset import SCHEMAS, read_for_parsing, read_table
from clickreel.sources.messages import decode_page_views
from clickreel.sources.page_records import validate_summaries, validate_views
from clickreel.sources.text_files import read_numbered_lines
from clickreel.sources.validation import accepted
from clickreel.storage.files import fingerprint
from clickreel.storage.scratch import new_temporary_path
from clickreel.storage.store import Store


def store(spark: SparkSession, data_dir: str, out: str | None) -> Store:
    """Open the store at ``out``, tying its loads to the dataset's current fingerprint."""
    return Store(
        spark, out, fingerprint(spark, f"{data_dir}/{{{','.join(SCHEMAS)}}}.parquet")
    )


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid page views from all deliveries."""
    return accepted(validate_views(read_for_parsing(spark, data_dir, "page_views")))


def is_latest_delivery(spark: SparkSession, data_dir: str) -> Column:
    """Return a predicate matching the latest delivery, even if it contains no valid views."""
    raw_views = read_table(spark, data_dir, "page_views")
    latest_micros = raw_views.agg(F.max(unix_micros("delivered_at"))).first()[0]
    return col("delivered_at") == timestamp_micros(lit(latest_micros or 0))


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid visitor counts from all deliveries."""
    return accepted(validate_summaries(read_table(spark, data_dir, "page_summaries")))


def read_streamed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid page views from archived messages."""
    return decode_page_views(read_for_parsing(spark, data_dir, "view_messages"))


def requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the valid requests of the given kind."""
    return filter_valid_requests(read_table(spark, data_dir, "page_requests"), kind)


def text_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Restore an archived film file to temporary UTF-8 text and read it back as numbered lines."""
    path = new_temporary_path(spark)
    write_numbered_lines(read_for_parsing(spark, data_dir, name), path)
    return read_numbered_lines(spark, path)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings."""
    return accepted(
        film_lines.parse_ratings(read_for_parsing(spark, data_dir, "rating_lines"))
    )


def read_scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid user-item scoring pairs."""
    return accepted(
        film_lines.parse_scoring_pairs(read_table(spark, data_dir, "pair_lines"))
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, deduplicated to the latest valid row per item."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return latest_catalog(accepted(film_lines.parse_catalog(lines)))


def canonical_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the canonical titles and index them by year and match key."""
    lines = read_table(spark, data_dir, "canonical_lines")
    return index_canonical_titles(film_lines.parse_canonical_titles(lines))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog item with its resolved title."""
    return resolve_titles(catalog(spark, data_dir), canonical_index(spark, data_dir))


def graph(spark: SparkSession, data_dir: str) -> FilmGraph:
    """Read the film graph from its vertex and edge tables."""
    table_names = ("movies", "people", "credits", "rated_edges")
    return FilmGraph(*(read_table(spark, data_dir, name) for name in table_names))
