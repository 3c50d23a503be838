"""Readers for the corpus tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreel.sources.dataset import repartition_small_table


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, labels, benchmark, pages or embeddings table with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table for expensive per-row work, repartitioning if it has too few splits."""
    return repartition_small_table(
        read_corpus_table(spark, data_dir, name), data_dir, name
    )
