"""Predefined reports that each apply one operator to a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from clickreel.llm import stages
from clickreel.llm.capture_index import (
    with_capture_history,
    index_captures,
    resolve_revisits,
)
from clickreel.llm.decontamination import find_contamination
from clickreel.llm.html_extraction import extract_main_text
from clickreel.llm.language_id import train_language_model
from clickreel.llm.line_dedup import dedup_lines
from clickreel.llm.mixing import list_draws
from clickreel.llm.neighbours import build_index
from clickreel.llm.sharding import assign_shards
from clickreel.llm.simhash import near_duplicate_classes
from clickreel.llm.tables import read_corpus_table, read_texts
from clickreel.llm.toxicity import THRESHOLD
from clickreel.llm.warc import write_archives
from clickreel.storage.scratch import new_temporary_path


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position across 16 shards balanced by bytes."""
    assignments = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), stages.SHARDS
    )
    return assignments.select(
        col("key.id").alias("doc_id"),
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", length)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicate_classes(read_texts(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages to ``output_dir`` and read back each record with its capture history."""
    files = write_archives(
        read_texts(spark, data_dir, "pages"), output_dir or new_temporary_path(spark)
    )
    return with_capture_history(resolve_revisits(index_captures(files))).select(
        "page_id",
        "response.payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
        "url_key",
        "position",
        "capture_no",
        "captures",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_texts(spark, data_dir, "documents"), benchmark
    ).select(
        col("key.id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.n_words"), lit(0)).alias("longest_match"),
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was selected."""
    draws = list_draws(
        read_texts(spark, data_dir, "documents"), stages.production_mixture()
    )
    return draws.select(
        col("key.id").alias("doc_id"),
        "draw.cell.*",
        col("tokens").alias("n_tokens"),
        col("draw.rate").alias("probability"),
        (col("draw.copies") > 0).alias("selected"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    is_holdout = stages.in_fold(0, 5)
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_holdout)
    )
    docs = read_texts(spark, data_dir, "documents")
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "text", size("removed_lines").alias("n_removed")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    model = stages.train_corpus_toxicity_model(spark, data_dir)
    scored = read_texts(spark, data_dir, "documents").select(
        "doc_id",
        stages.in_toxicity_holdout().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
