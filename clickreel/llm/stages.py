"""Pipeline stages from raw documents to shards, with their production settings.

Each stage takes (spark, docs, data_dir), where ``data_dir`` contains ``benchmark`` and ``labels``
for a subset of its ``documents``. All stages but the last filter rows and leave columns unchanged.
See the underlying operators for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from clickreel.llm.decontamination import drop_contaminated
from clickreel.llm.frames import broadcast_if_small
from clickreel.llm.mixing import Margin, Mixture, mix, classify_topic
from clickreel.llm.sharding import with_shards
from clickreel.llm.simhash import drop_near_duplicates
from clickreel.llm.tables import read_corpus_table
from clickreel.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity_model

SHARDS = 16


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document's id hashes to the given fold; null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def in_toxicity_holdout() -> Column:
    """Check whether a document is in the third held out for evaluating the toxicity model."""
    return in_fold(1, 3)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_toxicity_holdout())
    labels = broadcast_if_small(labels.select("doc_id", "toxic"))
    return train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))


def production_mixture() -> Mixture:
    """Return a mixture that samples 70% of tokens, rebalancing sources most and topics least."""
    margins = {
        "topic": Margin(classify_topic(), power=0.9),
        "lang": Margin("lang", power=0.8),
        "source": Margin("source", power=0.5),
    }
    return Mixture(margins, token_share=0.7)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no labels, nothing is dropped."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents without replacement to match the production mixture's target shares."""
    return mix(docs, production_mixture())


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within that shard."""
    return with_shards(docs, SHARDS)
