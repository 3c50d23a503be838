"""Build a cleaned, mixed and sharded training corpus from raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreel.llm import stages
from clickreel.llm.tables import read_texts
from clickreel.storage.scratch import materialize

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return those retained, with shard and slot.

    Each stage's output is materialized as Parquet in the shared directory and read by the next
    stage, so losing an executor never causes earlier stages to be recomputed.
    """
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
