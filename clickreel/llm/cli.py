"""Spark corpus operators that read and write Parquet tables."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickreel.cli.parser import Commands, out_option
from clickreel.llm import (
    decontamination,
    line_dedup,
    mixing,
    sharding,
    simhash,
    toxicity,
)
from clickreel.llm.capture_index import with_capture_history, index_captures
from clickreel.llm.html_extraction import extract_main_text, train_block_tree
from clickreel.llm.language_id import train_language_model
from clickreel.llm.neighbours import IndexOptions, build_index
from clickreel.llm.warc import ArchiveOptions, list_archives, write_archives


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write (page_id, url, html) rows to WARC files and list the files written."""
    options = ArchiveOptions(time_col=args.time_column)
    return write_archives(spark.read.parquet(args.input), args.folder, options)


def index_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Index the captures in a directory of archives, numbered by URL and time."""
    return with_capture_history(index_captures(list_archives(spark, args.input)))


def extract_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    tree = (
        train_block_tree(spark.read.parquet(args.labelled)) if args.labelled else None
    )
    return extract_main_text(spark.read.parquet(args.input), tree).drop("html")


def identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add document and span languages, using a model trained on (text, lang) rows."""
    model = train_language_model(spark.read.parquet(args.labelled))
    return spark.read.parquet(args.input).withColumn("language", model.identify("text"))


def drop_toxic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop toxic documents, using a classifier trained on (text, toxic) rows."""
    model = toxicity.train_toxicity_model(spark.read.parquet(args.labelled))
    return toxicity.drop_toxic(spark.read.parquet(args.input), model, args.threshold)


def drop_near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(args.input), args.shingle, args.bits
    )


def dedup_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return line_dedup.dedup_lines(spark.read.parquet(args.input), args.edits)


def decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that overlap too much with a benchmark of (item_id, text) rows."""
    benchmark_df = spark.read.parquet(args.benchmark)
    rule = decontamination.OverlapRule(args.window)
    return decontamination.drop_contaminated(
        spark.read.parquet(args.input), benchmark_df, rule
    )


def mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sample documents so that token shares per column value match the target weights."""
    margins = {
        name: mixing.Margin(name, weights) for name, weights in args.weights.items()
    }
    mixture = mixing.Mixture(margins, args.share, args.max_rate)
    return mixing.mix(spark.read.parquet(args.input), mixture)


def shard(spark: SparkSession, args: Namespace) -> None:
    """Write documents to shards of nearly equal size, one directory per shard."""
    sharded_df = sharding.with_shards(spark.read.parquet(args.input), args.shards)
    sharding.write_shards(sharded_df, args.folder)


def neighbours(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each query's nearest neighbours among the (vec_id, embedding) rows."""
    index = build_index(
        spark.read.parquet(args.input), IndexOptions(target_recall=args.recall)
    )
    return index.search(spark.read.parquet(args.queries), args.count)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and write its result to ``--out`` or show the first rows."""
    commands = Commands("clickreel.llm", __doc__)
    commands.add(archive, _input, _folder).add_argument(
        "--time-column", help="the fetch times"
    )
    commands.add(index_archives, _input, out_option)
    command = commands.add(extract_text, _input, out_option)
    command.add_argument("--labelled", help="table of html and main_text to learn from")
    commands.add(identify_languages, _input, _labelled, out_option)
    command = commands.add(drop_toxic, _input, _labelled, out_option)
    command.add_argument("--threshold", type=float, default=toxicity.THRESHOLD)

    command = commands.add(drop_near_duplicates, _input, out_option)
    command.add_argument(
        "--shingle", type=int, default=simhash.SHINGLE_WORDS, metavar="WORDS"
    )
    command.add_argument("--bits", type=int, default=simhash.MAX_DISTANCE)
    commands.add(dedup_lines, _input, out_option).add_argument(
        "--edits", type=int, default=1
    )
    command = commands.add(decontaminate, _input, out_option)
    command.add_argument("--benchmark", required=True)
    command.add_argument(
        "--window", type=int, default=decontamination.OverlapRule.window_words
    )

    command = commands.add(mix, _input, out_option)
    command.add_argument(
        "--weights", type=json.loads, required=True, help='{"lang": {"en": 2}}'
    )
    command.add_argument("--share", type=float, default=mixing.Mixture.token_share)
    command.add_argument("--max-rate", type=float, default=mixing.Mixture.max_rate)
    commands.add(shard, _input, _folder).add_argument(
        "--shards", type=int, required=True
    )

    command = commands.add(neighbours, _input, out_option)
    command.add_argument("--queries", required=True)
    command.add_argument("--count", type=int, default=10)
    command.add_argument("--recall", type=float, default=IndexOptions.target_recall)
    commands.run(argv, spark)


def _input(parser: ArgumentParser) -> None:
    parser.add_argument("input", help="the table or folder to work on")


def _labelled(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--labelled", required=True, help="table of examples to learn from"
    )


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument("--folder", required=True, help="new folder for the files")
