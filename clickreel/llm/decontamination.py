"""Benchmark contamination detection in training documents, using suffix arrays.

Each task splits its documents into shards of about a megabyte, builds a suffix array over each
shard's words and binary-searches it for every benchmark suffix. Document text is never shuffled.
"""

from __future__ import annotations

import math
import string
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    struct,
)

from clickreel.llm.batches import map_texts, concat_ranges
from clickreel.llm.frames import document_key, exclude_keys
from clickreel.llm.sharding import with_shards
from clickreel.llm.suffix_array import SuffixArray
from clickreel.llm.words import TokenizedTexts, to_code_points, dictionary_encode_words
from clickreel.operators.joins import lookup_join, union_all
from clickreel.storage.scratch import materialize

_OVERLAP_SCHEMA = (
    "n_words long, spans array<struct<start: long, stop: long>>, "
    "matches array<struct<item_id: string, n_words: long, doc_offset: long, item_offset: long>>"
)


@dataclass(frozen=True)
class OverlapRule:
    """Contamination thresholds and the benchmark block size.

    A word is a hit if it is part of a match of ``window_words`` consecutive words of an item, or of
    an entire shorter item. A document is contaminated at one or more hits per ``words_per_hit``
    words. A benchmark larger than ``block_bytes`` takes one corpus scan per block, with the same
    result.
    """

    window_words: int = 13
    words_per_hit: int = 20
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.window_words, self.words_per_hit, self.block_bytes) < 1:
            raise ValueError("the numbers of an overlap rule must be positive")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compare every document with the (item_id, text) rows of ``benchmark``.

    Returns (key, n_words, n_hit, contaminated, item_ids, spans, matches), where ``key.id`` is the
    document's id. ``spans`` holds the ranges of matched words, and ``matches`` holds each item's
    longest verbatim match with its word offsets, taking the earliest on ties. Text is tokenized on
    ASCII punctuation, space and control characters, with A to Z lowercased.

    Each input row is evaluated independently and produces one output row, including duplicates and
    rows with a null id. A null text has no words and is not contaminated. An item with a null id
    counts towards hits but is omitted from ``item_ids``.
    """
    blocks = _blocks(benchmark, rule.block_bytes)
    overlaps_df = _compute_overlaps(
        docs, document_key(id_col, text_col), text_col, blocks, rule
    )
    return overlaps_df.select(
        "key",
        "found.n_words",
        _count_covered_words(col("found.spans")).alias("n_hit"),
        _is_contaminated(col("found"), rule).alias("contaminated"),
        array_sort(array_distinct(array_compact("found.matches.item_id"))).alias(
            "item_ids"
        ),
        "found.spans",
        array_sort("found.matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged.

    If the benchmark fits in one block, this is a plain filter: one scan and no shuffle, regardless
    of corpus size.
    """
    blocks = _blocks(benchmark, rule.block_bytes)
    key = document_key(id_col, text_col)
    if len(blocks) == 1:
        return docs.filter(~_is_contaminated(_search(text_col, blocks[0], rule), rule))
    overlaps_df = _compute_overlaps(docs, key, text_col, blocks, rule)
    contaminated_df = overlaps_df.filter(_is_contaminated(col("found"), rule))
    return exclude_keys(docs, key, contaminated_df.select("key"))


def _search(text_col: str, block_df: DataFrame, rule: OverlapRule) -> Column:
    """Return each text's word count, sorted hit spans and longest matches for one benchmark block."""
    return map_texts(
        text_col,
        _BenchmarkIndex(block_df.collect(), rule.window_words).search,
        _OVERLAP_SCHEMA,
    )


def _compute_overlaps(
    docs: DataFrame,
    key: Column,
    text_col: str,
    blocks: list[DataFrame],
    rule: OverlapRule,
) -> DataFrame:
    """Return (key, found) for every row, merging the ``_search`` results of all blocks."""
    overlap_dfs = (
        docs.select(key.alias("key"), _search(text_col, block_df, rule).alias("found"))
        for block_df in blocks
    )
    if len(blocks) == 1:
        return next(overlap_dfs)

    def merge_arrays(name: str) -> Column:
        return array_sort(flatten(collect_set(f"found.{name}"))).alias(name)

    materialized_dfs = [materialize(df) for df in overlap_dfs]
    by_document = union_all(*materialized_dfs).groupBy("key")
    n_words = F.max("found.n_words").alias("n_words")
    merged_overlap = struct(
        n_words, merge_arrays("spans"), merge_arrays("matches")
    ).alias("found")
    return lookup_join(
        materialized_dfs[0].select("key"), by_document.agg(merged_overlap), "key"
    )


def _is_contaminated(overlap: Column, rule: OverlapRule) -> Column:
    return rule.words_per_hit * _count_covered_words(overlap["spans"]) >= greatest(
        overlap["n_words"], lit(1)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed ``block_bytes`` of text by at most one item."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = math.ceil(total_bytes / block_bytes)
    if num_blocks <= 1:
        return [items_df]
    sharded_df = materialize(
        with_shards(items_df.distinct(), num_blocks, id_col="item_id")
    )
    return [
        sharded_df.filter(col("shard") == i).select("item_id", "text")
        for i in range(num_blocks)
    ]


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        added_words = max_stop - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + added_words).alias("words"), max_stop.alias("reach")
        )

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("reach")), add_span)[
        "words"
    ]


def _build_alphabet() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:128] = 0
    alphanumerics = string.ascii_letters + string.digits
    table[to_code_points(alphanumerics)] = to_code_points(alphanumerics.lower())
    return table


def _append_end_tokens(
    word_ids: np.ndarray, word_counts: np.ndarray, end_tokens: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Append an end token to each text; return the tokens and each text's start offset."""
    tokens = np.insert(word_ids.astype(np.int64), np.cumsum(word_counts), end_tokens)
    return tokens, np.cumsum(word_counts + 1) - (word_counts + 1)


class _BenchmarkIndex:
    """A block of benchmark items, tokenized once and matched against every document shard."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int) -> None:
        items = list(dict.fromkeys(items))
        self.item_ids = [item_id for item_id, _ in items]
        words = TokenizedTexts.split([text for _, text in items], _build_alphabet())
        word_ids, self.vocabulary = dictionary_encode_words(words.spellings())
        word_counts = words.per_text()
        self.tokens, self.item_starts = _append_end_tokens(
            word_ids, word_counts, len(self.vocabulary)
        )
        widths = np.clip(word_counts, 1, window_words)
        self.starts = concat_ranges(self.item_starts, word_counts - widths + 1)
        self.widths = np.repeat(widths, word_counts - widths + 1)

    def search(self, texts: list[str]) -> list[tuple[int, list, list]]:
        """Return (word count, hit spans, longest match per item) for each text in a shard."""
        words = TokenizedTexts.split(texts, _build_alphabet())
        word_ids, vocabulary = dictionary_encode_words(words.spellings())
        word_counts = words.per_text()
        tokens, doc_starts = _append_end_tokens(
            word_ids + len(texts), word_counts, np.arange(len(texts))
        )
        shard_token_ids = pc.add(
            pc.index_in(self.vocabulary, vocabulary), len(texts)
        ).fill_null(-1)
        query = np.append(shard_token_ids.to_numpy(), -1)[self.tokens]
        shard_positions, query_positions, lengths = SuffixArray(tokens).maximal_matches(
            query, self.starts, self.widths
        )

        spans = [[] for _ in texts]
        matches = [[] for _ in texts]
        starts, stops = _merge_intervals(
            shard_positions, shard_positions + lengths, len(tokens)
        )
        for doc_index, start, length in zip(
            *_locate_positions(starts, doc_starts), stops - starts
        ):
            spans[doc_index].append((start, start + length))
        doc_indices, doc_offsets = _locate_positions(shard_positions, doc_starts)
        item_indices, item_offsets = _locate_positions(
            query_positions, self.item_starts
        )
        longest_first = np.lexsort((query_positions, shard_positions, -lengths))
        _, best_indices = np.unique(
            (doc_indices * len(self.item_ids) + item_indices)[longest_first],
            return_index=True,
        )
        for i in longest_first[best_indices]:
            match = (
                self.item_ids[item_indices[i]],
                lengths[i],
                doc_offsets[i],
                item_offsets[i],
            )
            matches[doc_indices[i]].append(match)
        return list(zip(word_counts.tolist(), spans, matches))


def _locate_positions(
    positions: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each token position to its text index and its offset within that text."""
    text_indices = np.searchsorted(text_starts, positions, side="right") - 1
    return text_indices, positions - text_starts[text_indices]


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals into disjoint ones."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    )
    boundaries = np.flatnonzero(np.diff(coverage > 0, prepend=False))
    return boundaries[::2], boundaries[1::2]
