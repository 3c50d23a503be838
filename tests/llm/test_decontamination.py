"""Test suffix arrays and benchmark overlap detection against brute-force implementations."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickreel.llm import queries
from clickreel.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from clickreel.llm.suffix_array import SuffixArray
from tests.support import executed_plan, rows

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(texts, items, window_size):
    """Yield (doc_id, word count, matched word count, matched item IDs) for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window_size + 1) if words else 0):
            item_ids_by_ngram[words[start : start + window_size]].add(str(item_id))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in sorted(texts.items()):
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


def longest_common_run(left, right):
    """Return (length, left start, right start) of the earliest longest common substring."""
    match_lengths = {}
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            if left[i] == right[j]:
                match_lengths[i, j] = match_lengths.get((i + 1, j + 1), 0) + 1
    start = min(match_lengths, key=lambda start: (-match_lengths[start], start))
    return match_lengths[start], *start


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(10, 12), max_size=80), min_size=1, max_size=5))
def test_suffix_array_is_sorted(documents):
    tokens = [
        token
        for sentinel, words in enumerate(documents * 2)
        for token in [*words, sentinel]
    ]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray(np.array(tokens)).order.tolist() == expected


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 100], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force_on_repetitive_texts(
    docs, frame, block_bytes
):
    rng = random.Random(3)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["a", "B,", "b", "ç", "4"], k=rng.randint(0, max_words))
        )

    texts = {n: generate_text(60) for n in range(60)}
    items = [(n, generate_text(14)) for n in range(16)]
    rule = OverlapRule(window_words=5, block_bytes=block_bytes)
    result_df = find_contamination(docs(texts.items()), frame(items, ITEM_SCHEMA), rule)
    assert rows(result_df, "key.id", "n_words", "n_hit", "item_ids") == [
        *brute_force_contamination(texts, items, 5)
    ]
    for doc_id, item_id, *match in rows(
        result_df.selectExpr("key.id", "inline(matches)")
    ):
        pair = tokenize(texts[doc_id]), tokenize(items[int(item_id)][1])
        assert tuple(match) == longest_common_run(*pair)


def test_drops_documents_with_at_least_five_percent_overlap(
    docs, frame, with_clashes, either_join
):
    texts = [
        (1, "Leak" + " x" * 19),
        (2, "leak" + " x" * 20),
        (3, None),
        (4, ""),
        (5, "left"),
    ]
    texts += [
        (6, "right"),
        (None, "leak"),
        (None, "fine"),
        (1, "fine"),
        (7, "fine"),
        (7, "fine"),
    ]
    items_df = frame(
        [(1, "leak"), (2, "left right"), (3, None), (4, "?!"), (1, "leak")], ITEM_SCHEMA
    )
    input_df = with_clashes(docs(texts))
    expected = [
        row for row in rows(input_df) if row[:2] not in (texts[0], (None, "leak"))
    ]
    assert rows(drop_contaminated(input_df, items_df)) == expected


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 4], ids=["one block", "several blocks"]
)
def test_aggregates_hits_across_items_for_each_duplicate_row(
    docs, frame, either_join, block_bytes
):
    two_hit_text = "left right" + " x" * 38
    one_hit_text = "left" + " x" * 39
    input_df = docs(
        [
            (1, two_hit_text),
            (1, two_hit_text),
            (None, two_hit_text),
            (2, one_hit_text),
            (2, one_hit_text),
        ]
    )
    items_df = frame([(1, "left"), (2, "right")], ITEM_SCHEMA)
    rule = OverlapRule(block_bytes=block_bytes)
    actual = rows(
        find_contamination(input_df, items_df, rule), "key.id", "n_hit", "contaminated"
    )
    assert actual == [(1, 2, True)] * 2 + [(2, 1, False)] * 2 + [(None, 2, True)]
    assert rows(drop_contaminated(input_df, items_df, rule)) == [(2, one_hit_text)] * 2


def test_single_block_plan_has_one_search_and_no_shuffle(docs, frame):
    for operator in (find_contamination, drop_contaminated):
        plan = executed_plan(operator(docs(["a b"]), frame([(1, "a")], ITEM_SCHEMA)))
        assert "Exchange" not in plan and plan.count("over_slices") == 1


def test_handles_long_repetitive_text_and_null_item_id(docs, frame):
    items_df = frame([(None, "la " * 40), (8, "la " * 13 + "end")], ITEM_SCHEMA)
    result_df = find_contamination(docs(["la " * 300_000 + "stop"]), items_df)
    assert rows(result_df, "n_words", "n_hit", "item_ids") == [
        (300_001, 300_000, ["8"])
    ]


def test_handles_empty_tables(docs, frame):
    assert rows(drop_contaminated(docs([]), frame([(1, "a")], ITEM_SCHEMA))) == []
    assert rows(drop_contaminated(docs(["a", None]), frame([], ITEM_SCHEMA))) == [
        (0, "a"),
        (1, None),
    ]


def test_report_matches_brute_force(spark, corpus_dir, supplied):
    overlaps = brute_force_contamination(
        supplied("documents", "text"), supplied("benchmark", "text").items(), 13
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, ids in overlaps
        for is_contaminated in [n_hit > 0 and 20 * n_hit >= n_words]
    ]
    assert any(row[-1] for row in expected)
    assert (
        rows(queries.benchmark_overlap(spark, corpus_dir).drop("longest_match"))
        == expected
    )
