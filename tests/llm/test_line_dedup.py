"""Test deletion neighbourhoods and line deduplication against full Levenshtein distance."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickreel.llm import queries
from clickreel.llm.edits import VariantHasher, is_within_edit_distance
from clickreel.llm.line_dedup import dedup_lines, find_duplicate_lines
from tests.support import rows

SHORT_LINES = st.text("ab\0𝄞", max_size=7)


def levenshtein(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def brute_force_line_dedup(texts, is_duplicate):
    """Yield (doc_id, cleaned text, removed line numbers) for each text.

    ``is_duplicate`` is called on every non-blank line, in document and line order.
    """
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        removed = [
            n for n, line in enumerate(lines) if line.strip() and is_duplicate(line)
        ]
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), removed


@settings(deadline=None, database=None, max_examples=300)
@given(SHORT_LINES, SHORT_LINES, st.integers(0, 3))
def test_variants_match_iff_within_edit_distance(left, right, max_distance):
    def get_variants(line):
        return [
            (set(keys.tolist()), *rest)
            for keys, *rest in VariantHasher(max_distance).of(line)
        ]

    right_variants = get_variants(right)
    has_match = any(
        a & b and cost <= budget
        for a, _, budget in get_variants(left)
        for b, cost, _ in right_variants
    )
    assert (
        has_match
        == is_within_edit_distance(left, right, max_distance)
        == (levenshtein(left, right) <= max_distance)
    )


@pytest.mark.parametrize("bound", [0, 1, 2])
def test_dedup_lines_matches_brute_force(docs, bound):
    rng, seen = random.Random(bound), set()
    originals = ["".join(rng.choices("abcé ", k=rng.randint(0, 16))) for _ in range(60)]

    def apply_random_edits(line):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "x", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    def is_duplicate(line):
        has_match = any(levenshtein(line, earlier) <= bound for earlier in seen)
        seen.add(line)
        return has_match

    texts = {
        n: "\n".join(map(apply_random_edits, rng.choices(originals, k=5)))
        for n in range(40)
    }
    deduped_df = dedup_lines(docs(texts.items()).repartition(4), bound)
    assert rows(deduped_df) == list(brute_force_line_dedup(texts, is_duplicate))


def test_hot_variant_key_yields_one_match_per_duplicate_line(docs):
    lines = [f"page {chr(0x4E00 + n)} of many" for n in range(3_000)]
    duplicate_pairs = rows(
        find_duplicate_lines(docs(lines)), "place.key.id", "earlier.key.id"
    )
    assert duplicate_pairs == [(n, 0) for n in range(1, 3_000)]


def test_handles_edge_case_rows(docs, with_clashes, either_join):
    long_line = "".join(random.Random(1).choices("abcdef ", k=100_000))
    input_rows = [
        (1, "same\n\n \nsame"),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
    ]
    input_rows += [
        (5, long_line),
        (6, long_line[:500] + long_line[501:]),
        (None, "some\nunique line"),
    ]
    deduped_df = dedup_lines(with_clashes(docs(input_rows)))
    assert rows(deduped_df, "doc_id", "text", "removed_lines") == [
        (1, "same\n\n ", [3]),
        *[(*row, []) for row in input_rows[1:6]],
        (6, "", [0]),
        (None, "unique line", [0]),
    ]
    assert set(rows(deduped_df, "line", "cut", "key")) == {("mine",) * 3}


def test_handles_empty_input(docs):
    assert rows(dedup_lines(docs([]))) == []


def test_report_matches_sequential_deduplication(spark, corpus_dir, supplied):
    seen_by_length = {}

    def is_duplicate(line):
        buckets = (seen_by_length.get(len(line) + delta, ()) for delta in (-1, 0, 1))
        affix_length = len(line) // 3
        affixes = line[:affix_length], line[len(line) - affix_length :]
        candidates = (
            x
            for bucket in buckets
            for x in bucket
            if x.startswith(affixes[0]) or x.endswith(affixes[1])
        )
        has_match = any(
            is_within_edit_distance(line, earlier, 1) for earlier in candidates
        )
        seen_by_length.setdefault(len(line), set()).add(line)
        return has_match

    expected = brute_force_line_dedup(supplied("documents", "text"), is_duplicate)
    report_df = queries.deduplicated_lines(spark, corpus_dir)
    assert rows(report_df) == [
        (doc_id, text, len(removed)) for doc_id, text, removed in expected
    ]
