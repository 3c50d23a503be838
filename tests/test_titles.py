"""Tests for exact and fuzzy title matching."""

import random
from itertools import product

import pytest

from clickreel.operators import titles
from clickreel.operators.fuzzy_join import fuzzy_join_texts
from clickreel.sources.dataset import LINES_SCHEMA
from clickreel.sources.film_lines import parse_canonical_titles, parse_catalog
from clickreel.sources.validation import accepted
from tests.support import rows

CATALOG = [
    "1,2001,wrong",
    "1,2001,amelie",
    "2,1999,Twin",
    "3,1980,Amélie",
    "4,2004,Red, Green",
]
CANONICAL = ["Amélie!,2001", "TWIN,1999", "TWIN,1999", "Red & Green,2004"]


@pytest.fixture
def resolve(frame):
    valid_df = accepted(parse_catalog(frame(enumerate(CATALOG), LINES_SCHEMA)))
    catalog_df = titles.latest_catalog(valid_df)
    canonical_df = parse_canonical_titles(frame(enumerate(CANONICAL), LINES_SCHEMA))
    title_index = titles.index_canonical_titles(canonical_df)
    return lambda **options: rows(
        titles.resolve_titles(catalog_df, title_index, **options)
    )


def test_title_is_replaced_only_by_unique_match_from_same_year(resolve):
    assert resolve() == [
        (1, 2001, "Amélie!", 1, True),
        (2, 1999, "Twin", 2, False),
        (3, 1980, "Amélie", 0, False),
        (4, 2004, "Red", 0, False),
    ]


def test_keep_commas_matches_untruncated_title(resolve):
    assert resolve(keep_commas=True)[-1] == (4, 2004, "Red & Green", 1, True)


def edit_distance(first, second):
    previous = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        current = [i]
        for j, b in enumerate(second, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize(
    ("max_edits", "max_comparisons"), [(2, 64), (2, 1), (1, 1), (0, 64)]
)
def test_fuzzy_join_finds_all_pairs_regardless_of_split_depth(
    frame, max_edits, max_comparisons
):
    rng = random.Random(max_edits)

    def generate_texts():
        words = ("".join(rng.choices("aß侍😀", k=rng.randrange(8))) for _ in range(220))
        return {
            (rng.randrange(2), rng.choice(["", "untitled"]) + word) for word in words
        }

    left, right = generate_texts(), generate_texts()
    expected = [
        (scope, a, b, edits)
        for (scope, a), (other_scope, b) in product(left, right)
        if scope == other_scope and (edits := edit_distance(a, b)) <= max_edits
    ]
    input_dfs = [
        frame(records, "scope bigint, text string") for records in (left, right)
    ]
    assert rows(fuzzy_join_texts(*input_dfs, max_edits, max_comparisons)) == sorted(
        expected
    )
