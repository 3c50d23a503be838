"""Test that raked sampling rates meet their targets and that samples follow those rates."""

import random
from collections import Counter

import numpy as np
import pytest

from clickreel.llm import mixing, queries
from clickreel.llm.mixing import (
    Margin,
    Mixture,
    calibrate,
    list_draws,
    mix,
    classify_topic,
    with_draws,
)
from tests.support import rows

SCHEMA = "doc_id bigint, text string, source string, lang string"


@pytest.fixture(scope="module")
def corpus(frame):
    """Build a corpus skewed towards the mostly English "web" source, with some null sources."""
    rng, records = random.Random(2), []
    for doc_id in range(4_000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        records.append((doc_id, "word " * rng.randrange(1, 10), source, lang))
    return frame(records, SCHEMA)


def compute_sampled_shares(cells, margin):
    sampled_tokens = Counter()
    for cell, tokens, rate in cells:
        sampled_tokens[cell[margin]] += tokens * rate
    return {
        value: tokens / sampled_tokens.total()
        for value, tokens in sampled_tokens.items()
    }


SOURCES = {"web": 0.5, "books": 0.4, None: 0.1}
LANGS = {"en": 0.5, "de": 0.5}
SOURCE_AND_LANG_MARGINS = {
    "source": Margin("source", SOURCES),
    "lang": Margin("lang", {"en": 3, "de": 3}),
}


@pytest.mark.parametrize("cells_for_one_task", [100, 0], ids=["one task", "shuffled"])
def test_rates_match_reference_raking(corpus, monkeypatch, cells_for_one_task):
    monkeypatch.setattr(mixing, "_CELLS_FOR_ONE_TASK", cells_for_one_task)
    cells = calibrate(
        corpus, Mixture(SOURCE_AND_LANG_MARGINS, token_share=0.3, tolerance=1e-7)
    ).collect()
    by_cell = {tuple(cell): (tokens, rate) for cell, tokens, rate in cells}
    tokens, rates = np.array(
        [[by_cell[source, lang] for lang in LANGS] for source in SOURCES]
    ).T
    raked = tokens.copy()
    for _ in range(100):
        raked *= list(SOURCES.values()) / raked.sum(axis=0)
        raked *= (list(LANGS.values()) / raked.sum(axis=1))[:, None]
    np.testing.assert_allclose(rates, 0.3 * tokens.sum() * raked / tokens, rtol=1e-5)


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed(corpus):
    cells = calibrate(
        corpus, Mixture({"source": Margin("source", power=0)}, 0.5)
    ).collect()
    shares = compute_sampled_shares(cells, "source")
    assert [rate for cell, _, rate in cells if cell.source is None] == [
        pytest.approx(1)
    ]
    assert shares["web"] == pytest.approx(shares["books"]) and shares[None] < 1 / 3
    assert sum(t * rate for _, t, rate in cells) == pytest.approx(
        sum(t for _, t, _ in cells) / 2
    )


def test_converges_quickly_when_capped_cell_dominates_source(frame, caplog):
    tokens = {
        ("web", "en"): 9_000,
        ("web", "de"): 1_000,
        ("books", "de"): 950,
        ("books", "en"): 50,
    }
    input_df = frame(
        [(1, "a " * (size - 1), *cell) for cell, size in tokens.items()], SCHEMA
    )
    source_targets = {"web": 3_420, "books": 980}
    lang_targets = {"en": 2_650, "de": 1_750}
    margins = {
        "lang": Margin("lang", lang_targets),
        "source": Margin("source", source_targets),
    }
    cells = calibrate(
        input_df, Mixture(margins, token_share=0.4, max_sweeps=8)
    ).collect()
    sampled_tokens = {
        (cell.source, cell.lang): size * rate for cell, size, rate in cells
    }
    assert [sampled_tokens[cell] for cell in tokens] == pytest.approx(
        [2_620, 800, 950, 30], abs=1
    )
    assert "still off" not in caplog.text


def test_sample_meets_targets_and_is_deterministic(corpus, with_clashes):
    mixture = Mixture(SOURCE_AND_LANG_MARGINS, token_share=1.5, max_rate=10)
    input_df = with_clashes(corpus)
    sample_df = mix(input_df, mixture)
    sampled_rows = rows(sample_df, "doc_id", "text", "source", "lang")
    assert sample_df.columns == input_df.columns and sampled_rows == rows(
        mix(corpus.repartition(3), mixture)
    )
    cells = [(cell, len(text.split()) + 1, 1) for _, text, *cell in sampled_rows]
    assert compute_sampled_shares(cells, 0) == pytest.approx(SOURCES, abs=0.015)
    assert compute_sampled_shares(cells, 1) == pytest.approx(LANGS, abs=0.015)


def test_list_draws_matches_with_draws(corpus, frame, with_clashes):
    edge_case_df = frame(
        [(None, None, None, None), (1, "", "web", "en"), (1, "", "web", "en")], SCHEMA
    )
    input_df = with_clashes(corpus.union(edge_case_df))
    mixture = Mixture({"lang": Margin("lang", LANGS)})
    draws = rows(list_draws(input_df, mixture), "key.id", "draw.rate", "draw.copies")
    assert draws == rows(
        with_draws(input_df, mixture), "doc_id", "draw.rate", "draw.copies"
    )


def test_conflicting_margins_log_warning_and_favour_last_margin(frame, caplog):
    correlated_df = frame(
        [(1, "a", "web", "en"), (2, "b", "books", "de"), (3, "c", "spam", "en")], SCHEMA
    )
    margins = {
        **SOURCE_AND_LANG_MARGINS,
        "source": Margin("source", {"web": 9, "books": 1}),
    }
    cells = calibrate(
        correlated_df, Mixture(margins, token_share=0.1, max_sweeps=2)
    ).collect()
    assert compute_sampled_shares(cells, "source") == pytest.approx(
        {"web": 0.5, "books": 0.5}
    )
    assert "still off" in caplog.text


def test_handles_edge_case_rows_and_empty_tables(frame, either_join):
    input_rows = [
        (None, None, None, None),
        *[(1, "", "", "en")] * 2,
        (2, "x " * 100_000, "a", None),
    ]
    identity_mixture = Mixture(
        {"source": Margin("source"), "topic": Margin(classify_topic())}, token_share=1
    )
    assert rows(mix(frame(input_rows, SCHEMA), identity_mixture)) == rows(
        frame(input_rows, SCHEMA)
    )
    assert rows(mix(frame([], SCHEMA), identity_mixture)) == []


def test_classify_topic_uses_first_matching_phrase(docs):
    topics_df = docs(["MIT License | x", "a | b", "plain", None]).select(
        "doc_id", classify_topic()
    )
    assert [topic for _, topic in rows(topics_df)] == [
        "legal",
        "tabular",
        "general",
        "general",
    ]


def test_report_is_calibrated_to_all_three_margins(spark, corpus_dir):
    report = queries.mixture_draws(spark, corpus_dir).collect()
    assert all(0 < row.probability <= 1 for row in report)
    for margin, power in (("source", 0.5), ("lang", 0.8), ("topic", 0.9)):
        baseline = compute_sampled_shares(
            [(row, row.n_tokens, 1) for row in report], margin
        )
        target = compute_sampled_shares(
            [([value], share**power, 1) for value, share in baseline.items()], 0
        )
        actual = compute_sampled_shares(
            [(row, row.n_tokens, row.probability) for row in report], margin
        )
        assert actual == pytest.approx(target, abs=0.002)
    expected_count = sum(row.probability for row in report)
    assert sum(row.selected for row in report) == pytest.approx(
        expected_count, rel=0.06
    )
