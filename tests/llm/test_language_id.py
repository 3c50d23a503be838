"""Test forward-backward against brute-force enumeration, and CRF accuracy on held-out text."""

import zlib
from itertools import product

import numpy as np
import pytest

from clickreel.llm import queries
from clickreel.llm.crf import forward_backward, compute_chunked_marginals
from clickreel.llm.language_id import train_language_model
from clickreel.llm.tables import read_corpus_table
from tests.support import rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    train_df = read_corpus_table(spark, corpus_dir, "documents").filter(
        "doc_id % 2 = 0"
    )
    return train_language_model(train_df, max_documents=400)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    potentials = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = potentials[positions, paths].prod(axis=1)
        weights *= np.exp(transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, lengths, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


@pytest.mark.parametrize("limit", [1, 4, 64])
@pytest.mark.parametrize("stickiness", [0, 12], ids=["short memory", "long memory"])
def test_chunking_preserves_marginals(limit, stickiness):
    rng = np.random.default_rng(2)
    lengths = np.array([0, 3, 200, 0, 1, 64, 129, 0])
    potentials = rng.uniform(0.5, 1, (lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    expected, _ = forward_backward(potentials, lengths[lengths > 0], transitions)
    actual = compute_chunked_marginals(potentials, lengths, transitions, limit)
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_identifies_language_per_word_in_code_switched_text(model, docs, supplied):
    texts = supplied("documents", "text")
    langs = supplied("documents", "lang")
    labelled_words = [
        (word, langs[n]) for n in range(1, 400, 2) for word in texts[n].split()[20:32]
    ]
    labelled_words = [(word, lang) for word, lang in labelled_words if word.isalpha()]
    text = " ".join(word for word, _ in labelled_words)
    spans = docs([text]).select(model.identify("text")).first()[0].spans
    predictions = [
        (word, lang) for start, stop, lang in spans for word in text[start:stop].split()
    ]
    assert (
        np.mean([a == b for a, b in zip(predictions, labelled_words, strict=True)])
        > 0.95
    )
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()


def test_context_disambiguates_word_shared_by_two_languages(model):
    french = "les éeaux dans une"
    spanish = "los ciónñado por una"
    for context, lang in ((french, "fr"), (spanish, "es")):
        ((_, _, spans),) = model.label_texts([f"{context} de {context}"])
        assert [label for *_, label in spans] == [lang]


def test_handles_edge_case_texts(model, docs, with_clashes):
    texts = [
        None,
        "",
        "12 + ½ ?!",
        "the " * 300_000,
        "t" * 200_000,
        "und",
        "und",
        "日本語",
    ]
    actual = rows(with_clashes(docs(texts)).select("doc_id", model.identify("text")))
    predictions = [pred for _, pred in actual]
    assert [tuple(pred) for pred in predictions[:3]] == [("und", 0.0, [])] * 3
    assert (
        predictions[3].lang == "en"
        and predictions[5] == predictions[6]
        and predictions[5].lang == "de"
    )
    assert all(
        pred.lang in model.languages and 0 < pred.score <= 1 for pred in predictions[3:]
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], "und"),
        ([(None, "en"), ("42", "en"), ("a", None)], "und"),
        ([("abc", "xx")] * 2, "xx"),
    ],
    ids=["no rows", "nothing usable", "one language"],
)
def test_handles_degenerate_training_data(frame, with_clashes, examples, expected):
    trained_model = train_language_model(with_clashes(frame(examples, LABELLED_SCHEMA)))
    assert trained_model.label_texts(["some words"])[0][0] == expected


def test_report_is_accurate_on_held_out_documents(spark, corpus_dir, supplied):
    langs = supplied("documents", "lang")
    report = queries.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in langs
    }
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in report if row.held_out])
        > 0.97
    )
