"""Test the string kernel against brute force and toxicity scores on held-out text.

The insults are synthetic test data.
"""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickreel.llm import queries, string_kernel
from clickreel.llm.string_kernel import KernelMachine, SubsequenceFeatures
from clickreel.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    label_sentences,
    train_toxicity_model,
)
from clickreel.llm.words import letter_alphabet, encode_spellings
from tests.support import rows

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = "blockhead nincompoop halfwit scoundrel".split()
NON_TOXIC_WORDS = (
    "you are a the what such my good friend block head half with income compose sound laurel "
    "morning river quiet table green window letter garden market winter simple travel"
).split()


def generate_sentence(rng, num_insults):
    words = rng.choices(NON_TOXIC_WORDS, k=7) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words))) + " today."


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    labels = [int(n % 4 == 0) for n in range(400)]
    examples = [(generate_sentence(rng, label), label) for label in labels]
    return train_toxicity_model(frame(examples, LABELLED_SCHEMA))


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for length in string_kernel.SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded)), length):
                skipped = indices[-1] - indices[0] + 1 - length
                if skipped <= string_kernel.MAX_SKIPPED:
                    weights["".join(padded[n] for n in indices)] += (
                        string_kernel.DECAY**skipped
                    )
        return weights

    a = extract_features(left)
    b = extract_features(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


def test_kernel_matches_brute_force_enumeration():
    words = ["a", "halfwit", "halxfwit", "witty", "lalalala", "größe"]
    features = SubsequenceFeatures(encode_spellings(words))
    expected = [[reference_kernel(left, right) for right in words] for left in words]
    np.testing.assert_allclose(features.kernel(features), expected, atol=1e-6)


def test_kernel_machine_satisfies_margins_when_all_words_are_landmarks():
    words = encode_spellings(INSULTS + NON_TOXIC_WORDS)
    signs = np.repeat([1, -1], [len(INSULTS), len(NON_TOXIC_WORDS)])
    margins = KernelMachine.fit(words, signs, np.full(len(signs), 1e4), words).margins(
        words
    )
    assert (margins[signs > 0] > 0.99).all()
    assert (margins[signs < 0] == string_kernel.MIN_MARGIN).all()


@pytest.mark.parametrize(
    "insult",
    "halfwit,HALFWIT!,h a l f w i t,b.l.o.c.k.h.e.a.d,scoun-drel,nincoompoop,scouxndrel".split(
        ","
    ),
)
def test_detects_obfuscated_insults(model, insult):
    assert model.score_texts([f"what a quiet {insult} you are"])[0] >= THRESHOLD


def test_non_toxic_words_resembling_insults_score_low(model):
    assert (
        model.score_texts(["half the block with a sound income", "unseen words"]).max()
        < 0.3
    )


def test_sentence_labels_are_inferred_from_document_labels():
    rng = random.Random(2)
    is_toxic = np.arange(300) % 4 == 0
    texts = [
        " ".join(generate_sentence(rng, int(label and n == 2)) for n in range(5))
        for label in is_toxic
    ]
    texts[0] = f"{generate_sentence(rng, 0)} Labelled toxic by mistake."
    sentences, labels = label_sentences(texts, is_toxic, letter_alphabet())
    assert labels.sum() == is_toxic.sum() - 1
    assert labels.tolist() == [
        any(insult in text for insult in INSULTS) for text in sentences
    ]


def test_drop_toxic_scans_full_text_and_keeps_clean_edge_cases(
    model, docs, with_clashes
):
    long_text = "good morning my friend " * 100_000
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, "z" * 100_000),
        *[(None, "fine")] * 2,
    ]
    toxic_rows = [(6, long_text + "halfwit"), (None, "blockhead")]
    filtered_df = drop_toxic(with_clashes(docs(clean_rows + toxic_rows)), model)
    assert rows(filtered_df) == rows(with_clashes(docs(clean_rows)))


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [("fine", 0)],
        [("halfwit", 1)],
        [(None, 1), ("", 1), ("?", 1), ("x", None), ("fine", 0)],
    ],
    ids=["no rows", "only clean", "only toxic", "no toxic word"],
)
def test_scores_are_zero_when_training_data_lacks_a_class(frame, examples):
    scores = train_toxicity_model(frame(examples, LABELLED_SCHEMA)).score_texts(
        ["halfwit", ""]
    )
    assert scores.tolist() == [0, 0]


def test_toxicity_report_classifies_held_out_documents(spark, corpus_dir, supplied):
    labels = supplied("labels", "toxic")
    report = queries.document_toxicity(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in supplied("documents", "text")
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in report
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in report if row.held_out
    )
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )
