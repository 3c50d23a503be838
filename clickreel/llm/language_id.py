"""Word-level language identification for code-switched text with a conditional random field (CRF).

The features are affixes, character n-grams and lexicon entries. Corpora only have document-level
labels, so the CRF is trained on synthetic sequences that concatenate word spans from different
documents. These also let it learn the cost of a language switch (after King and Abney, 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring

from clickreel.llm.batches import SLICE_BYTES, map_texts, concat_ranges
from clickreel.llm.crf import (
    forward_backward,
    compute_chunked_marginals,
    compute_chunk_lengths,
)
from clickreel.llm.frames import uniform
from clickreel.llm.training import adam, softmax, stratified_sample
from clickreel.llm.words import (
    PaddedVocabulary,
    TokenizedTexts,
    letter_alphabet,
    dictionary_encode_words,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, stop: long, lang: string>>"
_HASH_BITS = 15
_NGRAMS = [range(1), range(2), range(3)]
_AFFIXES = [range(4), range(5)]
_NUM_HASHED_FEATURES = (len(_NGRAMS) + len(_AFFIXES)) << _HASH_BITS
_LEXICON_WORDS, _LEXICON_COUNT = 50_000, 3
_MEAN_RUN_WORDS, _TRAINING_CHAIN_WORDS = 12, 48
_STEPS, _RATE, _PENALTY = 30, 0.1, 0.5
_MIN_POTENTIAL = 1e-12
_WORDS_PER_CHUNK = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with a row of weights per feature and a transition weight per label pair."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    alphabet: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict the language of each text as a (lang, score, spans) struct.

        ``lang`` is the language with the largest expected fraction of the words, with ties broken
        by name, and ``score`` is that fraction. ``spans`` gives the code point offsets and language
        of each single-language run of words. Null texts and texts without letters get "und" with
        score 0, as do all texts if the training set was empty. Each text is treated as one
        sequence, regardless of length.
        """
        slice_bytes = SLICE_BYTES * 4 // max(4, len(self.languages))
        return map_texts(text, self.label_texts, _PREDICTION_SCHEMA, slice_bytes)

    def label_texts(self, texts: Sequence[str]) -> list[tuple[str, float, list]]:
        """Predict languages for an in-memory batch of texts; see ``identify``."""
        words = TokenizedTexts.split(texts, self.alphabet)
        predictions = [(UNDETERMINED, 0.0, []) for _ in texts]
        if not self.languages or not len(words.starts):
            return predictions
        word_ids, vocabulary = dictionary_encode_words(words.spellings())
        potentials = (
            _VocabularyFeatures(vocabulary, self)
            .potentials(self.weights)
            .take(word_ids, axis=0)
        )
        word_counts = words.per_text()
        marginals = compute_chunked_marginals(
            potentials, word_counts, self.transitions, _WORDS_PER_CHUNK
        )

        nonempty_indices = np.flatnonzero(word_counts)
        first_word_indices = (np.cumsum(word_counts) - word_counts)[nonempty_indices]
        lang_fractions = np.add.reduceat(
            marginals, first_word_indices, axis=0, dtype=np.float64
        )
        lang_fractions /= lang_fractions.sum(axis=1, keepdims=True)
        for text_index, fractions in zip(nonempty_indices, lang_fractions):
            predictions[text_index] = (
                self.languages[fractions.argmax()],
                round(fractions.max(), 6),
                [],
            )

        labels = marginals.argmax(axis=1)
        text_indices = words.text_numbers()
        span_starts = np.union1d(
            first_word_indices, np.flatnonzero(np.diff(labels)) + 1
        )
        for first, last in zip(
            span_starts, np.append(span_starts[1:], len(labels)) - 1
        ):
            text_offset = words.text_starts[text_indices[first]]
            span = (words.starts[first] - text_offset, words.stops[last] - text_offset)
            predictions[text_indices[first]][2].append(
                (*span, self.languages[labels[first]])
            )
        return predictions


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 2_000,
    excerpt_chars: int = 600,
    seed: int = 42,
) -> LanguageModel:
    """Train the CRF on one random excerpt from each of at most ``max_documents`` documents.

    The limit is split equally across languages; allow a few hundred documents for each. Rows
    without a language label or without letters are ignored.
    """
    docs = labelled_docs.select(text_col, col(lang_col).cast("string")).toDF(
        "text", "lang"
    )
    docs = docs.filter(col("text").rlike(r"\p{L}"))
    sample = stratified_sample(docs, "lang", uniform(lit(seed), "text"), max_documents)
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = (uniform("text") * max_offset).cast("int") + 1
    excerpts = sample.select(substring("text", start, excerpt_chars), "lang").collect()
    return _fit_crf(
        [text for text, _ in excerpts], [lang for _, lang in excerpts], seed
    )


def _fit_crf(texts: list[str], langs: list[str], seed: int) -> LanguageModel:
    """Maximise the L2-regularised label likelihood on synthetic code-switched sequences."""
    alphabet = letter_alphabet()
    words = TokenizedTexts.split(texts, alphabet)
    languages, text_labels = np.unique(np.array(langs, object), return_inverse=True)
    num_labels = len(languages)
    word_ids, vocabulary = dictionary_encode_words(words.spellings())
    labels = text_labels[words.text_numbers()]
    observed_counts = np.bincount(
        word_ids * num_labels + labels, minlength=len(vocabulary) * num_labels
    )
    observed_counts = observed_counts.reshape(len(vocabulary), num_labels)
    frequent_ids = np.argsort(-observed_counts.sum(axis=1), kind="stable")[
        :_LEXICON_WORDS
    ]
    frequent_ids = frequent_ids[
        observed_counts[frequent_ids].sum(axis=1) >= _LEXICON_COUNT
    ]
    model = LanguageModel(
        languages.tolist(),
        vocabulary.take(frequent_ids),
        np.array(
            [counts.argmax() for counts in observed_counts[frequent_ids]], np.int64
        ),
        np.zeros(
            (_NUM_HASHED_FEATURES + num_labels + len(frequent_ids), num_labels),
            np.float32,
        ),
        np.zeros((num_labels, num_labels)),
        alphabet,
    )
    if not len(word_ids):
        return model

    permutation = _shuffle_index_runs(len(word_ids), np.random.default_rng(seed))
    word_ids, labels = word_ids[permutation], labels[permutation]
    lengths = compute_chunk_lengths(np.array([len(word_ids)]), _TRAINING_CHAIN_WORDS)
    successors = np.flatnonzero(concat_ranges(0, lengths))
    observed_transitions = np.bincount(
        labels[successors - 1] * num_labels + labels[successors],
        minlength=num_labels * num_labels,
    )
    features = _VocabularyFeatures(vocabulary, model)

    def compute_gradients() -> list[np.ndarray]:
        potentials = features.potentials(model.weights).take(word_ids, axis=0)
        marginals, expected_transitions = forward_backward(
            potentials, lengths, model.transitions
        )
        expected_counts = np.column_stack(
            [np.bincount(word_ids, column) for column in marginals.T]
        )
        feature_gradients = features.spread(
            expected_counts - observed_counts, len(model.weights)
        )
        return [
            feature_gradients + _PENALTY * model.weights,
            expected_transitions - observed_transitions.reshape(num_labels, num_labels),
        ]

    adam(
        [model.weights, model.transitions],
        compute_gradients,
        _STEPS,
        _RATE,
        damping=1.0,
    )
    return model


def _shuffle_index_runs(size: int, rng: np.random.Generator) -> np.ndarray:
    """Split ``range(size)`` into contiguous runs of random length and shuffle the runs."""
    starts = np.union1d(0, np.flatnonzero(rng.random(size) * _MEAN_RUN_WORDS < 1))
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], np.diff(starts, append=size)[order])


class _VocabularyFeatures:
    """Feature ids for a vocabulary; id 0 marks a missing feature and always has weight 0."""

    def __init__(self, vocabulary: pa.Array, model: LanguageModel) -> None:
        self._framed = padded = PaddedVocabulary(vocabulary)
        hashed_features = [
            np.where(hashes > 0, hashes + np.int64(template_index << _HASH_BITS), 0)
            for template_index, hashes in enumerate(
                padded.hashed(_NGRAMS + _AFFIXES, _HASH_BITS)
            )
        ]
        self._by_position = hashed_features[: len(_NGRAMS)]
        self._by_word = []
        for affix, feature_ids in zip(_AFFIXES, hashed_features[len(_NGRAMS) :]):
            suffix_starts = padded.starts + np.maximum(padded.lengths - len(affix), 0)
            self._by_word += [feature_ids[padded.starts], feature_ids[suffix_starts]]
        lexicon_indices = (
            pc.index_in(vocabulary, model.lexicon).fill_null(-1).to_numpy()
        )
        word_feature_ids = len(model.languages) + np.arange(len(model.lexicon))
        for feature_ids in (model.lexicon_languages, word_feature_ids):
            self._by_word.append(
                np.append(_NUM_HASHED_FEATURES + feature_ids, 0)[lexicon_indices]
            )

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Compute the unary potential of each word and label, ignoring neighbouring words."""
        scores = self._framed.sum_by_word(
            sum(weights.take(ids, axis=0) for ids in self._by_position)
        )
        scores += sum(weights.take(ids, axis=0) for ids in self._by_word)
        return softmax(scores) + _MIN_POTENTIAL

    def spread(self, word_gradients: np.ndarray, num_features: int) -> np.ndarray:
        """Scatter-add per-word gradients into per-feature gradients."""
        totals = np.zeros((num_features, word_gradients.shape[1]), np.float32)
        for label, column in enumerate(word_gradients.T):
            per_position = column[self._framed.owners]
            totals[:, label] += sum(
                np.bincount(ids, per_position, num_features)
                for ids in self._by_position
            )
            totals[:, label] += sum(
                np.bincount(ids, column, num_features) for ids in self._by_word
            )
        totals[0] = 0
        return totals
