"""Toxicity scoring with a subsequence-kernel support vector machine.

The SVM is trained on labelled sentences, each scored by its most toxic word (the multiple-instance
SVM of Andrews, Tsochantaridis and Hofmann, 2002). A text is scored from its top two word margins,
so neither length nor clean context dilutes an insult. The kernel tolerates inserted letters, and
words split by punctuation or spelled out letter by letter are also scored in concatenated form.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when

from clickreel.llm.batches import SLICE_BYTES, iter_bounded_slices, map_texts
from clickreel.llm.frames import uniform
from clickreel.llm.string_kernel import MIN_MARGIN, KernelMachine
from clickreel.llm.words import (
    PaddedVocabulary,
    TokenizedTexts,
    letter_alphabet,
    encode_spellings,
    vocabulary_slices,
)

THRESHOLD = 0.7

_SENTENCE_BREAK_PATTERN = re.compile(r"(?<=\w\w[.!?])\s+|\n+")
_WHITESPACE_CODES = [ord(character) for character in " \t\n\r"]
_MAX_GAP = 3
_CLUES = [range(5), range(6), range(7)]
_CLUE_BITS = 22
_CONVINCING = 9.0
_ROUNDS, _COST = 3, 4.0
_CLEAN_WORDS_PER_ROUND = 800
_TOXIC_WORDS = 2_000
_DISGUISES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM with logistic calibration from a text's top two margins to its score."""

    machine: KernelMachine
    slopes: np.ndarray
    intercept: float
    alphabet: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return each text's toxicity probability; null and wordless texts get the lowest score."""
        return map_texts(text, self.score_texts, "double")

    def score_texts(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the same probabilities as ``score`` for in-memory texts."""
        bags = _BagsOfWords(texts, self.alphabet)
        margins = bags.highest(self.machine.margins(bags.vocabulary), MIN_MARGIN)
        return _sigmoid(margins @ self.slopes + self.intercept)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that score below the threshold, leaving all columns unchanged."""
    return docs.filter(model.score(text_col) < threshold)


def train_toxicity_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_bytes: int = 4 << 20,
    num_landmarks: int = 512,
    seed: int = 42,
) -> ToxicityModel:
    """Fit the model on texts labelled 1 (toxic) or 0, using at most ``sample_bytes`` per label.

    The texts may be single sentences or documents. All sentences of a clean document are clean, and
    those of a toxic one are labelled by ``label_sentences``. Other labels and empty texts are
    ignored, and texts are deduplicated. If either label is missing, all texts score 0.
    """
    rows = _sample_by_byte_budget(
        labelled, text_col, label_col, sample_bytes, seed
    ).collect()
    texts = [row.text for row in rows]
    toxic = np.array([row.toxic for row in rows], bool)
    return _fit(texts, toxic, num_landmarks, seed)


def _fit(
    texts: list[str], toxic: np.ndarray, num_landmarks: int, seed: int
) -> ToxicityModel:
    """Fit the SVM on sentences and calibrate it on whole texts.

    Calibration also includes some standalone toxic sentences, so that a single insult is detected.
    """
    alphabet = letter_alphabet()
    sentences, labels = label_sentences(texts, toxic, alphabet)
    svm = _fit_sentences(_BagsOfWords(sentences, alphabet), labels, num_landmarks, seed)
    if svm is None:
        empty_svm = KernelMachine(np.empty(0, np.int64), np.empty(0), MIN_MARGIN)
        return ToxicityModel(empty_svm, np.zeros(2), -np.inf, alphabet)
    toxic_sentences = [sentences[i] for i in np.flatnonzero(labels)[: toxic.sum() // 4]]
    bags = _BagsOfWords(texts + toxic_sentences, alphabet)
    margins = bags.highest(svm.margins(bags.vocabulary), MIN_MARGIN)
    calibration = _platt_scaling(
        margins, np.append(toxic, np.ones(len(toxic_sentences), bool))
    )
    return ToxicityModel(svm, *calibration, alphabet)


def _sample_by_byte_budget(
    labelled: DataFrame, text_col: str, label_col: str, sample_bytes: int, seed: int
) -> DataFrame:
    """Sample whole texts in random order, up to ``sample_bytes`` per label."""
    label = col(label_col).try_cast("int")
    size = octet_length("text")
    df = labelled.filter(label.isin(0, 1))
    df = df.select(col(text_col).alias("text"), (label == 1).alias("toxic"))
    df = df.filter(size.between(1, sample_bytes))
    totals = dict(df.groupBy("toxic").agg(F.sum(size)).collect())
    label_bytes = when(col("toxic"), totals.get(True, 0)).otherwise(
        totals.get(False, 0)
    )
    random_key = uniform(lit(seed), "text")
    running_bytes = F.sum(size).over(Window.partitionBy("toxic").orderBy(random_key))
    sampled = (
        df.filter(random_key * label_bytes < sample_bytes)
        .distinct()
        .withColumn("so_far", running_bytes)
    )
    return sampled.filter(col("so_far") <= sample_bytes).orderBy(random_key, "toxic")


def label_sentences(
    texts: Sequence[str], toxic: np.ndarray, alphabet: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Infer sentence labels from text labels, and return the labelled sentences and their labels.

    A sentence in a toxic text is toxic if it is the only one, or if it contains a character n-gram
    that is significantly overrepresented in toxic texts. The others are dropped as ambiguous. With
    too few texts to reach significance, the highest-scoring sentences are labelled toxic.
    """
    split_texts = [_SENTENCE_BREAK_PATTERN.split(text.strip()) for text in texts]
    distinct = {
        (part, toxic[i]): i for i, parts in enumerate(split_texts) for part in parts
    }
    sentences = [part for part, _ in distinct]
    text_ids = np.fromiter(distinct.values(), np.int64)
    if toxic.all() or not toxic.any():
        return sentences, toxic[text_ids]
    bags = _BagsOfWords(sentences, alphabet)
    sentence_llr = bags.highest(_compute_word_llr(bags, text_ids, toxic), 0.0)[:, 0]
    max_llr = np.zeros(len(texts))
    np.maximum.at(max_llr, text_ids, sentence_llr)
    thresholds = np.where(
        [len(parts) > 1 for parts in split_texts], np.median(max_llr[toxic]) / 2, 0
    )
    thresholds = np.minimum(thresholds, _CONVINCING)
    labelled_ids = np.flatnonzero(
        ~toxic[text_ids] | (sentence_llr >= thresholds[text_ids])
    )
    return [sentences[i] for i in labelled_ids], toxic[text_ids[labelled_ids]]


def _extract_candidate_words(
    texts: Sequence[str], alphabet: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return (text ids, words), including obfuscated words rebuilt from their fragments."""
    words = TokenizedTexts.split(texts, alphabet)
    text_ids = words.text_numbers()
    is_single_char = words.stops - words.starts == 1
    gap_start = words.stops[:-1]
    gap_end = words.starts[1:] - 1
    is_space = np.isin(
        words.characters[[gap_start, (gap_start + gap_end) // 2, gap_end]],
        _WHITESPACE_CODES,
    )
    is_adjacent = (text_ids[1:] == text_ids[:-1]) & (gap_end - gap_start < _MAX_GAP)
    should_merge = is_adjacent & (
        ~is_space.any(axis=0) | is_single_char[1:] & is_single_char[:-1]
    )
    run_starts = np.flatnonzero(np.append(True, ~should_merge)[: len(text_ids)])
    is_merged = np.diff(run_starts, append=len(text_ids)) > 1
    spellings = pa.concat_arrays(
        [words.spellings(), words.spellings(run_starts).filter(is_merged)]
    )
    return (
        np.append(text_ids, text_ids[run_starts[is_merged]]).astype(np.int32),
        spellings,
    )


class _BagsOfWords:
    """Texts represented as bags of dictionary-encoded words."""

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray) -> None:
        text_ids, encoded_words = [], []
        for batch in iter_bounded_slices(np.array([*map(len, texts), 0]), SLICE_BYTES):
            batch_text_ids, batch_words = _extract_candidate_words(
                texts[batch], alphabet
            )
            text_ids.append(batch_text_ids + batch.start)
            encoded_words.append(batch_words.dictionary_encode())
        merged = pa.concat_arrays(encoded_words)
        self.size = len(texts)
        self.owners = np.concatenate(text_ids)
        self.numbers = merged.indices.to_numpy()
        self.vocabulary = merged.dictionary

    def highest(self, scores: np.ndarray, min_score: float) -> np.ndarray:
        """Return a row of the top two word scores per text, clipped below at ``min_score``."""
        indices = np.flatnonzero((scores > min_score)[self.numbers])
        indices = indices[
            np.lexsort((-scores[self.numbers[indices]], self.owners[indices]))
        ]
        text_ids = self.owners[indices]
        ranks = np.arange(len(indices)) - np.searchsorted(text_ids, text_ids)
        top_scores = np.full((self.size, 2), min_score)
        is_top = ranks < 2
        top_scores[text_ids[is_top], ranks[is_top]] = scores[
            self.numbers[indices[is_top]]
        ]
        return top_scores

    def witnesses(self, scores: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
        """Return the id of the highest-scoring word in each selected text that has words."""
        indices = np.flatnonzero(text_mask[self.owners])
        indices = indices[np.argsort(-scores[self.numbers[indices]], kind="stable")]
        return self.numbers[
            indices[np.unique(self.owners[indices], return_index=True)[1]]
        ]


def _compute_word_llr(
    bags: _BagsOfWords, source_ids: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Score each word by the highest toxicity log-likelihood ratio of its character n-grams.

    The null hypothesis is that the n-gram is only twice as common in toxic sources. A word counts
    once per source and once per neighbouring word, so repetition and near-duplicates do not inflate
    the ratio. It counts only towards its best n-gram, so it does not raise the scores of words that
    share its suffix.
    """
    counts = _count_independent_occurrences(bags, source_ids, toxic)
    null_rate = (2 * counts[0].sum() + 1) / (2 * counts[0].sum() + counts[1].sum() + 2)
    batches = list(vocabulary_slices(bags.vocabulary))
    n_toxic, n_clean = np.zeros((2, 1 << _CLUE_BITS), np.int32)
    for batch in batches:
        ngrams, word_ids = _hash_char_ngrams(bags.vocabulary, batch)
        np.add.at(n_toxic, ngrams, counts[0][word_ids])
        np.add.at(n_clean, ngrams, counts[1][word_ids])

    best_packed = np.zeros(len(bags.vocabulary), np.int64)
    for batch in batches:
        ngrams, word_ids = _hash_char_ngrams(bags.vocabulary, batch)
        ngrams = ngrams[counts[0][word_ids] > 0]
        word_ids = word_ids[counts[0][word_ids] > 0]
        llr = _log_likelihood_ratio(n_toxic[ngrams], n_clean[ngrams], null_rate)
        np.maximum.at(
            best_packed, word_ids, (1024 * llr).astype(np.int64) << _CLUE_BITS | ngrams
        )
    candidates = np.flatnonzero(best_packed)
    ngrams, inverse = np.unique(
        best_packed[candidates] % (1 << _CLUE_BITS), return_inverse=True
    )
    llr = _log_likelihood_ratio(
        np.bincount(inverse, counts[0][candidates]), n_clean[ngrams], null_rate
    )
    return np.bincount(candidates, llr[inverse], len(best_packed))


def _count_independent_occurrences(
    bags: _BagsOfWords, source_ids: np.ndarray, toxic: np.ndarray
) -> list[np.ndarray]:
    """Count each word in toxic and in clean sources, deduplicating by source and by neighbour."""
    vocab_size = len(bags.vocabulary)
    word_ids = bags.numbers
    word_sources = source_ids[bags.owners]
    indices = np.arange(len(word_ids))
    for context in (word_sources, np.roll(word_ids, 1), np.roll(word_ids, -1)):
        keys = (
            context[indices] * np.int64(vocab_size) + word_ids[indices]
        ) * 2 + toxic[word_sources[indices]]
        indices = indices[np.unique(keys, return_index=True)[1]]
    masks = toxic[word_sources[indices]], ~toxic[word_sources[indices]]
    return [
        np.bincount(word_ids[indices[mask]], minlength=vocab_size).astype(np.int32)
        for mask in masks
    ]


def _hash_char_ngrams(
    vocabulary: pa.Array, batch: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of a vocabulary slice and the word id of each."""
    padded = PaddedVocabulary(vocabulary[batch])
    hashes = np.concatenate(list(padded.hashed(_CLUES, _CLUE_BITS)))
    return (
        hashes[hashes > 0],
        np.tile(padded.owners, len(_CLUES))[hashes > 0] + batch.start,
    )


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, null_rate: float
) -> np.ndarray:
    rate = np.clip(n_toxic / (n_toxic + n_clean), null_rate, 1 - 1e-9)
    return n_toxic * np.log(rate / null_rate) + n_clean * np.log(
        (1 - rate) / (1 - null_rate)
    )


def _fit_sentences(
    bags: _BagsOfWords, toxic: np.ndarray, num_landmarks: int, seed: int
) -> KernelMachine | None:
    """Alternate between selecting training words and fitting the SVM.

    Positives are the highest-scoring word of each toxic sentence and its obfuscated variants.
    Negatives are the frequent words of clean sentences and hard negatives from the previous fit.
    """
    rng = np.random.default_rng(seed)
    clean_counts = np.bincount(
        bags.numbers[~toxic[bags.owners]], minlength=len(bags.vocabulary)
    )
    if not clean_counts.any() or not toxic[bags.owners].any():
        return None
    llr = _compute_word_llr(bags, np.arange(bags.size), toxic)
    prior = scores = llr / (llr + _CONVINCING)
    clean_ids = np.empty(0, np.int64)
    for _ in range(_ROUNDS):
        toxic_ids, counts = np.unique(bags.witnesses(scores, toxic), return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[:_TOXIC_WORDS]
        toxic_words = bags.vocabulary.take(toxic_ids[most_frequent])
        counts = counts[most_frequent]
        unused = np.setdiff1d(np.flatnonzero(clean_counts), clean_ids)
        hard_negatives = np.lexsort((-clean_counts[unused], -scores[unused]))[
            :_CLEAN_WORDS_PER_ROUND
        ]
        clean_ids = np.append(clean_ids, unused[hard_negatives])
        words = [
            toxic_words,
            _obfuscate_words(toxic_words, rng),
            bags.vocabulary.take(clean_ids),
        ]
        weights = [
            counts,
            np.repeat(counts, _DISGUISES) / _DISGUISES,
            clean_counts[clean_ids],
        ]
        hardest_first = np.argsort(
            np.arange(len(clean_ids)) % _CLEAN_WORDS_PER_ROUND, kind="stable"
        )
        basis = [toxic_words[: (num_landmarks + 1) // 2], words[-1].take(hardest_first)]
        svm = KernelMachine.fit(
            pa.concat_arrays(words),
            np.repeat([1, 1, -1], [len(group) for group in words]),
            _COST * np.sqrt(np.concatenate(weights)),
            pa.concat_arrays(basis)[:num_landmarks],
        )
        scores = svm.margins(bags.vocabulary) + prior
    return svm


def _obfuscate_words(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Generate variants of each word by inserting a random letter at a random interior position."""
    decoded = [encoded.decode("utf-32-le") for encoded in words.to_pylist()]
    letters = sorted(set("".join(decoded)))
    variants = []
    for word in decoded:
        for position in rng.integers(1, max(2, len(word)), _DISGUISES):
            variants.append(word[:position] + rng.choice(letters) + word[position:])
    return encode_spellings(variants)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _platt_scaling(margins: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative logistic slopes and an intercept to smoothed labels (Platt, 1999)."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    samples = np.column_stack([margins, np.ones(len(margins))])
    coef, l2_penalty = np.zeros(samples.shape[1]), 0.1
    for _ in range(50):
        scores = _sigmoid(samples @ coef)
        hessian = (samples.T * scores * (1 - scores)) @ samples + l2_penalty * np.eye(
            len(coef)
        )
        coef -= np.linalg.solve(
            hessian, samples.T @ (scores - targets) + l2_penalty * coef
        )
    if (coef[:-1] < 0).any():
        return _platt_scaling(margins * (coef[:-1] > 0), toxic)
    return coef[:-1], float(coef[-1])
