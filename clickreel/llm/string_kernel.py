"""Gap-weighted subsequence kernel for words, and an SVM using its Nystroem approximation.

Two words are similar if they share character subsequences, which need not be contiguous (Lodhi et
al., 2002). The SVM is trained in the span of a few landmark words (Williams and Seeger, 2001), so
its decision function reduces to one weight per subsequence, and the cost of scoring a word does
not depend on the number of landmarks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from clickreel.llm.words import PaddedVocabulary, vocabulary_slices

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.7
HASH_BITS = 22
MIN_MARGIN = -0.75

_PATTERNS = [
    (0, *rest)
    for length in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, length + MAX_SKIPPED), length - 1)
]
_PATTERN_WEIGHTS = [DECAY ** (pattern[-1] + 1 - len(pattern)) for pattern in _PATTERNS]
_NEWTON_STEPS = 30


class SubsequenceFeatures:
    """Sparse L2-normalised kernel feature vectors, as sorted (word, feature, value) triples."""

    def __init__(self, words: pa.Array) -> None:
        padded = PaddedVocabulary(words)
        keys, values = [], []
        for hashes, weight in zip(
            padded.hashed(_PATTERNS, HASH_BITS), _PATTERN_WEIGHTS
        ):
            nonzero = np.flatnonzero(hashes)
            keys.append(
                padded.owners[nonzero].astype(np.int64) << HASH_BITS | hashes[nonzero]
            )
            values.append(np.full(len(nonzero), weight))
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        values = np.bincount(inverse, np.concatenate(values))
        self.size = len(words)
        self.words = keys >> HASH_BITS
        self.features = keys & (1 << HASH_BITS) - 1
        self.values = values / np.sqrt(np.bincount(self.words, values**2))[self.words]

    def kernel(self, landmarks: SubsequenceFeatures) -> np.ndarray:
        """Compute the kernel matrix of these words and the landmarks, with values in [0, 1]."""
        feature_ids, rows = np.unique(landmarks.features, return_inverse=True)
        dense = np.zeros((len(feature_ids), landmarks.size), np.float32)
        dense[rows, landmarks.words] = landmarks.values
        row_lookup = np.full(1 << HASH_BITS, -1, np.int32)
        row_lookup[feature_ids] = np.arange(len(feature_ids))
        shared = row_lookup[self.features] >= 0
        rows, values = row_lookup[self.features[shared]], self.values[shared].astype(
            np.float32
        )
        indptr = np.searchsorted(self.words[shared], np.arange(self.size + 1))
        return np.array(
            [values[a:b] @ dense[rows[a:b]] for a, b in pairwise(indptr)], np.float64
        )


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM, stored as its non-zero subsequence weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, words: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
    ) -> KernelMachine:
        """Fit the SVM on words labelled 1 or -1; ``costs`` weight their squared hinge losses.

        Words unlike any landmark map to the origin, so it is added as a heavily weighted negative.
        """
        basis = SubsequenceFeatures(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
        significant = eigenvalues > 1e-5 * eigenvalues[-1]
        whitening = eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
        embedded = SubsequenceFeatures(words).kernel(basis) @ whitening
        samples = np.column_stack(
            [np.pad(embedded, ((0, 1), (0, 0))), np.ones(len(words) + 1)]
        )
        coef = _fit_svm(samples, np.append(labels, -1), np.append(costs, costs.sum()))
        features, inverse = np.unique(basis.features, return_inverse=True)
        weights = np.bincount(
            inverse, basis.values * (whitening @ coef[:-1])[basis.words]
        )
        return cls(features, weights, float(coef[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value, clipped below at MIN_MARGIN.

        Assuming that no subsequence repeats gives a lower bound on a word's norm, and hence an
        upper bound on its decision value that needs no sorting. The exact norm is computed only
        for words whose upper bound exceeds MIN_MARGIN.
        """
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[self.features] = self.weights
        margins = np.full(len(words), MIN_MARGIN)
        for batch in vocabulary_slices(words):
            candidates = np.flatnonzero(
                _compute_upper_bounds(words[batch], weights) + self.bias > MIN_MARGIN
            )
            exact = SubsequenceFeatures(words[batch].take(candidates))
            scores = np.bincount(
                exact.words, exact.values * weights[exact.features], len(candidates)
            )
            margins[batch][candidates] = np.maximum(scores + self.bias, MIN_MARGIN)
        return margins


def _compute_upper_bounds(words: pa.Array, weight_table: np.ndarray) -> np.ndarray:
    padded = PaddedVocabulary(words)
    hashed = zip(padded.hashed(_PATTERNS, HASH_BITS), _PATTERN_WEIGHTS)
    sums = padded.sum_by_word(
        sum(weight_table.take(hashes) * weight for hashes, weight in hashed)
    )
    min_squared_norms = sum(
        np.maximum(padded.lengths - pattern[-1], 0) * weight**2
        for pattern, weight in zip(_PATTERNS, _PATTERN_WEIGHTS)
    )
    return np.maximum(sums, 0) / np.sqrt(min_squared_norms)


def _fit_svm(samples: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised, cost-weighted squared hinge loss (Chapelle, 2007)."""

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - labels * (samples @ coef), 0) ** 2

    coef = np.zeros(samples.shape[1])
    for _ in range(_NEWTON_STEPS):
        support = labels * (samples @ coef) < 1
        scaled = samples[support] * np.sqrt(costs[support, None])
        rhs = samples[support].T @ (costs * labels)[support]
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(coef)), rhs) - coef
        next_coef = min((coef + step / 2**halvings for halvings in range(6)), key=loss)
        if loss(next_coef) > loss(coef) * (1 - 1e-4):
            break
        coef = next_coef
    return coef
