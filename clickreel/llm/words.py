"""Vectorised word tokenization and hashing of character n-grams and subsequences."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickreel.llm.batches import iter_bounded_slices, concat_ranges

_CODE_POINT_BYTES = 4
_LETTERS_PER_BATCH = 1 << 16
_WORD_START, _WORD_END = 1, 2


def letter_alphabet() -> np.ndarray:
    """Build a lookup table mapping Unicode letters to lower case and other code points to 0."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    table = np.zeros(len(characters), np.uint32)
    table[is_letter] = np.char.lower(characters[is_letter]).astype("U1").view(np.uint32)
    return table


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order; offsets index into the concatenated texts."""

    characters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    letters: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[str], alphabet: np.ndarray) -> TokenizedTexts:
        """Normalise characters through ``alphabet`` and split on those that map to 0."""
        characters = to_code_points("\0".join([*texts, ""]))
        mapped = alphabet.take(characters)
        in_word = mapped != 0
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(
            characters, text_starts, boundaries[::2], boundaries[1::2], mapped[in_word]
        )

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_starts))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        counts = self.per_text()
        return np.repeat(np.arange(len(counts)), counts)

    def spellings(self, run_starts: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words in UTF-32, optionally concatenating runs starting at ``run_starts``."""
        lengths = self.stops - self.starts
        offsets = np.append(
            (np.cumsum(lengths) - lengths)[run_starts], len(self.letters)
        )
        buffers = [
            None,
            pa.py_buffer(offsets * _CODE_POINT_BYTES),
            pa.py_buffer(self.letters),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(spellings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode words and return (word ids, vocabulary)."""
    encoded = spellings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def encode_spellings(words: Sequence[str]) -> pa.Array:
    """Encode strings in the UTF-32 format of ``TokenizedTexts.spellings``."""
    return pa.array([word.encode("utf-32-le") for word in words], pa.large_binary())


def vocabulary_slices(vocabulary: pa.Array) -> Iterator[slice]:
    """Slice a vocabulary into batches whose per-character arrays fit in the CPU cache."""
    return iter_bounded_slices(
        pc.binary_length(vocabulary).to_numpy(), _LETTERS_PER_BATCH * _CODE_POINT_BYTES
    )


class PaddedVocabulary:
    """A vocabulary flattened into one array, with each word padded by start and end markers."""

    def __init__(self, vocabulary: pa.Array) -> None:
        _, offsets, data = vocabulary.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(vocabulary) + 1, 8 * vocabulary.offset
        )
        self.lengths = np.diff(offsets) // _CODE_POINT_BYTES + 2
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(
            np.arange(len(vocabulary), dtype=np.int32), self.lengths
        )
        self._following = -concat_ranges(1 - self.lengths, self.lengths).astype(
            np.int32
        )
        self._codes = np.zeros(len(self.owners), np.uint32)
        self._codes[self.starts] = _WORD_START
        self._codes[self._following == 0] = _WORD_END
        self._codes[self._codes == 0] = np.frombuffer(
            data[offsets[0] : offsets[-1]], np.uint32
        )

    def hashed(
        self, patterns: Sequence[Sequence[int]], bits: int
    ) -> Iterator[np.ndarray]:
        """For each offset pattern, yield the hash of the subsequence it selects at every position.

        The hash depends on the characters and their order, not on the gaps between them. It is 0
        where the pattern would extend past the end of the word.
        """
        size = len(self._codes)
        padded = np.pad(self._codes, (0, max(pattern[-1] for pattern in patterns)))
        hashes_by_position = [
            _hash_codes(padded, i, bits) for i in range(max(map(len, patterns)))
        ]
        for pattern in patterns:
            hashes = np.zeros(size, np.uint32)
            for char_hashes, offset in zip(hashes_by_position, pattern):
                hashes ^= char_hashes[offset : offset + size]
            hashes *= self._following >= pattern[-1]
            yield hashes

    def sum_by_word(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values, or rows of values, within each word."""
        return np.add.reduceat(values, self.starts, axis=0)


def _hash_codes(codes: np.ndarray, position: int, bits: int) -> np.ndarray:
    """Hash code points to ``bits`` bits with MurmurHash3's multipliers, salted by position."""
    mixed = (codes + np.uint32((position + 1) << 21)) * np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(13)
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - bits)
