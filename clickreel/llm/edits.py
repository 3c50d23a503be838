"""Deletion neighbourhood hashing for lines, and a bounded edit-distance check."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from clickreel.llm.words import to_code_points

# Two polynomial hashes, each with a base and a prime modulus below 2**31, make one 62-bit key.
_BASES = (911_382_323, 972_663_749)
_PRIMES = (2_147_483_647, 2_147_483_629)
_MODULI = np.array(_PRIMES, np.int64)[:, None]
_INVERSES = np.array([pow(b, -1, p) for b, p in zip(_BASES, _PRIMES)], np.int64)[
    :, None
]
_GAP_CODE = 1


class VariantHasher:
    """Hashes a line's deletion variants without building them, in time linear in their number."""

    def __init__(self, max_edits: int) -> None:
        self._max_edits = max_edits
        self._powers = np.array([[1, base] for base in _BASES], np.int64)

    def of(self, line: str) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield (keys, num_removed, remaining_edits) for variants with up to ``max_edits`` deletions.

        A deleted character is either replaced with a gap marker or removed. ``num_removed`` counts
        the removals and ``remaining_edits`` is the unused edit budget. Two lines are within the
        bound if and only if they share a variant for which one's ``num_removed`` is at most the
        other's ``remaining_edits``: a shared gap is one substitution, and a removal one insertion.
        """
        codes = to_code_points(line).astype(np.int64) + _GAP_CODE + 1
        while (size := self._powers.shape[1]) < len(codes):
            multiplier = np.array(
                [[pow(base, size, prime)] for base, prime in zip(_BASES, _PRIMES)]
            )
            self._powers = np.hstack(
                [self._powers, self._powers * multiplier % _MODULI]
            )
        yield _keys(self._terms(codes).sum(axis=1, keepdims=True)), 0, self._max_edits
        if self._max_edits:
            yield from self._deletions(codes, 0, 0, self._max_edits - 1)

    def _terms(self, codes: np.ndarray) -> np.ndarray:
        return codes * self._powers[:, : len(codes)] % _MODULI

    def _deletions(
        self, codes: np.ndarray, start: int, num_removed: int, remaining_edits: int
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        """Hash one deletion at each position from ``start``, then up to ``remaining_edits`` more."""
        terms = self._terms(codes)
        cumulative = np.cumsum(terms, axis=1)
        prefix = (cumulative - terms)[:, start:]
        suffix = (cumulative[:, -1:] - cumulative)[:, start:]
        yield _keys(
            prefix + _GAP_CODE * self._powers[:, start : len(codes)] + suffix
        ), num_removed, remaining_edits
        differs_from_prev = np.diff(codes[start:], prepend=0) != 0
        yield _keys(prefix + suffix % _MODULI * _INVERSES)[
            differs_from_prev
        ], num_removed + 1, remaining_edits
        for position in range(start, len(codes)) if remaining_edits else ():
            masked_codes = codes.copy()
            masked_codes[position] = _GAP_CODE
            yield from self._deletions(
                masked_codes, position + 1, num_removed, remaining_edits - 1
            )
            yield from self._deletions(
                np.delete(codes, position),
                position,
                num_removed + 1,
                remaining_edits - 1,
            )


def _keys(sums: np.ndarray) -> np.ndarray:
    high, low = sums % _MODULI
    return high << 31 | low


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check if the Levenshtein distance is at most ``max_edits``; fast for long lines and few edits."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    positions = range(min(len(left), len(right)))
    prefix_len = bisect_left(
        positions, True, key=lambda i: left[: i + 1] != right[: i + 1]
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )
