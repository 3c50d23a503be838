"""A suffix array over one shard of token ids, with vectorised phrase search."""

from __future__ import annotations

import numpy as np

from clickreel.llm.batches import iter_bounded_slices, concat_ranges

_OCCURRENCES_PER_BATCH = 1 << 20


class SuffixArray:
    """The suffixes of ``tokens`` in sorted order.

    Tokens are non-negative, and every document ends in a unique sentinel token, so no match
    crosses a document boundary.
    """

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (shard offsets, query offsets, lengths) of maximal exact matches.

        A match must cover a query window of ``widths[i]`` tokens starting at ``starts[i]``. A
        negative query token marks the end of a phrase or a word missing from the shard. Hits of
        consecutive windows lie on one diagonal, so the first and last of each run delimit a match.
        """
        negative_counts = np.append(0, np.cumsum(query < 0))
        is_valid = negative_counts[starts + widths] == negative_counts[starts]
        starts = starts[is_valid]
        widths = widths[is_valid]
        low, high = self._search(query, starts, widths)
        counts = high - low
        run_starts = [np.empty((2, 0), np.int64)]
        run_ends = [np.empty((2, 0), np.int64)]
        for batch in iter_bounded_slices(counts, _OCCURRENCES_PER_BATCH):
            shard_offsets = self.order[concat_ranges(low[batch], counts[batch])]
            begin = np.stack([shard_offsets, np.repeat(starts[batch], counts[batch])])
            end = begin + np.repeat(widths[batch], counts[batch])
            run_starts.append(
                begin[:, self.tokens[begin[0] - 1] != query[begin[1] - 1]]
            )
            run_ends.append(end[:, self.tokens[end[0]] != query[end[1]]])
        begin = _sort_by_diagonal(np.hstack(run_starts))
        end = _sort_by_diagonal(np.hstack(run_ends))
        return begin[0], begin[1], end[0] - begin[0]

    def _search(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the range of suffixes prefixed by each window, narrowing it one token at a time."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(widths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < widths))
            targets = query[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix with a token >= its target at ``depth``."""
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(tokens)
    bits = max(1, int(tokens.max()).bit_length())
    depth = 63 // bits
    padded = np.pad(tokens, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << bits | padded[offset : offset + size]
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + depth]
        depth *= 2
    return order


def _sort_by_diagonal(points: np.ndarray) -> np.ndarray:
    return points[:, np.lexsort((points[0], points[0] - points[1]))]
