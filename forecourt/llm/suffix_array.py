"""Suffix array over one shard of word ids, with vectorized search for many suffixes at once."""

import numpy as np

from forecourt.llm.tasks import bounded_slices
from forecourt.llm.words import concatenated_ranges, duplicate_mask

# Never matches any word or another sentinel, so matches cannot span it.
SENTINEL = 0
_OCCURRENCE_BATCH_SIZE = 1_000_000


class SuffixArray:
    """Suffix array over ``words``: positive word ids and sentinels, ending with a sentinel."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sort_suffixes(words)

    def maximal_matches(self, query: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Return a (shard offset, query offset, length) row for each maximal match.

        ``query`` must end with a sentinel. ``min_lengths`` holds the minimum match length in words
        for each query position, or 0 to skip it. The minimum must be constant between sentinels.
        """
        suffixes, low, high = self._search(query, min_lengths)
        left_bounds = [np.empty((0, 2), np.int64)]
        right_bounds = [np.empty((0, 2), np.int64)]
        for batch in bounded_slices(high - low, _OCCURRENCE_BATCH_SIZE):
            counts = high[batch] - low[batch]
            shard_pos = self.order[concatenated_ranges(low[batch], counts)]
            query_pos = np.repeat(suffixes[batch], counts)
            for bounds, offset in (
                (left_bounds, -1),
                (right_bounds, min_lengths[query_pos]),
            ):
                word_ids = query[query_pos + offset]
                is_mismatch = (word_ids == SENTINEL) | (
                    word_ids != self.words[shard_pos + offset]
                )
                bounds.append(
                    np.column_stack([shard_pos - query_pos, query_pos + offset])[
                        is_mismatch
                    ]
                )

        # Left and right match boundaries alternate along a diagonal, so sorting pairs them up.
        (diagonal, left), (_, right) = (
            np.unique(np.concatenate(bounds), axis=0).T
            for bounds in (left_bounds, right_bounds)
        )
        return np.column_stack([diagonal + left + 1, left + 1, right - left - 1])

    def _search(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each query suffix's search range word by word and return the non-empty ranges."""
        suffixes = np.flatnonzero(min_lengths)
        low, high = np.zeros_like(suffixes), np.full_like(suffixes, len(self.order))
        for depth in range(min_lengths.max(initial=0)):
            active = np.flatnonzero(min_lengths[suffixes] > depth)
            word_ids = query[suffixes[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, word_ids)
            high[active] = self._bisect(low[active], high[active], depth, word_ids + 1)
            suffixes, low, high = (
                values[low < high] for values in (suffixes, low, high)
            )
        return suffixes, low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ):
        """Binary search each range for the first suffix with word id >= ``target`` at ``depth``."""
        while (active := np.flatnonzero(low < high)).size:
            mid = (low[active] + high[active]) // 2
            is_less = self.words[self.order[mid] + depth] < target[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes starting at non-sentinel positions by prefix doubling, re-sorting only ties."""
    size = len(words)
    order = np.flatnonzero(words != SENTINEL)
    rank = np.arange(size) - size
    tied = np.arange(len(order))
    keys = words[order]
    prefix_length = 1
    while tied.size:
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        is_first = np.concatenate([[True], keys[1:] != keys[:-1]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
        still_tied = duplicate_mask(keys)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (2 * size) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
