"""Word shingling and Jaccard similarity between shingle sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from forecourt.llm.tasks import make_text_udf
from forecourt.llm.words import WindowHasher, word_hashes


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; null or blank text has none and never matches.
    Shingles are compared by 64-bit hash. The threshold check uses integer arithmetic, so a
    similarity exactly at the threshold matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def _windows(self) -> WindowHasher:
        return WindowHasher(self.shingle_words)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct hashes of a text's shingles."""
        words = text.lower().split()
        if 0 < len(words) < self.shingle_words:
            return word_hashes([b" ".join(words)])
        hashes = np.sort(self._windows(words))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def describe(self, text: Column) -> Column:
        """Return a struct with the size (``n_shingles``) and ``digest`` of a text's shingle set."""

        def summarize_shingles(raw_text: bytes) -> tuple[int, bytes]:
            shingles = self.shingles(raw_text)
            return len(shingles), xxh3_128_digest(shingles.tobytes())

        return make_text_udf("n_shingles long, digest binary", summarize_shingles)(text)

    def reached(self, intersection, union):
        """Check whether the set sizes meet the threshold. Accepts scalars, arrays or columns."""
        return intersection * self.ratio.denominator >= union * self.ratio.numerator


class OverlapCounter:
    """Counts a set's overlap with all subsequent sets in one pass. Sets must be non-empty."""

    def __init__(self, sets: Sequence[Sequence[int]]) -> None:
        self._sizes = np.array([len(elements) for elements in sets])
        self._starts = np.cumsum(self._sizes) - self._sizes
        unique_elements, self._numbers = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._distinct = len(unique_elements)

    def with_later(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``index`` with each subsequent set."""
        later_sets = slice(index + 1, None)
        offset = self._starts[index + 1]
        is_member = np.zeros(self._distinct, np.int32)
        is_member[self._numbers[self._starts[index] : offset]] = 1
        matches = is_member.take(self._numbers[offset:])
        intersections = np.add.reduceat(
            matches, self._starts[later_sets] - offset, dtype=np.int32
        ).astype(int)
        return (
            intersections,
            self._sizes[index] + self._sizes[later_sets] - intersections,
        )
