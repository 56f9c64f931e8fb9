"""Word tokenisation and hashing, as Spark expressions and as helpers for a text's UTF-8 bytes.

There are two tokenisation schemes. *Spaced* words are split on ASCII whitespace, as in
``bytes.split``. *Plain* words are also split on ASCII punctuation and control characters, and have
A-Z lower-cased. Non-ASCII characters are always part of a word and keep their case.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WHITE_SPACE = " \t\n\v\f\r"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_PLAIN_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster, but also changes non-ASCII letters."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """Tokenise a text column into an array of plain words."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(PLAIN_WORD), 0)


def split_plain(text: bytes) -> list[bytes]:
    """Tokenise UTF-8 bytes into a list of plain words."""
    return text.translate(_PLAIN_BYTES).split()


class WindowHasher:
    """Computes a 64-bit hash for every sliding window (shingle) of ``width`` words."""

    def __init__(self, width: int) -> None:
        if width < 1:
            raise ValueError("a window needs at least one word")
        self.width = width
        odd_multipliers = [
            xxh3_64_intdigest(b"", seed=position) | 1 for position in range(width)
        ]
        self._weights = np.array(odd_multipliers, np.uint64)

    def __call__(self, words: Sequence[bytes]) -> np.ndarray:
        return self.combine(word_hashes(words))

    def combine(self, hashes: np.ndarray) -> np.ndarray:
        """Combine precomputed word hashes into one hash per window."""
        if len(hashes) < self.width:
            return hashes[:0]
        return np.correlate(hashes, self._weights, "valid")


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across machines."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any ``[start, end)`` range."""
    opened, closed = (
        np.bincount(bounds, minlength=length)[:length] for bounds in (starts, ends)
    )
    return np.cumsum(opened - closed) > 0


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking all occurrences of duplicated values in a sorted array."""
    equals_next = sorted_values[1:] == sorted_values[:-1]
    mask = np.zeros(len(sorted_values), bool)
    mask[1:] = equals_next
    mask[:-1] |= equals_next
    return mask


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
