"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy channel model.

The input is expanded into a lattice: each run of one character maps to its candidate decodings,
each with a channel cost. Viterbi decoding finds the path that minimizes the channel cost plus the
cost under a character language model. The model is trained on the corpus itself, so no word list is
needed: "1d10t", "i d i o t" and "idiiiot" become "idiot" if that word occurs in the corpus.
Insults are obfuscated far more often than other words, so the model can be biased towards them.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import product
from string import ascii_lowercase
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tasks import map_chunks, text_bytes

# Maps each leetspeak character to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Maps Cyrillic and Greek letters to their Latin homoglyphs.
HOMOGLYPHS = dict(zip("аекорсухѕіјαεικνορυχ", "aekopcyxsijaeikvopux", strict=True))
# Channel cost of each type of obfuscation, as a negative log-probability.
_LEET_COST = 2.5
_INSERTION_COST = 2.5
_DOUBLING_COST = 8.0
_STRETCHING_COST = 0.5
# In text spelled out letter by letter, about one separator in four is also a word boundary.
_WORD_END_COST = 1.1
# A word with this many repeated-character runs counts as elongated, so doubling is penalized less.
_ELONGATED_RUNS = 3
# Sentence punctuation is normal next to a word; these other leetspeak symbols are not.
_OBFUSCATION_SYMBOLS = "@$|+€"

# The model's alphabet has 32 symbols: the word boundary, a-z, any digit, and four buckets shared by
# all other letters. With three symbols of context, the model size is fixed at 4 MB.
_GAP, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_SYMBOLS, _ORDER = 32, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)

# Three or more whitespace-separated single characters, which may spell a word.
_SPACED_LETTERS_PATTERN = re.compile(
    r"\s([^\w\s]?\S[ \t]+\S[ \t]+(?:\S[ \t]+)*\S[^\w\s]*)(?!\S)"
)
# Punctuation that never replaces a letter, so it is safe to strip from both ends of a word.
_COMMON_PUNCTUATION = """.,;:?()"'"""
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1")
# A span of ASCII letters with no consecutive repeats, which has one decoding, or any other run.
_SEGMENT_PATTERN = re.compile(r"((?:([a-z])(?!\2))+)|((.)\4*)", re.DOTALL)
_LATIN = re.compile("[a-z]")
_LOOK_ALIKE = re.compile(f"[{''.join(HOMOGLYPHS)}]")
_NUMBER_PATTERN = re.compile(r"\d+")
_ASCII_SYMBOLS = {letter: symbol for symbol, letter in enumerate(ascii_lowercase, 1)}
_SYMBOL_BYTES = bytes.maketrans(
    ascii_lowercase.encode(), bytes(_ASCII_SYMBOLS.values())
)

# One candidate decoding of a segment: (text, encoded symbols, channel cost).
_Arc = tuple[str, Sequence[int], float]


class _WordCache(dict):
    """Memoizes a function for short words. The cache is cleared when it is full."""

    MOST_WORDS = 300_000
    LONGEST_WORD = 40

    def __init__(self, function: Callable[[str], Any]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, word: str) -> Any:
        result = self._function(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.MOST_WORDS:
                self.clear()
            self[word] = result
        return result


class Restorer:
    """Decodes text using ``costs``, the negative log-probability of each 4-gram's last symbol."""

    def __init__(self, costs: np.ndarray) -> None:
        self.costs = costs

    def restore(self, text: bytes) -> str:
        """Return the most likely intended words, lowercased and separated by single spaces.

        Digits with no adjacent letters are kept as numbers, and words written entirely in another
        script are not converted to Latin.
        """
        parts = _SPACED_LETTERS_PATTERN.split(
            " " + text.decode(errors="replace").lower()
        )
        tokens = parts[0].split()
        for spaced_letters, following_text in zip(
            parts[1::2], parts[2::2], strict=True
        ):
            tokens += [spaced_letters, *following_text.split()]
        return " ".join(filter(None, map(self._tokens.__getitem__, tokens)))

    def favouring(self, word_weights: Mapping[str, float]) -> "Restorer":
        """Return a restorer biased towards the words in ``word_weights``, weighted from 0 to 1.

        These words get up to half the probability mass of each context they contain. An entry
        without a trailing space is treated as a word prefix.
        """
        counts = np.zeros((_NUM_CONTEXTS, _SYMBOLS))
        for word, weight in word_weights.items():
            context = _GAP
            for symbol in map(_encode_char, word.lstrip()):
                counts[context, symbol] += weight
                context = (context * _SYMBOLS + symbol) % _NUM_CONTEXTS
        totals = counts.sum(axis=1, keepdims=True)
        prior_weight = np.maximum(totals, 1)
        mixture = (
            counts + prior_weight * np.exp(-self.costs.reshape(counts.shape))
        ) / (totals + prior_weight)
        return Restorer(-np.log(mixture).astype(np.float32).ravel())

    @cached_property
    def _tokens(self) -> _WordCache:
        return _WordCache(self._restore_token)

    @cached_property
    def _decoded(self) -> _WordCache:
        """Cached separately from ``_tokens``, so the many plain words don't evict costly ones."""
        return _WordCache(self._decode)

    @cached_property
    def _runs(self) -> _WordCache:
        return _WordCache(lambda run: _build_arcs(_candidate_decodings(run)))

    def __getstate__(self) -> dict:
        return {"costs": self.costs}

    def _restore_token(self, token: str) -> str:
        if not token.isascii():
            token = unicodedata.normalize("NFKC", token).lower()
        word = token.strip(_COMMON_PUNCTUATION)
        is_plain = (
            word.isalpha()
            and not _REPEATED_CHAR_PATTERN.search(word)
            and not _is_mixed_script(word)
        )
        return word if is_plain else self._decoded[word]

    def _decode(self, word: str) -> str:
        if not any(map(str.isalpha, word)):
            return " ".join(_NUMBER_PATTERN.findall(word))
        return " ".join(
            self._viterbi([*self._lattice(word), [(" ", [_GAP], 0.0)]]).split()
        )

    def _lattice(self, word: str) -> list[list[_Arc]]:
        """Build the candidate arcs for each segment of a word, given the surrounding segments."""
        segments = _SEGMENT_PATTERN.findall(word)
        arcs_by_run = {run: self._runs[run] for _, _, run, _ in segments if run}
        if (
            len(repeated := [run for _, _, run, _ in segments if len(run) > 1])
            >= _ELONGATED_RUNS
        ):
            arcs_by_run |= {
                run: arcs_by_run[run] + self._runs[run + run[0]] for run in repeated
            }
        if not word.isalpha():
            for run in _find_separators(
                [plain or run for plain, _, run, _ in segments]
            ):
                arcs_by_run[run] = _build_arcs(
                    _candidate_decodings(run) | {"": 0.0, " ": _WORD_END_COST}
                )
        if _is_mixed_script(word):
            for run in arcs_by_run:
                if latin := HOMOGLYPHS.get(run[0]):
                    arcs_by_run[run] = arcs_by_run[run] + self._runs[latin * len(run)]
        return [
            (
                arcs_by_run[run]
                if run
                else [(plain, plain.encode().translate(_SYMBOL_BYTES), 0.0)]
            )
            for plain, _, run, _ in segments
        ]

    def _viterbi(self, lattice: list[list[_Arc]]) -> str:
        """Return the lowest-cost decoding, tracking the best path to each three-symbol context."""
        ngram_costs = self.costs.data
        states = {_GAP: (0.0, None)}
        for arcs in lattice:
            next_states = {}
            for prev_context, (path_cost, backpointer) in states.items():
                for text, symbols, cost in arcs:
                    context, cost = prev_context, path_cost + cost
                    for symbol in symbols:
                        if symbol != _GAP:
                            ngram = context * _SYMBOLS + symbol
                            context = ngram % _NUM_CONTEXTS
                            cost = cost + ngram_costs[ngram]
                        elif context != _GAP:
                            context, cost = _GAP, cost + ngram_costs[context * _SYMBOLS]
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (backpointer, text)
            states = next_states

        parts, backpointer = [], states[_GAP][1]
        while backpointer:
            backpointer, text = backpointer
            parts.append(text)
        return "".join(reversed(parts))


def fit_restorer(documents: DataFrame) -> Restorer:
    """Fit a smoothed character 4-gram model on all words in the ``text`` column.

    An empty corpus produces a uniform distribution over symbols.
    """
    partial_counts = map_chunks(
        documents.select(text_bytes()), "gram long, n long", _count_ngrams
    )
    ngrams, totals = partial_counts.groupBy("gram").agg(F.sum("n")).toArrow().columns
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    counts[ngrams.to_numpy()] = totals.to_numpy()

    # Witten-Bell smoothing: weight the lower-order model by the number of distinct continuations.
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        prior_weight = np.maximum(
            1, np.count_nonzero(order_counts, axis=-1, keepdims=True)
        )
        probs = (order_counts + prior_weight * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + prior_weight
        )
    return Restorer(-np.log(probs).astype(np.float32).ravel())


def _encode_char(char: str) -> int:
    category = unicodedata.category(char)[0]
    if category in "LM":
        return _ASCII_SYMBOLS.get(char) or _OTHER_LETTERS + ord(char) % (
            _SYMBOLS - _OTHER_LETTERS
        )
    return _DIGIT if category == "N" else _GAP


def _is_mixed_script(word: str) -> bool:
    return not word.isascii() and bool(_LOOK_ALIKE.search(word) and _LATIN.search(word))


def _find_separators(segments: Sequence[str]) -> set[str]:
    """Return the separators that appear on both sides of a single character, as in "l.o.s.e.r"."""
    return {
        before
        for before, between, after in zip(
            segments, segments[1:], segments[2:], strict=False
        )
        if before == after
        and len(set(between)) == 1
        and _encode_char(before[0]) == _GAP
    }


def _candidate_decodings(run: str) -> dict[str, float]:
    """Map each candidate decoding for a run of one character to its channel cost."""
    char, length = run[0], len(run)
    if _encode_char(char) == _GAP:
        costs = {" ": _LEET_COST if char in _OBFUSCATION_SYMBOLS else 0.0}
        costs[""] = costs[" "] + _INSERTION_COST
    elif _encode_char(char) == _DIGIT or length == 1:
        costs = {run: 0.0}
    elif length == 2:
        costs = {run: 0.0, char: _DOUBLING_COST}
    else:
        costs = {char * count: _STRETCHING_COST for count in (1, 2, 3)}
    for count in range(1, min(length, 2) + 1):
        repetition_cost = (
            _STRETCHING_COST if length > 2 else _DOUBLING_COST * (length - count)
        )
        for letters in product(LEETSPEAK.get(char, ""), repeat=count):
            costs["".join(letters)] = _LEET_COST + repetition_cost
    return costs


def _build_arcs(costs: Mapping[str, float]) -> list[_Arc]:
    return [
        (text, [_encode_char(char) for char in text], cost)
        for text, cost in costs.items()
    ]


def _count_ngrams(chunks: Iterator[list[list]]) -> Iterator[tuple]:
    """Count a partition's 4-grams. Context resets at each word, as if padded with ``_GAP``."""
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    for (texts,) in chunks:
        text = b" ".join([b"", *texts, b""]).decode(errors="replace").lower()
        codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbol_lookup = np.zeros(codepoints.max() + 1, np.int32)
        symbol_lookup[codepoints] = 1
        unique_codepoints = np.flatnonzero(symbol_lookup)
        symbol_lookup[unique_codepoints] = [
            _encode_char(chr(code)) for code in unique_codepoints
        ]
        symbols = symbol_lookup[codepoints]

        ngrams = symbols.copy()
        in_word = symbols[:-1] != _GAP
        for _ in range(_ORDER - 1):
            ngrams[1:] = ngrams[:-1] * in_word * _SYMBOLS + symbols[1:]
        counts[1:] += np.bincount(ngrams, minlength=len(counts))[1:]
    observed_ngrams = np.flatnonzero(counts)
    yield observed_ngrams, counts[observed_ngrams]
