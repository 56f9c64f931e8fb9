"""Measure how well public tokenizer vocabularies fit a text.

Each word is encoded as if preceded by a single space. This makes the metrics independent of
whitespace layout, and means only the distinct words in a batch of texts need to be encoded.
"""

import base64
import math
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

from forecourt.llm.words import concatenated_ranges

# A multilingual byte-level BPE vocabulary, and a SentencePiece vocabulary with byte fallback.
DEFAULT_FILES = ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model")
# The published pre-tokenisation regex that byte-level BPE applies before merging.
_BYTE_BPE_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# BPE merging is quadratic in word length, so words longer than this are encoded in chunks.
_PIECE_CHARS = 512
_WORDS_PER_CALL = 128


class Fertility(NamedTuple):
    """Tokenizer fertility metrics for a text, averaged over the vocabularies.

    Attributes:
        chars_per_token: Characters per token, counting one space per word.
        byte_fallback_share: Share of tokens that are raw bytes rather than whole characters.
        token_entropy: Collision entropy in bits: -log2 of the probability that two of the text's
            tokens are equal. Unlike Shannon entropy, it does not grow with text length.
    """

    chars_per_token: float | None = None
    byte_fallback_share: float | None = None
    token_entropy: float | None = None


def default_paths(directory: str | None = None) -> list[str]:
    """Return the default vocabulary paths under ``directory``, falling back to $TOKENIZER_DIR."""
    return [
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
        for name in DEFAULT_FILES
    ]


class Vocabularies:
    """Broadcastable contents of ``.tiktoken`` rank files and SentencePiece ``.model`` files."""

    def __init__(self, paths: Sequence[str]) -> None:
        loaders = {
            ".tiktoken": _load_byte_bpe_encoder,
            ".model": _load_sentencepiece_encoder,
        }
        files = [Path(path) for path in paths]
        if not files or any(file.suffix not in loaders for file in files):
            raise ValueError(
                f"give one or more files that end in {' or '.join(loaders)}"
            )
        self._sources = [(loaders[file.suffix], file.read_bytes()) for file in files]

    def fertility(
        self, words: Sequence[str], texts: Sequence[np.ndarray]
    ) -> list[Fertility]:
        """Compute metrics for texts given as indices into ``words``; empty texts get nulls."""
        char_counts = np.fromiter(map(len, words), int, len(words)) + 1
        per_vocabulary = [
            encoder.measure(words, char_counts, texts) for encoder in self._encoders
        ]
        return [
            Fertility(
                *(sum(values) / len(values) for values in zip(*metrics, strict=True))
            )
            for metrics in zip(*per_vocabulary, strict=True)
        ]

    @cached_property
    def _encoders(self) -> list["_Encoder"]:
        return [load(content) for load, content in self._sources]


class _Encoder(NamedTuple):
    """A vocabulary's encode function, with word-start and fallback masks indexed by token id."""

    encode: Callable[[str], list[int]]
    starts_word: np.ndarray
    is_fallback: np.ndarray

    def measure(
        self, words: Sequence[str], char_counts: np.ndarray, texts: Sequence[np.ndarray]
    ) -> list[tuple]:
        tokens, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch_tokens, batch_lengths = self._encode_words(
                words[start : start + _WORDS_PER_CALL]
            )
            tokens += batch_tokens
            lengths += batch_lengths
        tokens, lengths = np.array(tokens, np.int32), np.array(lengths, int)
        offsets = np.cumsum(lengths) - lengths

        def measure_text(word_ids: np.ndarray) -> tuple[float, float, float]:
            text_tokens = tokens[
                concatenated_ranges(offsets[word_ids], lengths[word_ids])
            ]
            n = len(text_tokens)
            counts = np.unique(text_tokens, return_counts=True)[1]
            entropy = math.log2((n * (n - 1) + 1) / (counts @ counts - n + 1))
            return (
                char_counts[word_ids].sum() / n,
                np.count_nonzero(self.is_fallback[text_tokens]) / n,
                entropy,
            )

        return [measure_text(word_ids) if len(word_ids) else () for word_ids in texts]

    def _encode_words(self, words: Sequence[str]) -> tuple[list[int], list[int]]:
        """Return the token ids and the token count of each word.

        Uses a single encode call if no word needs chunking and the word boundaries can be
        recovered from the tokens; otherwise encodes each word separately.
        """
        if max(map(len, words)) <= _PIECE_CHARS:
            tokens = self.encode(" ".join(words))
            word_starts = np.flatnonzero(self.starts_word[tokens])
            if len(word_starts) == len(words):
                return tokens, np.diff(word_starts, append=len(tokens)).tolist()
        encoded_words = [self._encode_word(word) for word in words]
        return list(chain.from_iterable(encoded_words)), list(map(len, encoded_words))

    def _encode_word(self, word: str) -> list[int]:
        chunks = (
            word[start : start + _PIECE_CHARS]
            for start in range(0, len(word), _PIECE_CHARS)
        )
        return list(chain.from_iterable(map(self.encode, chunks)))


def _load_byte_bpe_encoder(content: bytes) -> _Encoder:
    lines = (line.split() for line in content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=_BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    starts_word, is_fallback = np.zeros((2, encoding.n_vocab), bool)
    for token, rank in ranks.items():
        starts_word[rank] = token.startswith(b" ")
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return _Encoder(
        lambda text: encoding.encode_ordinary(" " + text), starts_word, is_fallback
    )


def _load_sentencepiece_encoder(content: bytes) -> _Encoder:
    model = SentencePieceProcessor(model_proto=content)
    tokens = range(len(model))
    return _Encoder(
        lambda text: model.encode(text) or [model.unk_id()],
        np.array([model.id_to_piece(token).startswith("▁") for token in tokens]),
        np.array([model.is_byte(token) or model.is_unknown(token) for token in tokens]),
    )
