"""Identify the languages in a document using a mixture of n-gram models.

Each language is a distribution over hashed byte n-grams, estimated from all labelled documents. A
document's n-grams are modelled as a mixture of these distributions. Expectation-maximisation
estimates the proportions, and languages are added greedily in descending order of proportion while
each one improves the log-likelihood by more than a penalty.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import with_struct_fields
from forecourt.llm.tasks import broadcast, map_chunks, text_bytes, make_text_udf
from forecourt.llm.words import split_plain

UNDETERMINED = "und"
# The model stores one float per language and bucket, so this caps its size at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
# N-gram length in bytes -> an odd multiplier that hashes n-grams of that length.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 4: 0x85EBCA6B}
# Number of n-grams covering each byte. Raw counts overstate the evidence by about this factor.
_NGRAM_OVERLAP = sum(_NGRAM_HASH_MULTIPLIERS)
# Smoothing weights for the pooled (all-language) distribution and the uniform distribution.
_BORROWED, _UNSEEN = 0.01, 0.001
_COUNTERS_PER_TASK = 8 * 1024 * 1024
_CONVERGENCE_TOLERANCE = 0.002
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language ``names``, ``priors``, and ``likelihoods`` by n-gram bucket and language."""

    names: list[str]
    priors: np.ndarray
    likelihoods: np.ndarray

    def identify(
        self, text: bytes, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language, its score, and all selected languages with their shares."""
        if not self.names or not any(map(str.isalpha, text.decode(errors="replace"))):
            return UNDETERMINED, 0.0, []
        buckets, counts = np.unique(_hash_ngrams(text), return_counts=True)
        likelihoods = self.likelihoods.take(buckets, axis=0).T.astype(float, order="C")
        weights = counts / _NGRAM_OVERLAP
        shares = _select_languages(
            likelihoods, weights, penalty * math.log(2 + weights.sum())
        )

        selected = [
            index for index in np.argsort(-shares, kind="stable") if shares[index] > 0
        ]
        primary = selected[0]
        primary_weights = (
            weights * shares[primary] * likelihoods[primary] / (shares @ likelihoods)
        )
        log_joint = np.log(likelihoods) @ primary_weights + np.log(self.priors)
        confidence = math.exp(log_joint[primary] - np.logaddexp.reduce(log_joint))
        mixture = [(self.names[index], shares[index]) for index in selected]
        return self.names[primary], min(1.0, shares[primary] * confidence), mixture


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null language or no text are ignored; duplicate rows are each counted. Raises
    ``ValueError`` for more than ``MAX_LANGUAGES`` distinct languages, since the model is broadcast.
    """
    examples = examples.select(text_bytes(), F.col("lang").cast("string"))
    examples = examples.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    doc_counts = dict(sorted(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    language_ids = {name: index for index, name in enumerate(doc_counts)}
    partial_counts = map_chunks(
        examples, "language long, bucket long, n long", partial(_count, language_ids)
    )
    totals = partial_counts.groupBy("bucket", "language").agg(F.sum("n")).toArrow()
    bucket, language, total = (column.to_numpy() for column in totals.columns)
    frequencies = np.zeros((_NUM_BUCKETS, len(language_ids)), np.float32)
    frequencies[bucket, language] = total / np.bincount(language, total)[language]

    pooled = frequencies.sum(axis=1, keepdims=True) / max(1, len(language_ids))
    likelihoods = (
        (1 - _BORROWED - _UNSEEN) * frequencies
        + _BORROWED * pooled
        + _UNSEEN / _NUM_BUCKETS
    )
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    return LanguageModel(list(doc_counts), priors, likelihoods)


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 1.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, based only on each row's full ``text``.

    ``languages`` lists the selected languages by descending share, with ties broken by name, and
    ``lang_pred`` is the first. ``score`` is its share multiplied by the confidence that this
    portion of the text is in that language. Each additional language is penalised by ``penalty``
    times the log of the text length. Null text, text with no letters, or an empty model yields
    "und" with a score of 0.
    """
    broadcast_model = broadcast(documents.sparkSession, model)
    identify_udf = make_text_udf(
        _PREDICTION_SCHEMA, lambda text: broadcast_model.value.identify(text, penalty)
    )
    return with_struct_fields(documents, identify_udf(text_bytes()))


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of each n-gram in the lower-cased, single-space-padded words."""
    words = split_plain(text.decode(errors="replace").lower().encode())
    padded = b" ".join([b"", *words, b""])
    buckets = []
    for length, multiplier in _NGRAM_HASH_MULTIPLIERS.items():
        ngrams = np.ndarray(
            max(0, len(padded) - length + 1), f"<u{length}", padded, strides=(1,)
        )
        buckets.append(ngrams * np.uint32(multiplier) >> np.uint32(32 - _BUCKET_BITS))
    return np.concatenate(buckets)


def _count(numbers: dict[str, int], chunks: Iterator[list[list]]) -> Iterator[tuple]:
    """Pre-aggregate n-gram counts per partition to avoid shuffle skew from a dominant language."""
    counters = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))

    def flush() -> Iterator[tuple]:
        while counters:
            language_id, counts = counters.popitem()
            nonzero_buckets = np.flatnonzero(counts)
            yield np.full(len(nonzero_buckets), language_id), nonzero_buckets, counts[
                nonzero_buckets
            ]

    for texts, languages in chunks:
        for text, language in zip(texts, languages, strict=True):
            np.add.at(counters[numbers[language]], _hash_ngrams(text), 1)
            if len(counters) * _NUM_BUCKETS > _COUNTERS_PER_TASK:
                yield from flush()
    yield from flush()


def _select_languages(
    likelihoods: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select languages by penalised likelihood and return shares (0 if not selected)."""
    proportions, max_log_likelihood = _fit_mixture(likelihoods, weights)
    candidates = np.argsort(-proportions, kind="stable")
    shares = np.ones(1)
    log_likelihood = np.log(likelihoods[candidates[0]]) @ weights
    while (
        len(shares) < len(candidates) and max_log_likelihood - log_likelihood > penalty
    ):
        next_shares, next_log_likelihood = _fit_mixture(
            likelihoods[candidates[: len(shares) + 1]], weights
        )
        if next_log_likelihood - log_likelihood <= penalty:
            break
        shares = next_shares
        log_likelihood = next_log_likelihood
    return np.bincount(candidates[: len(shares)], shares, len(candidates))


def _fit_mixture(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run expectation-maximisation to convergence and return proportions and log-likelihood."""
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    frequencies = weights / weights.sum()
    delta = 1.0
    while delta > _CONVERGENCE_TOLERANCE:
        updated = proportions * (
            likelihoods @ (frequencies / (proportions @ likelihoods))
        )
        delta = np.abs(updated - proportions).max()
        proportions = updated
    return proportions, np.log(proportions @ likelihoods) @ weights
