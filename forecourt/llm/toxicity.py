"""Score documents for toxicity after deobfuscating their text.

The classifier is a noisy-OR model whose features, called *cues*, are deobfuscated words and word
prefixes: each cue independently makes a document toxic with its own probability. A single insult
therefore has the same effect regardless of document length, and non-toxic words never change the
score. Cues are learnt from labelled data; there is no built-in word list.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.llm.deobfuscation import Restorer
from forecourt.llm.documents import with_struct_fields
from forecourt.llm.tasks import broadcast, text_bytes, make_text_udf
from forecourt.llm.words import WindowHasher, word_hashes
from forecourt.scratch import checkpoint_to_parquet

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_CUE_LENGTH = 40
_MAX_CUES = 2000
# Minimum log-likelihood ratio and minimum precision (toxic share of matching documents) for a cue.
_MIN_EVIDENCE, _MIN_PRECISION = 5.5, 0.5
# Pseudo-count of non-toxic documents added to each cue, to down-weight spurious cues.
_NON_TOXIC_PRIOR = 0.2
_ITERATIONS = 30
_MIN_CUE_PROBABILITY = 0.01
_SHINGLE_HASHER = WindowHasher(8)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR model: a text restorer, per-cue probabilities and the leak probability.

    ``leak`` is the probability that a text with no cues is toxic. Every cue has a leading space;
    whole-word cues also have a trailing space.
    """

    restorer: Restorer
    cues: dict[str, float]
    leak: float

    def score(self, text: bytes) -> tuple[float, list[str]]:
        """Return the probability that a text is toxic, and the matched cues."""
        matches = (
            self._finder.iter(f" {self.restorer.restore(text)} ") if self.cues else ()
        )
        matched_cues = sorted({cue for _, cue in matches})
        p_non_toxic = math.prod(
            (1 - self.cues[cue] for cue in matched_cues), start=1 - self.leak
        )
        return 1 - p_non_toxic, sorted({cue.strip() for cue in matched_cues})

    @cached_property
    def _finder(self) -> Automaton:
        automaton = Automaton()
        for cue in self.cues:
            automaton.add_word(cue, cue)
        automaton.make_automaton()
        return automaton


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    restorer: Restorer,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit the classifier using the ``toxic`` column of ``labels``, joined on ``doc_id``.

    Null and unmatched labels are ignored. At most ``max_examples`` are sampled, by a hash of the
    id. Exact duplicates and most near-duplicates count once, to avoid overfitting to a heavily
    duplicated text. Without toxic examples there are no cues, and every text scores 0. The model's
    restorer favours the cues, since those are the words that get obfuscated.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    examples = documents.select("doc_id", text_bytes()).join(
        F.broadcast(sample), "doc_id"
    )
    restorer_bc = broadcast(examples.sparkSession, restorer)
    features_udf = make_text_udf(
        "family long, cues string",
        lambda text: _extract_features(restorer_bc.value.restore(text)),
    )
    duplicate_groups = with_struct_fields(examples, features_udf("text")).groupBy(
        "family", "toxic"
    )
    examples = checkpoint_to_parquet(duplicate_groups.agg(F.min("cues").alias("cues")))
    examples = examples.withColumn("cues", F.array_remove(F.split("cues", "\n"), ""))

    candidates = _drop_redundant_stems(_candidate_cues(examples).collect())
    cues = [row.cue for row in candidates]
    toxic_rows = (
        examples.filter("toxic")
        .select(F.array_intersect("cues", _string_array(cues)))
        .collect()
    )
    cue_to_id = {cue: cue_id for cue_id, cue in enumerate(cues)}
    probs, leak = _fit_noisy_or(
        sorted([cue_to_id[cue] for cue in row[0]] for row in toxic_rows),
        np.array([row.documents for row in candidates], float),
        examples.count(),
    )
    cue_probs = {
        cue: p for cue, p in zip(cues, probs, strict=True) if p > _MIN_CUE_PROBABILITY
    }
    return ToxicityModel(restorer.favouring(cue_probs), cue_probs, leak)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``cues``, based only on each row's full ``text``.

    A null or empty text has no cues and scores the leak probability. Identical texts get identical
    scores.
    """
    model_bc = broadcast(documents.sparkSession, model)
    score_udf = make_text_udf(
        "score double, cues array<string>", lambda text: model_bc.value.score(text)
    )
    return with_struct_fields(documents, score_udf(text_bytes()))


def _extract_features(restored_text: str) -> tuple[int, str]:
    """Return a MinHash, which near-duplicates tend to share, and the newline-delimited cues."""
    words = set(restored_text.split())
    cues = {f" {word} " for word in words if len(word) <= _MAX_CUE_LENGTH}
    for stem_length in _STEM_LENGTHS:
        cues.update(
            f" {word[:stem_length]}" for word in words if len(word) >= stem_length
        )
    shingles = _SHINGLE_HASHER(restored_text.encode().split())
    min_hash = (
        shingles.min() if len(shingles) else word_hashes([restored_text.encode()])[0]
    )
    return int(min_hash.view(np.int64)), "\n".join(sorted(cues))


def _string_array(values: Iterable[str]) -> Column:
    return F.split(F.lit("\n".join(values)), "\n")


def _candidate_cues(examples: DataFrame) -> DataFrame:
    """Select the cues most strongly associated with toxicity, with their document frequencies."""
    n_cues = F.size("cues")
    n_toxic, n_total = examples.agg(
        F.sum(n_cues * F.col("toxic").cast("int")), F.sum(n_cues)
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_total or 0) + 2)

    counts = examples.select("toxic", F.explode("cues").alias("cue")).groupBy("cue")
    counts = counts.agg(
        F.count("*").alias("documents"), F.count_if("toxic").alias("hits")
    )
    doc_freq = F.col("documents")
    toxic_freq = F.col("hits")
    llr = sum(
        F.when(count > 0, count * F.log(count / doc_freq / expected)).otherwise(0.0)
        for count, expected in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    candidates = counts.filter(toxic_freq > max(base_rate, _MIN_PRECISION) * doc_freq)
    return (
        candidates.filter(llr >= _MIN_EVIDENCE)
        .orderBy(llr.desc(), "cue")
        .limit(_MAX_CUES)
    )


def _drop_redundant_stems(candidates: list[Row]) -> list[Row]:
    """Drop a stem if a stem extending it by one character has the same document frequency.

    The shorter stem only adds false-positive risk, e.g. "path" compared with "patheti".
    """
    stems = (row for row in candidates if not row.cue.endswith(" "))
    redundant = {(row.cue[:-1], row.documents) for row in stems}
    return [row for row in candidates if (row.cue, row.documents) not in redundant]


def _fit_noisy_or(
    toxic_examples: list[list[int]], doc_freqs: np.ndarray, n_examples: int
) -> tuple[list[float], float]:
    """Estimate the per-cue probabilities and the leak probability by expectation-maximisation.

    ``toxic_examples`` lists the cue ids of each toxic example, and ``doc_freqs`` holds the number
    of examples containing each cue. The leak is fitted as an extra cue present in every example.
    """
    cue_ids = np.array(
        [cue_id for ids in toxic_examples for cue_id in (*ids, len(doc_freqs))], int
    )
    example_ids = np.repeat(
        np.arange(len(toxic_examples)), [len(ids) + 1 for ids in toxic_examples]
    )
    trials = np.append(doc_freqs, n_examples) + _NON_TOXIC_PRIOR
    probs = np.bincount(cue_ids, minlength=len(trials)) / trials
    for _ in range(_ITERATIONS):
        p_toxic = -np.expm1(np.bincount(example_ids, np.log1p(-probs[cue_ids])))
        probs = (
            np.bincount(cue_ids, probs[cue_ids] / p_toxic[example_ids], len(trials))
            / trials
        )
    return probs[:-1].tolist(), float(probs[-1])
