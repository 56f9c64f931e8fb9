"""Filter low-quality documents by tokeniser fertility.

Prose has a stable number of characters per token, few byte-fallback tokens and high token entropy.
Symbol noise, all-caps text, keyword lists, encoding errors and repetition each fail one of these
checks. Typical values vary by language and script, so each combination gets its own bands around
its corpus-wide medians. Two base rules apply first: a minimum length and a repetition limit.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    ROW_KEY,
    row_key,
    with_struct_fields,
    exclude_by_row_key,
)
from forecourt.llm.tasks import broadcast, make_chunk_udf, text_bytes
from forecourt.llm.vocabularies import Fertility, Vocabularies, default_paths
from forecourt.llm.words import (
    WHITE_SPACE,
    WindowHasher,
    coverage_mask,
    duplicate_mask,
    word_hashes,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import unused_column_name
from forecourt.scratch import checkpoint_to_parquet

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = ", ".join(
    [f"{name} long" for name in BASE_METRICS]
    + ["script string"]
    + [f"{name} double" for name in Fertility._fields]
)
_SYMBOLS = b"#*$%&|<>"
_TRIGRAM_HASHER = WindowHasher(3)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and allowed deviations from the medians of a language and script.

    Attributes:
        min_words: Minimum word count required by the base rules.
        max_repeat_percent: Base rule limit on the percentage of words in repeated trigrams.
        chars_per_token_ratio: Allowed range of characters per token, as multiples of the median.
        fallback_margin: How far the byte-fallback share may exceed the median.
        entropy_margin: How many bits the token entropy may fall below the median.
        min_entropy: Minimum token entropy, enforced even if low-quality text skews the median.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chars_per_token_ratio: tuple[float, float] = (0.6, 2.5)
    fallback_margin: float = 0.15
    entropy_margin: float = 1.0
    min_entropy: float = 3.0


def compute_quality_metrics(
    documents: DataFrame, vocabularies: Sequence[str] | None = None
) -> DataFrame:
    """Add the base metrics, the dominant ``script`` and the ``Fertility`` fields as columns.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in repeated trigrams. Null or blank text has zero counts and
    null fertility; text without letters has a null script. Rows are processed independently.
    ``vocabularies`` are file paths on the machine that submits the job.
    """
    vocabs = Vocabularies(default_paths() if vocabularies is None else vocabularies)
    broadcast_vocabs = broadcast(documents.sparkSession, vocabs)
    metrics_udf = make_chunk_udf(
        _METRICS_SCHEMA, lambda texts: _measure(texts, broadcast_vocabs.value)
    )
    return with_struct_fields(documents, metrics_udf(text_bytes()))


def fit_bands(metrics_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute thresholds per ``lang`` and ``script`` from documents that pass the base rules.

    Metrics are rounded to three decimal places, so a group's medians need only a few thousand
    counters regardless of its size. A null language or script is a regular grouping key.
    """
    median_chars, median_fallback, median_entropy = (
        F.median(F.round(name, 3)) for name in Fertility._fields
    )
    min_ratio, max_ratio = rules.chars_per_token_ratio
    min_entropy = F.greatest(
        median_entropy - rules.entropy_margin, F.lit(rules.min_entropy)
    )
    return (
        metrics_df.filter(~_fails_base_rules(rules))
        .groupBy(F.col("lang").cast("string").alias("lang"), "script")
        .agg(
            (median_chars * min_ratio).alias("min_chars_per_token"),
            (median_chars * max_ratio).alias("max_chars_per_token"),
            (median_fallback + rules.fallback_margin).alias("max_byte_fallback_share"),
            min_entropy.alias("min_token_entropy"),
        )
    )


def apply_quality_rules(
    metrics_df: DataFrame, bands: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejection`` (the first failed rule, or null).

    Band limits are inclusive. Groups without bands are checked against the base rules only.
    """
    key_col = unused_column_name(metrics_df, "_group")
    band_col = unused_column_name(metrics_df, "_band")
    join_key = F.struct(F.col("lang").cast("string").alias("lang"), "script")
    limits_df = bands.select(join_key.alias(key_col), F.struct("*").alias(band_col))
    chars_per_token = F.col("chars_per_token")
    limits = F.col(band_col)
    rejection = (
        F.when(_fails_base_rules(rules), "base rules")
        .when(
            F.col("byte_fallback_share") > limits["max_byte_fallback_share"],
            "byte fallback",
        )
        .when(chars_per_token < limits["min_chars_per_token"], "short tokens")
        .when(chars_per_token > limits["max_chars_per_token"], "long tokens")
        .when(F.col("token_entropy") < limits["min_token_entropy"], "low entropy")
    )
    result_columns = {
        "base_failed": _fails_base_rules(rules),
        "kept": rejection.isNull(),
        "rejection": rejection,
    }
    joined_df = lookup_join(
        metrics_df.withColumn(key_col, join_key), limits_df, [key_col]
    )
    return joined_df.withColumns(result_columns).drop(key_col, band_col)


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    vocabularies: Sequence[str] | None = None,
) -> DataFrame:
    """Return the documents that pass bands fitted to this corpus, unchanged. Requires ``lang``."""
    metrics_df = compute_quality_metrics(
        documents.select(row_key(), "lang", "text"), vocabularies
    )
    metrics_df = checkpoint_to_parquet(metrics_df.drop("text"))
    flagged_df = apply_quality_rules(metrics_df, fit_bands(metrics_df, rules), rules)
    return exclude_by_row_key(
        documents,
        checkpoint_to_parquet(flagged_df.filter(~F.col("kept")).select(ROW_KEY)),
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.min_words) | is_repetitive


def _measure(texts: list[bytes], vocabularies: Vocabularies) -> list[tuple]:
    word_to_id = defaultdict(count().__next__)
    encoded_texts = [
        np.fromiter(map(word_to_id.__getitem__, text.split()), int) for text in texts
    ]
    fertilities = vocabularies.fertility(
        [word.decode(errors="replace") for word in word_to_id], encoded_texts
    )
    hashes = word_hashes(list(word_to_id))
    get_script = cache(_get_script)
    return [
        (*_compute_base_metrics(text, hashes[word_ids], get_script), *fertility)
        for text, word_ids, fertility in zip(
            texts, encoded_texts, fertilities, strict=True
        )
    ]


def _compute_base_metrics(
    text: bytes, hashes: np.ndarray, get_script: Callable[[str], str]
) -> tuple:
    """Compute the base metrics and dominant script from a text and its word hashes."""
    chars = text.translate(None, WHITE_SPACE.encode()).decode(errors="replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(hashes),
        len(chars),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(hashes),
        _dominant_script(chars, get_script),
    )


def _count_repeated_words(hashes: np.ndarray) -> int:
    trigram_hashes = _TRIGRAM_HASHER.combine(hashes)
    order = np.argsort(trigram_hashes)
    starts = order[duplicate_mask(trigram_hashes[order])]
    return int(coverage_mask(len(hashes), starts, starts + _TRIGRAM_HASHER.width).sum())


def _dominant_script(chars: str, get_script: Callable[[str], str]) -> str | None:
    """Return the script with the most letters, breaking ties by lowest code point."""
    counts = np.bincount(np.frombuffer(chars.encode("utf-32-le"), np.uint32))
    code_points = np.flatnonzero(counts)
    script_counts: Counter[str] = Counter()
    for code_point, frequency in zip(
        code_points.tolist(), counts[code_points].tolist(), strict=True
    ):
        if script := get_script(chr(code_point)):
            script_counts[script] += frequency
    return max(script_counts, key=script_counts.get, default=None)


def _get_script(char: str) -> str:
    """Return a letter's script (the first word of its Unicode name), or "" for a non-letter."""
    return (
        unicodedata.name(char, "").partition(" ")[0].lower() if char.isalpha() else ""
    )
