"""Tests for base metrics against brute force, fertility against the tokenisers, and quality rules."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from forecourt.llm.quality import (
    BASE_METRICS,
    drop_low_quality,
    fit_bands,
    apply_quality_rules,
    compute_quality_metrics,
)
from forecourt.llm.vocabularies import Vocabularies, default_paths
from forecourt.scratch import checkpoint
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    generate_words,
    split_on_whitespace,
    text,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def compute_expected_metrics(value):
    words = split_on_whitespace(value)
    lines = [line for line in (value or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in value or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "#é",
        "<😀>",
        "\xa0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n \n",
        "1 2",
        text(0, 100_000),
        "x" * 200_000,
        "▁",
        "\0",
        text(1, 9, "cc"),
    ]
    actual = collect_and_check_passthrough(
        compute_quality_metrics(
            with_conflicting_columns(documents(spark, [(None, t) for t in texts]))
        )
    )
    assert len(actual) == len(texts)
    for row in actual:
        assert tuple(row[name] for name in BASE_METRICS) == compute_expected_metrics(
            row.text
        )
        assert (row.chars_per_token is None) == (row.n_words == 0)
    scripts = {row.text: row.script for row in actual}
    assert scripts[None] is None and scripts["1 2"] is None
    assert (scripts["x" * 200_000], scripts[texts[-1]]) == ("latin", "cyrillic")


def test_fertility_matches_full_text_encoding():
    path = default_paths()[1]
    sentence = "the cat and the dog saw the 𓀀 in München"
    model = SentencePieceProcessor(model_file=path)
    tokens = model.encode(sentence)
    n = len(tokens)
    collisions = sum(count * (count - 1) for count in Counter(tokens).values())
    entropy = math.log2((n * (n - 1) + 1) / (collisions + 1))
    expected = (len(sentence) + 1) / n, sum(map(model.is_byte, tokens)) / n, entropy
    words, word_ids = np.unique(sentence.split(), return_inverse=True)
    vocabulary = Vocabularies([path])
    (actual,) = vocabulary.fertility(words.tolist(), [word_ids])
    assert vocabulary.fertility([*words.tolist(), "odd▁neighbour"], [word_ids]) == [
        actual
    ]
    assert actual == pytest.approx(expected) and actual.byte_fallback_share > 0


def test_quality_rules_use_per_language_bands(spark, at_both_scales):
    rng = random.Random(0)
    words = generate_words("junk", 200)
    # Deliberately corrupted texts, mapped to their expected rejection reasons.
    expected_rejections = {
        " | ".join(words): "low entropy",
        " ".join(
            "".join(rng.choices("qxzjQXZJ0123456789", k=7)) for _ in words
        ): "short tokens",
        " ".join(
            word + chr(rng.randrange(0x1F700, 0x1F770)) for word in words
        ): "byte fallback",
        text("short", 49): "base rules",
        "again and again " * 40: "base rules",
        None: "base rules",
    }
    clean_rows = [
        (i, text(i, 50 + 9 * i, lang), lang)
        for i, lang in enumerate(["aa", "bb", "cc"] * 12)
    ]
    clean_rows += [
        (None, text("no id", 80), None),
        *[(50, text("repeated", 80), "aa")] * 2,
    ]
    corpus = with_conflicting_columns(
        documents(
            spark, clean_rows + [(50, value, "aa") for value in expected_rejections]
        )
    )

    metrics_df = checkpoint(compute_quality_metrics(corpus))
    results = collect_and_check_passthrough(
        apply_quality_rules(metrics_df, fit_bands(metrics_df))
    )
    assert {
        row.text: row.rejection for row in results if not row.kept
    } == expected_rejections
    filtered_df = drop_low_quality(corpus)
    assert filtered_df.columns == corpus.columns
    assert Counter(collect_tuples(filtered_df, "doc_id", "text", "lang")) == Counter(
        clean_rows
    )
