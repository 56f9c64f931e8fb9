"""Tests for license scanning: exact matches against brute force, and fuzzy matches of edited notices."""

import random

import pytest

from forecourt.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    TEMPLATES,
    Template,
)
from forecourt.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    tokenise_normalised,
    text,
    word_ngrams,
    with_conflicting_columns,
)


def test_finds_all_exact_template_matches(spark, as_if_large):
    rng = random.Random(0)
    templates = (
        *BASE_PHRASES,
        Template("word", "public"),
        Template("loop", "by cc by cc by"),
    )
    fragments = [
        "CC",
        "by",
        "cc-by",
        "General Public",
        "license",
        "all rights",
        "reserved.",
        "ccé",
        "\n",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(80)]
    texts += [None, "", "cc", "cc by", "cc by", f"{text(0, 100_000)} {'cc by ' * 3000}"]
    corpus = with_conflicting_columns(
        documents(spark, [(i % 50 or None, value) for i, value in enumerate(texts)] * 2)
    )

    actual = collect_and_check_passthrough(scan_licenses(corpus, templates))
    assert len(actual) == 2 * len(texts)
    for row in actual:
        words = tokenise_normalised(row.text)
        expected = [
            (start, start + len(template_words), template_index, template.label, 1.0)
            for template_index, template in enumerate(templates)
            for template_words in [tuple(tokenise_normalised(template.text))]
            for start, ngram in enumerate(word_ngrams(words, len(template_words)))
            if ngram == template_words
        ]
        assert (row.n_words, list(map(tuple, row.licenses))) == (
            len(words),
            sorted(expected),
        )


def test_fuzzy_matching_merges_adjacent_diagonals_and_verifies_spans(spark):
    (notice,) = (template for template in LICENSE_NOTICES if template.label == "mit")
    words = tokenise_normalised(notice.text)
    n_words = len(words)
    cases = {
        "verbatim": (words, [(n_words, 1.0)]),
        "changed": ([*words[:9], "x", *words[10:]], [(n_words, 1 - 1 / n_words)]),
        "drifting": (
            [*words[:8], "x", "y", *words[8:18], *words[19:]],
            [(n_words + 1, 1 - 3 / (n_words + 1))],
        ),
        "half": (words[: n_words // 2], []),
        "swapped": (words[n_words // 2 :] + words[: n_words // 2], []),
        "scattered": (
            [
                word
                for pos in range(0, n_words, 3)
                for word in [*words[pos : pos + 3], "x", "y"]
            ],
            [],
        ),
    }
    rows = [
        (1, f"one two {' '.join(case_words)} end", name)
        for name, (case_words, _) in cases.items()
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert all(
            span.start == 2 and TEMPLATES[span.template] == notice
            for span in row.licenses
        )
        actual = [
            (span.end - span.start, pytest.approx(span.similarity))
            for span in row.licenses
        ]
        assert actual == cases[row.lang][1], row.lang


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(documents(spark, []), [Template("none", "(-)")])
