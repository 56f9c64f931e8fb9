"""Test substring deduplication and its candidate filter against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import sieve, substrings
from forecourt.llm.substrings import remove_repeated_spans, repeated_spans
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


def brute_force_substring_dedup(rows, window):
    counts = Counter(
        ngram
        for _, value in rows
        for ngram in word_ngrams(split_on_whitespace(value), window)
    )
    for doc_id, value in rows:
        words = split_on_whitespace(value)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, window))
            if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), remaining_words


def assert_matches_brute_force(spark, rows, window):
    cleaned = collect_and_check_passthrough(
        remove_repeated_spans(with_conflicting_columns(documents(spark, rows)), window)
    )
    actual = (
        (r.doc_id, r.n_words, r.n_removed, tuple(split_on_whitespace(r.text)))
        for r in cleaned
    )
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, window))
    return {row.doc_id: row.text for row in cleaned}


def test_removes_all_copies_of_long_passages_and_handles_edge_cases(spark):
    passage = text("passage", 35)
    short_passage = text("short", 34)
    rows = [
        (1, f"first line\nsecond {passage} end\tof it"),
        (2, passage.replace(" ", " \r\n\v")),
        (3, f"a {short_passage} b"),
        (4, f"c {short_passage} d"),
        (5, passage.upper()),
        (6, None),
        (7, ""),
        (8, "la " * 35),
        (9, "li " * 36),
        (10, f"{text('long', 70_000)} {passage} {text('longer', 70_000)}"),
        *[(11, text("repeated row", 40))] * 2,
        (12, text("one version", 90)),
        (12, f"{passage} {text('another version', 50)}"),
        (None, text("no id", 60)),
        (None, passage),
    ]
    texts = assert_matches_brute_force(spark, rows, 35)
    assert texts[1] == "first line\nsecond end\tof it"
    assert (texts[2], texts[6], texts[7]) == ("", None, "")


@pytest.mark.parametrize("window", [2, 9])
def test_densely_branching_graph_matches_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    alphabet = "ab" if window > 2 else [str(number) for number in range(60)]
    rows = [
        (i, " ".join(rng.choices(alphabet, k=rng.randrange(40)))) for i in range(50)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_false_positive_candidates_are_not_removed(spark, monkeypatch):
    def mark_all_as_candidates(texts_df, *_, **__):
        return texts_df.select(
            "owner", F.lit(0).alias("start"), F.lit(1000).alias("end")
        )

    monkeypatch.setattr(substrings, "recurring_hashes", mark_all_as_candidates)
    shared = text("shared", 12)
    assert_matches_brute_force(
        spark,
        [(i, f"{text(i, 20)} {shared * (i % 2)} {text(-i, 9)}") for i in range(6)],
        5,
    )


def test_paths_end_only_where_occurrences_diverge(spark):
    words = [f"w{number}" for number in range(30)]
    doc_words = [words, ["x", *words, "y"], generate_words(1, 5) + words[10:20]]
    spans_df = repeated_spans(
        documents(spark, [(i, " ".join(w)) for i, w in enumerate(doc_words)]), 5
    )
    span_rows = collect_tuples(spans_df)
    assert [row[1:3] for row in span_rows if row[0] == 0] == [
        (0, 14),
        (10, 20),
        (16, 30),
    ]
    assert sorted(Counter(path for *_, path in span_rows).values()) == [2, 2, 3]


def test_hot_hash_is_distributed_evenly_across_buckets():
    hashes = np.r_[np.full(6000, 42), np.arange(-6000, 6000) * 7919]
    _, surplus, packed_buckets = sieve._pack_buckets(
        np.c_[hashes, np.arange(len(hashes))], buckets=20
    )
    assert surplus.sum() == 5998
    assert max(map(len, packed_buckets)) < 1.1 * min(map(len, packed_buckets))
