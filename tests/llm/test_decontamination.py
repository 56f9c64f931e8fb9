"""Tests that compare suffix arrays and benchmark matching with a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import decontamination
from forecourt.llm.decontamination import (
    decontaminate,
    find_benchmark_matches,
    longest_item_matches,
    count_matched_words,
)
from forecourt.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    tokenise_normalised,
    table,
    text,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def maximal_matches(words, item, min_length):
    for start in range(len(words)):
        for item_start in (
            pos for pos, word in enumerate(item) if word == words[start]
        ):
            if start and item_start and words[start - 1] == item[item_start - 1]:
                continue
            pairs = zip(words[start : start + len(item)], item[item_start:])
            length = [*(a == b for a, b in pairs), False].index(False)
            if length >= min_length:
                yield start, item_start, length


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 2, SENTINEL])),
    st.lists(st.integers(1, 3)),
    st.integers(1, 4),
)
def test_suffix_array_finds_all_maximal_matches(words, item, min_length):
    index = SuffixArray(np.array([*words, SENTINEL]))
    suffixes = [
        words[start : [*words, SENTINEL].index(SENTINEL, start)]
        for start in index.order
    ]
    assert suffixes == sorted(suffixes)
    required_lengths = [
        min_length * (start + min_length <= len(item)) for start in range(len(item) + 1)
    ]
    actual = index.maximal_matches(
        np.array([*item, SENTINEL]), np.array(required_lengths)
    )
    assert sorted(map(tuple, actual.tolist())) == sorted(
        maximal_matches(words, item, min_length)
    )


@pytest.mark.parametrize("block_bytes", [10**6, 120])
def test_matches_equal_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)
    question = text("question", 14)
    items = [
        (1, question),
        (1, question),
        (2, "Two, words"),
        (3, None),
        (4, "?!"),
        (None, "no id"),
    ]
    items += [(10, " ".join(rng.choices("ab", k=20))), (11, "É x")]
    rows = [(i, " ".join(rng.choices("ab", k=30))) for i in range(10)]
    rows += [
        (10, None),
        (11, ""),
        (12, "two"),
        (13, "words: TWO_words"),
        (14, "é x"),
        (None, "No ID"),
    ]
    rows += [(15, question.upper())] * 2 + [
        (15, "clean"),
        (16, f"{text(1, 100_000)} {question}"),
    ]

    benchmark = table(spark, "benchmark", items)
    matched_df = find_benchmark_matches(
        with_conflicting_columns(documents(spark, rows)), benchmark, 6, block_bytes
    )
    actual = collect_and_check_passthrough(
        matched_df.withColumn("hit", count_matched_words(F.col("matches")))
    )
    assert len(actual) == len(rows)
    for row in actual:
        words = tokenise_normalised(row.text)
        expected = {
            (start, length, item_id and str(item_id), item_start)
            for item_id, item in (
                (item_id, tokenise_normalised(value)) for item_id, value in items
            )
            for start, item_start, length in maximal_matches(
                words, item, min(6, len(item))
            )
        }
        assert (row.n_words, len(row.matches)) == (len(words), len(expected))
        assert set(map(tuple, row.matches)) == expected
        assert row.hit == len(
            {
                start + offset
                for start, length, *_ in expected
                for offset in range(length)
            }
        )


def test_duplicate_benchmark_items_do_not_increase_block_size(spark, monkeypatch):
    block_item_ids = []
    original_block = decontamination._Block

    def block_spy(items, window):
        block_item_ids.append([item.item_id for item in items])
        return original_block(items, window)

    monkeypatch.setattr(decontamination, "_Block", block_spy)
    items = [(1, text("repeated", 12))] * 500 + [(2, text("single", 12))]
    corpus = documents(spark, [(1, text("repeated", 12)), (2, text("other", 12))])
    clean_df = decontaminate(corpus, table(spark, "benchmark", items), block_bytes=1000)
    assert collect_tuples(clean_df, "doc_id") == [(2,)]
    assert list(map(sorted, block_item_ids)) == [["1", "2"]]


def test_drops_only_contaminated_documents_and_locates_longest_match(spark):
    words = [f"w{i}" for i in range(20)]
    words_by_doc = {
        1: words[:9],
        2: words[9:18],
        3: ["so", *words[5:15]],
        4: ["a", "b", *words[3:]],
    }
    corpus = documents(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in words_by_doc.items()],
    )
    corpus = with_conflicting_columns(corpus).withColumn("matches", F.lit("mine"))
    benchmark = table(spark, "benchmark", [(7, " ".join(words))])

    clean_df = decontaminate(corpus, benchmark)
    assert clean_df.columns == corpus.columns
    assert sorted(
        (row.doc_id, row.matches) for row in collect_and_check_passthrough(clean_df)
    ) == [(1, "mine"), (2, "mine")]
    longest_matches_df = longest_item_matches(find_benchmark_matches(corpus, benchmark))
    assert collect_tuples(longest_matches_df) == [("7", 2, 4, 2, 3, 17)]
    assert decontaminate(corpus, benchmark.limit(0)).count() == 4
