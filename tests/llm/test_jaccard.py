"""Tests for the Jaccard join against an all-pairs reference, and for its signature guarantee."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jaccard
from forecourt.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from forecourt.llm.partenum import PartEnum
from forecourt.llm.shingles import Similarity
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    lower,
    generate_words,
    split_on_whitespace,
    text,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def brute_force_near_duplicates(rows, width, percent):
    def get_shingles(value):
        words = split_on_whitespace(lower(value))
        return set(word_ngrams(words, min(width, len(words)))) if words else set()

    shingle_sets = [(doc_id, get_shingles(value)) for doc_id, value in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    link_counts = Counter()
    for (i, (id_a, a)), (j, (id_b, b)) in combinations(enumerate(shingle_sets), 2):
        if None not in (id_a, id_b) and a and 100 * len(a & b) >= percent * len(a | b):
            link_counts.update([i, j])
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    groups = Counter(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    )
    return groups, Counter(
        (doc_id, link_counts[i]) for i, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = rng.choices(
            ["x", "y"], k=rng.randrange(2)
        )
    return " ".join(edited)


@settings(max_examples=400, deadline=None)
@given(
    union=st.integers(1, 700),
    threshold=st.sampled_from(["1/2", "4/5", "9/10", "1"]).map(Fraction),
    scheme=st.sampled_from([(3, 1), (1, 0), (4, 2)]),
    seed=st.integers(0, 10**6),
)
def test_sets_at_threshold_share_a_signature(union, threshold, scheme, seed):
    rng = np.random.default_rng(seed)
    n_differences = int(union * (1 - threshold))
    common = rng.integers(0, 2**64, union - n_differences, np.uint64)
    # Evenly spaced differences are the worst case because they affect the most partitions.
    differences = np.array(
        [(2 * i + 1) * 2**63 // n_differences for i in range(n_differences)], np.uint64
    )
    in_first = rng.random(n_differences) < rng.choice([0, 0.5])
    get_signatures = PartEnum(threshold, *scheme).signatures
    first, second = (
        get_signatures(np.sort(np.r_[common, differences[mask]]))
        for mask in (in_first, ~in_first)
    )
    assert np.intersect1d(first, second).size


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    get_signatures = PartEnum(Fraction(4, 5)).signatures
    sets = (
        np.sort(rng.integers(0, 2**64, rng.integers(40, 400), np.uint64))
        for _ in range(2000)
    )
    signatures = np.concatenate([get_signatures(features) for features in sets])
    assert len(np.unique(signatures)) == len(signatures)


@pytest.mark.parametrize(("width", "percent", "block_size"), [(3, 90, 128), (5, 80, 2)])
def test_groups_and_link_counts_match_brute_force(
    spark, as_if_large, monkeypatch, width, percent, block_size
):
    monkeypatch.setattr(jaccard, "_LINKS_PER_TASK", 20 * block_size)
    rng = random.Random(width)
    chain_words = [f"c{i}" for i in range(160)]
    long_doc = generate_words("long", 40_000)
    texts = [
        apply_random_edits(
            generate_words(i % 3, 60 + 30 * (i % 3)), rng.randrange(7), rng
        )
        for i in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    texts += [f"{text('template', 70)} {text(i, 15)}" for i in range(20)]
    texts += [
        apply_random_edits(long_doc, 200, rng),
        apply_random_edits(long_doc, 200, rng),
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
    ]
    texts += ["Ünï", "ünï", "one two", "two one", "la " * 7, "la " * 90]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one"),
        (500, "twice"),
        (500, "twice"),
        (501, "twice"),
    ]
    rows += [
        (600, text("a", 30)),
        (600, text("b", 30)),
        (601, text("a", 31)),
        (-2, text("b", 30)),
    ]

    similarity = Similarity(width, percent / 100)
    corpus = with_conflicting_columns(documents(spark, rows))
    expected_groups, expected_links = brute_force_near_duplicates(rows, width, percent)
    assert (
        Counter(collect_tuples(near_duplicate_groups(corpus, similarity, block_size)))
        == expected_groups
    )
    assert (
        Counter(collect_tuples(count_links(corpus, similarity, block_size)))
        == expected_links
    )


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    words = [f"w{i}" for i in range(120)]
    words_by_doc = {
        4: words[:10],
        3: words[:9],
        5: words[20:120],
        6: words[20:109],
        None: words[:9],
    }
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in words_by_doc.items()]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), Similarity(1, 0.9)
    )
    assert {row.doc_id for row in collect_and_check_passthrough(deduplicated_df)} == {
        3,
        5,
        6,
        None,
    }


def test_near_duplicate_and_templated_clusters_scale_linearly(spark, monkeypatch):
    cell_sizes = []
    original_compare = jaccard._compare

    def compare_spy(cells, *args):
        cell_sizes.append(cells.groupBy("pivot", "cell").count().toPandas()["count"])
        return original_compare(cells, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    rows = [(i, f"{text('copied', 100)} n{i}") for i in range(600)]
    for i in range(600, 1200):
        rows.append(
            (i, " ".join([text("template", 100), *(f"u{i}x{j}" for j in range(30))]))
        )
    groups = near_duplicate_groups(
        documents(spark, rows), Similarity(3, 0.9), block_size=20
    )
    assert collect_tuples(groups, "doc_id", "component_id") == [
        (i, i * (i >= 600)) for i in range(1200)
    ]
    block_sizes, tile_sizes = cell_sizes
    assert (
        block_sizes.max() < 50
        and block_sizes.sum() < 6 * len(rows)
        and tile_sizes.empty
    )
