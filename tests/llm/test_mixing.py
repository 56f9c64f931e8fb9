"""Tests for source mixing by Poisson resampling: the distribution, target weights and shuffle order."""

import math
from collections import Counter
from itertools import accumulate

import pytest

from forecourt.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from forecourt.operators.rows import create_literal_df
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(uniform, rate):
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            for k in range(10**4)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform)

    cases = [
        (u, rate)
        for u in (1e-9, 0.2, 0.5, 0.999999)
        for rate in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    cases_df = create_literal_df(spark, cases, "u double, rate double")
    for u, rate, count in cases_df.select(
        "*", poisson_quantile(cases_df.u, cases_df.rate)
    ).collect():
        assert count == (expected_quantile(u, rate) if rate else 0)


def test_mix_matches_target_weights_in_deterministic_order(spark, at_both_scales):
    sources = (
        ["hot"] * 6000
        + ["rare"] * 300
        + [None] * 1000
        + ["unwanted"] * 699
        + ["single"]
    )
    corpus = documents(
        spark, [(i, "text", None, source) for i, source in enumerate(sources)]
    )
    weights = {"hot": 2, "rare": 4, None: 3, "single": 1, "absent": 50}
    rates = compute_sampling_rates(corpus, weights, epochs=2)
    mixed = mix_sources(corpus, rates).collect()

    expected = {"hot": 3200, "rare": 6400, None: 4800, "single": 1600}
    assert Counter(row.source for row in mixed) == pytest.approx(expected, rel=0.08)
    assert Counter(row.source for row in mixed[:1600])["rare"] == pytest.approx(
        640, rel=0.15
    )
    assert [row.shuffle_key for row in mixed] == sorted(
        {row.shuffle_key for row in mixed}
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    expected_copies = {
        (doc_id, i + 1) for doc_id, count in copy_counts.items() for i in range(count)
    }
    assert {(row.doc_id, row.copy_no) for row in mixed} == expected_copies
    assert mix_sources(corpus.repartition(7), rates).collect() == mixed
    assert mix_sources(corpus, rates, seed=1).collect() != mixed


def test_temperature_sampling_handles_null_empty_and_duplicate_rows(
    spark, at_both_scales
):
    rows = [
        (1, "x" * 900_000, None, "big"),
        (None, None, None, "big"),
        (2, "", None, "empty"),
    ]
    corpus = with_conflicting_columns(
        documents(spark, rows + [(3, "y" * 50_000, None, "small")] * 2)
    )
    rates = compute_sampling_rates(corpus, epochs=9)
    expected = [("big", 0.75, 7.5), ("empty", 0, 0), ("small", 0.25, 22.5)]
    assert collect_tuples(rates, "source", "target_share", "rate") == [
        pytest.approx(row) for row in expected
    ]
    copy_counts = Counter(
        (row.doc_id, row.copy_no)
        for row in collect_and_check_passthrough(mix_sources(corpus, rates))
    )
    assert {(doc_id, count) for (doc_id, _), count in copy_counts.items()} == {
        (1, 1),
        (None, 1),
        (3, 2),
    }
