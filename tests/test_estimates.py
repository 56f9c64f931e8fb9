"""Approximate queries stay within their stated error bounds of the exact results."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from forecourt.feed.queries import approx_weekly_market
from forecourt.feed.weekly_market import daily_summaries
from forecourt.plans.queries import approx_peer_percentiles
from forecourt.quality.queries import approx_column_cardinality
from forecourt.schema import PEER_KEYS, RAW_COLUMNS
from forecourt.sources.inputs import read_feed
from tests.support import CREATED, compute_expected_rows, make_sighting, write_data_dir

ALL_DATASETS = pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "empty_dir"]
)


def is_within_rank_error(estimate, values, quantile, rank_error):
    values, max_rank = sorted(values), len(values) - 1
    low = math.floor((quantile - rank_error) * max_rank)
    high = math.ceil((quantile + rank_error) * max_rank)
    return values[low] <= estimate <= values[high]


@ALL_DATASETS
def test_peer_quartiles_are_within_one_percent_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = (
        compute_expected_rows("clean_listings", data_dir)
        .to_pandas()
        .groupby(list(PEER_KEYS))
        .price
    )
    estimates = {
        row[:3]: row[3:] for row in approx_peer_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == groups.ngroups
    for key, prices in groups:
        group_size, *quartiles = estimates[key]
        assert group_size == len(prices)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert is_within_rank_error(estimate, prices, quantile, 0.01)


@ALL_DATASETS
def test_column_profile_is_exact_except_for_distinct_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    raw_pdf = pd.read_parquet(f"{data_dir}/raw_used_car_listings.parquet")
    profile = approx_column_cardinality(spark, data_dir).collect()
    assert tuple(row.column_name for row in profile) == RAW_COLUMNS
    for row in profile:
        values = raw_pdf[row.column_name].dropna().tolist()
        assert row.null_count == len(raw_pdf) - len(values)
        assert row.blank_count == sum(not value.strip(" ") for value in values)
        assert row.max_length == max(map(len, values), default=None)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.05, abs=0)


def test_weekly_estimates_are_accurate_with_bounded_daily_sketches(spark, tmp_path):
    rng, num_rows = np.random.default_rng(0), 60_000
    sightings_pdf = pd.DataFrame(
        {
            "ad_id": rng.integers(0, 30_000, num_rows),
            "hour": rng.integers(4 * 24, 8 * 24, num_rows),
            "price": rng.integers(100, 90_000, num_rows),
            "brand": rng.choice(["vw", "VW", ""], num_rows, p=[0.98, 0.0199, 0.0001]),
        }
    )
    rows = [
        make_sighting(index, **values)
        for index, values in enumerate(sightings_pdf.to_dict("records"))
    ]
    invalid_rows = [
        make_sighting(-1, None, hour=100),
        make_sighting(-2, 1, hour=100, price=0),
    ]
    data_dir = write_data_dir(
        tmp_path, listing_recrawls=rows + rows[:5000] + invalid_rows
    )

    days = [CREATED.date() + timedelta(days=hour // 24) for hour in sightings_pdf.hour]
    weekly_groups = sightings_pdf.groupby(
        [pd.Series(day - timedelta(day.weekday()) for day in days), "brand"]
    )
    estimates = approx_weekly_market(spark, data_dir).collect()
    actual = {(row.week_start, row.brand or ""): row for row in estimates}
    assert len(actual) == weekly_groups.ngroups
    for key, week_pdf in weekly_groups:
        assert actual[key].sighting_count == len(week_pdf)
        assert actual[key].approx_adverts == pytest.approx(
            week_pdf.ad_id.nunique(), rel=0.05
        )
        assert is_within_rank_error(
            actual[key].approx_median_price, week_pdf.price, 0.5, 0.02
        )

    for summary in daily_summaries(read_feed(spark, data_dir)).collect():
        assert len(summary.advert_sketch) + len(summary.price_sketch) < 40_000


def test_weekly_market_is_empty_for_empty_feed(spark, empty_dir):
    assert approx_weekly_market(spark, empty_dir).isEmpty()
