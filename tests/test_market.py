"""Tests for market report edge cases that random data rarely covers."""

import pytest

from forecourt.market.experiments import abtest_significance
from forecourt.market.geography import market_hotspots
from forecourt.market.inventory import listing_survival_curve
from forecourt.market.price_drivers import (
    price_driver_correlations,
    price_variance_by_attribute,
)
from forecourt.market.relisting import relisted_vehicle_groups
from tests.support import make_clean_df, make_listing, collect_tuples


def test_hotspots_merge_diagonal_cells_but_not_across_date_line(spark):
    # One listing per cell, so every cell's count equals the mean.
    coordinates = [
        (50, 10),
        (50.125, 9.875),
        (50.25, 10),
        (50, 10.25),
        (0, 180),
        (0.125, -180),
    ]
    clean_df = make_clean_df(
        spark, [make_listing(lattitude=lat, longitude=lon) for lat, lon in coordinates]
    )
    hotspots = collect_tuples(
        market_hotspots(clean_df), "lat_cell", "lon_cell", "cell_count"
    )
    assert hotspots == [(0, 1440, 1), (1, -1440, 1), (400, 80, 3), (400, 82, 1)]


def test_constant_prices_yield_null_statistics_instead_of_rounding_noise(spark):
    groups = ["test", "control"] * 49
    rows = [
        make_listing(price=1024.09, abtest=group, kilometer=km)
        for km, group in enumerate(groups)
    ]
    clean_df = make_clean_df(spark, rows).repartition(7)
    assert set(
        collect_tuples(abtest_significance(clean_df), "standard_error", "welch_t")
    ) == {(0, None)}
    assert set(
        collect_tuples(price_variance_by_attribute(clean_df), "explained_percent")
    ) == {(None,)}
    assert set(
        collect_tuples(price_driver_correlations(clean_df), "pearson", "spearman")
    ) == {(None, None)}


def test_survival_curve_treats_active_listings_as_censored(spark):
    rows = [
        make_listing(days=1),
        make_listing(day=89, days=2),
        make_listing(days=3),
        make_listing(days=3),
    ]
    curve_df = listing_survival_curve(make_clean_df(spark, rows)).drop("brand")
    assert collect_tuples(curve_df) == [
        (1, 4, 1, 0, 0.75),
        (2, 3, 0, 1, 0.75),
        (3, 2, 2, 0, 0),
    ]


def test_relistings_link_transitively_within_price_and_time_thresholds(spark):
    rows = [
        make_listing(day=0, days=2, price=10000),
        make_listing(day=9, days=2, price=9000),
        make_listing(day=18, days=2, price=8100),
        make_listing(day=28, days=2, price=8100),
        make_listing(day=18, days=2, price=7289.99),
        *[make_listing(postalcode=None)] * 2,
    ]
    clean_df = make_clean_df(spark, rows)
    vehicles = [row[2:] for row in collect_tuples(relisted_vehicle_groups(clean_df))]
    assert vehicles == [(1, 3, 20)] * 3 + [(4, 1, 2), (5, 1, 2), (6, 1, 5), (7, 1, 5)]
    with pytest.raises(ValueError, match="min_price_percent"):
        relisted_vehicle_groups(clean_df, min_price_percent=100)
