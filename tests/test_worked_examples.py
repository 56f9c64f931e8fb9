"""Query tests on small datasets with hand-calculated results and boundary values for each rule."""

from datetime import date

import pytest
from pytest import approx

from forecourt.catalog import discover_queries
from tests.support import (
    with_sequential_crawl_times,
    make_listing,
    make_sighting,
    collect_tuples,
    write_data_dir,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on listings, which are assigned sequential IDs from 1."""

    def run_query(name, listings=(), **tables):
        data_dir = write_data_dir(
            tmp_path,
            raw_used_car_listings=with_sequential_crawl_times(listings),
            **tables,
        )
        return discover_queries()[name](spark, data_dir)

    return run_query


def make_listings_with_prices(*prices, **overrides):
    return [make_listing(price=price, **overrides) for price in prices]


def area(postal_code, region, latitude=None, longitude=None):
    columns = ("postal_code", "region_name", "centre_latitude", "centre_longitude")
    return dict(zip(columns, (postal_code, region, latitude, longitude), strict=True))


@pytest.mark.parametrize(
    ("name", "column", "order"),
    [
        ("top_brands", "brand", ["c", "a", "b"]),
        ("top_models", "brand", ["c", "a", "b"]),
        ("fastest_models", "brand", ["b", "a", "c"]),
        ("slowest_models", "brand", ["a", "c", "b"]),
        ("price_by_age", "vehicle_age", [2, 9, 11]),
        ("price_by_mileage_band", "mileage_band", ["Under 50K", "50K-100K", "150K+"]),
    ],
)
def test_reports_have_expected_sort_order(run, name, column, order):
    listings = [
        *[make_listing(brand="b", days=1, yearofregistration=2005, kilometer=150_000)]
        * 100,
        *[make_listing(brand="c", days=9, yearofregistration=2014, kilometer=50_000)]
        * 101,
        *[make_listing(brand="a", days=9, yearofregistration=2007, kilometer=49_999)]
        * 100,
    ]
    assert [row[column] for row in run(name, listings).collect()] == order


def test_comparables_are_ranked_by_mileage_gap_then_id(run):
    mileage_gaps = (30, -10, 10, 0, 50, -50)
    listings = [
        make_listing(price=1000),
        *(make_listing(kilometer=80_000 + gap) for gap in mileage_gaps),
        make_listing(notrepaireddamage="ja"),
        make_listing(kilometer=None),
        make_listing(yearofregistration=2011),
    ]
    actual = collect_tuples(
        run("nearest_comparables", listings),
        "comparable_rank",
        "comparable_id",
        "kilometer_gap",
    )
    assert actual == [(1, 5, 0), (2, 3, 10), (3, 4, 10), (4, 2, 30), (5, 6, 50)]


def test_backtest_lookback_window_covers_previous_1_to_28_days(run, at_both_scales):
    price_by_day = {0: 100, 1: 2000, 28: 6000, 29: 9000}
    listings = [
        *(make_listing(day, price=price) for day, price in price_by_day.items()),
        *make_listings_with_prices(2999, 3000, day=29),
    ]
    actual = collect_tuples(run("opportunity_backtest", listings).drop("price"))
    assert actual == [
        (1, 0, None, False, True),
        (2, 1, 100, False, True),
        (3, 2, 575, False, False),
        (4, 2, 3000, False, False),
        (5, 2, 3000, True, False),
        (6, 2, 3000, False, False),
    ]


def test_local_peers_include_duplicates_and_require_peer_key_and_valid_coordinates(run):
    listings = [
        *make_listings_with_prices(1000, 1000, 4000),
        make_listing(price=500, lattitude=None),
        make_listing(price=600, lattitude=-51.05),
        make_listing(price=700, lattitude=51.49, notrepaireddamage="ja"),
        *make_listings_with_prices(*[9000] * 8, lattitude=51.51),
        *make_listings_with_prices(*[9000] * 8, longitude=373.74),
        *make_listings_with_prices(100, 9000, model=None),
        *make_listings_with_prices(100, 9000, yearofregistration=1999),
    ]
    # The lower quartile is 5,250. Latitude 51.49 is 49 km from listings 1-3, and 51.51 is 51 km.
    assert collect_tuples(run("local_peer_prices", listings)) == [
        (1, 1000, 3, 1900, 1),
        (2, 1000, 3, 1900, 1),
        (3, 4000, 3, 900, 3),
        (5, 600, 0, None, 0),
    ]


def test_benchmark_falls_back_to_first_level_with_at_least_ten_listings(run):
    listings = [
        *make_listings_with_prices(*[1000] * 10),
        *make_listings_with_prices(*[3000] * 9, yearofregistration=2011),
        make_listing(price=4000, model=None),
        make_listing(price=6000, brand="rare"),
    ]
    actual = set(
        collect_tuples(run("fallback_benchmarks", listings).drop("listing_id", "price"))
    )
    assert actual == {
        ("year", 10, 1000, 1000, 0),
        ("model", 19, 1000, 1000, -200),
        ("brand", 20, 1000, 2000, -100),
        ("market", 21, 1000, 3000, -100),
    }


def test_price_equal_to_iqr_fence_is_not_an_outlier(run):
    listings = [
        *make_listings_with_prices(500, 2000, 2000, 3000, 4501),
        make_listing(model="lone"),
        make_listing(model=None),
    ]
    assert collect_tuples(
        run("peer_price_position", listings).drop("price", "peer_group_size")
    ) == [
        (1, 0, 0, "none"),
        (2, 1, 25, "none"),
        (3, 1, 25, "none"),
        (4, 3, 75, "none"),
        (5, 4, 100, "high"),
        (6, 0, None, "none"),
    ]


def test_rule_sensitivity_at_threshold_boundaries(run):
    # The 10th, 25th and 50th percentiles of these five peers are 1400, 2000 and 3000.
    listings = make_listings_with_prices(
        1000, 2000, 3000, 4000, 5000, yearofregistration=2003, kilometer=150_000
    )
    scenarios = collect_tuples(run("opportunity_rule_sensitivity", listings))
    assert len(scenarios) == 81
    for (
        percentile,
        min_year,
        mileage_limit,
        min_peers,
        flagged_count,
        flagged_percent,
    ) in scenarios:
        eligible = min_year <= 2003 and mileage_limit == 200_000 and min_peers <= 5
        assert (
            flagged_count == eligible * {10: 1, 25: 1, 50: 2}[percentile]
            and flagged_percent == 20 * flagged_count
        )


def test_cube_distinguishes_null_brand_from_grand_total(run):
    listings = [
        make_listing(price=1000, days=30),
        make_listing(price=2001, days=31),
        make_listing(brand=None, days=2),
    ]
    cube_df = run("dashboard_measure_cube", listings)
    assert cube_df.count() == 8 * 2 + 8
    totals_df = cube_df.filter("totalled_mask IN (7, 15)").drop(
        "fuel_type", "gearbox", "mileage_band"
    )
    assert collect_tuples(totals_df) == [
        (7, None, 1, 5000, 5000, 2, 0, 0),
        (7, "vw", 2, 1500.5, 1500.5, 30.5, 1, 1),
        (15, None, 3, 2667, 2001, 21, 1, 1),
    ]


def test_active_stock_includes_first_and_last_day(run):
    listings = [
        make_listing(0, days=2, price=1000),
        make_listing(2, days=3, price=2000),
        make_listing(0, 0, brand=None),
    ]
    assert collect_tuples(run("daily_active_stock", listings)) == [
        (None, date(2016, 3, 1), 1, 1, 1, 5000),
        ("vw", date(2016, 3, 1), 1, 0, 1, 1000),
        ("vw", date(2016, 3, 3), 1, 1, 2, 1500),
        ("vw", date(2016, 3, 6), 0, 1, 1, 2000),
    ]


def test_coordinates_within_25_km_of_postal_centre_are_confirmed(run):
    # One degree of latitude is 111.195 km, so 25 km is 0.22483 degrees.
    locations = [
        ("1067", 50.2248),
        ("01067", 50.2249),
        ("01067", 90.1),
        ("99999", 90),
        (None, None),
    ]
    listings = [
        make_listing(postalcode=code, lattitude=latitude, longitude=10)
        for code, latitude in locations
    ]
    areas = [area("01067", "East", 50, 10)]
    assert collect_tuples(run("location_quality", listings, postal_areas=areas)) == [
        (1, "confirmed", 50.2248, 10),
        (2, "moved", 50, 10),
        (3, "filled", 50, 10),
        (4, "unchecked", 90, 10),
        (5, "unlocated", None, None),
    ]


def test_regional_and_weekly_price_levels_are_relative_to_peer_median(run):
    # The peer group median is 4000. Day 5 is a Sunday.
    listings = [
        *make_listings_with_prices(1000, 3000, postalcode="1067", day=5),
        *make_listings_with_prices(5000, 6000, postalcode="99999", day=6),
        make_listing(price=9000, postalcode="20000", day=6, model=None),
    ]
    areas = [area("01067", "East"), area("20000", None)]
    low_price_metrics = (2, 1, 2000, 50)
    high_price_metrics = (3, 0, 6000, 137.5)
    regional_df = run("regional_price_levels", listings, postal_areas=areas)
    assert collect_tuples(regional_df) == [
        (None, *high_price_metrics),
        ("East", *low_price_metrics),
    ]
    weekly_rows = run("weekly_price_levels", listings).collect()
    assert weekly_rows == [
        (date(2016, 2, 29), *low_price_metrics),
        (date(2016, 3, 7), *high_price_metrics),
    ]


def test_funnel_counts_listings_removed_by_each_filter(run):
    listings = [
        *make_listings_with_prices(*[5000] * 12),
        make_listing(price=1000),
        make_listing(price=1000, kilometer=150_000),
        make_listing(price=1000, notrepaireddamage=None),
        make_listing(yearofregistration=2002),
        make_listing(model=None),
    ]
    assert collect_tuples(
        run("opportunity_funnel", listings).drop("remaining_percent")
    ) == [
        (1, "recent", 1, 16, 0),
        (2, "undamaged", 1, 15, 1),
        (3, "low mileage", 1, 14, 1),
        (4, "cheap", 13, 1, 13),
    ]


def test_price_cuts_are_counted_in_week_of_recrawl(run):
    price_history = [(0, 1000), (6, 900), (7, 900), (8, 450), (13, 500)]
    sightings = [
        make_sighting(day, 7, hour=24 * day, price=price)
        for day, price in price_history
    ]
    sightings += [sightings[1], make_sighting(99, 8, hour=500, price=100)]
    weekly_rows = run("price_cuts_by_week_online", listing_recrawls=sightings).collect()
    assert weekly_rows == [(1, 1, 1, 0, 100, 10), (2, 3, 1, 1, approx(100 / 3), 50)]


def test_title_word_is_counted_once_per_benchmarked_listing(run):
    listings = [
        *make_listings_with_prices(*[1000] * 50, name="TÜV_neu tüv", days=2),
        *make_listings_with_prices(*[3000] * 49, name="Tüv-NEU", days=4),
        make_listing(price=3000, name="(tüv)", days=4),
        make_listing(name="neu", model=None),
    ]
    assert collect_tuples(run("title_word_premiums", listings)) == [
        ("tüv", 100, 0, 100, 3)
    ]
