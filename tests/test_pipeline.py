"""Pipeline tests on a small set of synthetic listings with hand-calculated expected results."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt import Bands, Rules
from forecourt.market import dashboard, inventory, prices
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.cleaning import (
    clean_listings,
    rejected_listings,
    get_valid_listings,
)
from forecourt.plans.opportunities import (
    model_level_opportunities,
    procurement_opportunities,
    score_listings,
)
from forecourt.plans.star_schema import brand_model_dimension
from forecourt.quality import profiling, validation
from forecourt.quality.spellings import standardise_model_spellings
from forecourt.rules import UNDERPRICED
from forecourt.sources.inputs import conform_raw
from tests.support import (
    make_clean_df,
    with_sequential_crawl_times,
    make_listing,
    make_raw_df,
    make_scored_df,
    collect_tuples,
)

COLUMNS = (
    *("brand", "model", "yearofregistration", "price", "kilometer", "powerps"),
    *("gearbox", "fueltype", "notrepaireddamage", "days"),
)
VALID_ROWS = [
    ("vw", "golf", 2010, 4000, 49999, 74, "manuell", "benzin", "nein", 6),
    ("vw", "golf", 2010, 6000, 50000, 75, "manuell", "diesel", "nein", 7),
    ("vw", "golf", 2010, 8000, 100000, 150, "automatik", "lpg", "nein", 30),
    ("vw", "golf", 2010, 10000, 150000, 250, "automatik", "cng", "ja", 31),
    ("vw", "golf", 2002, 1000, 99999, 149, "manuell", "hybrid", "nein", 0),
    ("vw", "golf", 2002, 3000, 150000, 249, None, "elektro", None, 10),
    ("bmw", "x1", 2003, 2000, 149999, 100, "manuell", "andere", "nein", 31),
    ("bmw", "x1", 2003, 4000, 20000, 100, "cvt", "ethanol", "ja", 2),
    ("audi", "a3", 2012, 5000, None, 100, "manuell", "", "nein", 40),
    ("audi", "a3", 2012, 9000, 60000, 100, "automatik", "benzin", "nein", 3),
    ("opel", "  ", 1900, 100, 5000, 30, "manuell", "benzin", "ja", 1),
    ("fiat", "500", 2016, 100000, 5000, 700, "automatik", "benzin", "nein", 7),
]
REJECTION_CASES = [
    *(
        ({"price": price}, "price")
        for price in ("99.99", "100000.01", "ask", "9999999999")
    ),
    *(({"yearofregistration": year}, "registration_year") for year in (1899, 2017)),
    *(({"powerps": power}, "power") for power in (29, 701)),
    ({"datecreated": "n/a"}, "date_created"),
    ({"lastseen": None}, "last_seen"),
    ({"lastseen": "2016-02-29 23:59:59"}, "date_order"),
    ({"price": 0, "powerps": 0}, "price,power"),
]


@pytest.fixture(scope="module")
def raw(spark):
    valid_rows = [
        make_listing(**dict(zip(COLUMNS, row, strict=True))) for row in VALID_ROWS
    ]
    return make_raw_df(
        spark,
        with_sequential_crawl_times(
            valid_rows + [make_listing(**overrides) for overrides, _ in REJECTION_CASES]
        ),
    )


@pytest.fixture(scope="module")
def clean(raw):
    return clean_listings(raw)


def get_flagged_ids(scored_df):
    return [
        row[0]
        for row in collect_tuples(
            scored_df.filter(F.col("underpriced_flag") == UNDERPRICED)
        )
    ]


def test_assigns_bands_and_segments(clean):
    columns = (
        "mileage_band",
        "power_band",
        "inventory_speed_segment",
        "inventory_risk_segment",
    )
    assert collect_tuples(clean, "listing_id", *columns) == [
        (1, "Under 50K", "Low Power", "Fast Moving", "Normal"),
        (2, "50K-100K", "Standard", "Normal", "Normal"),
        (3, "100K-150K", "Performance", "Normal", "Normal"),
        (4, "150K+", "High Performance", "Slow Moving", "High Risk"),
        (5, "50K-100K", "Standard", "Fast Moving", "Normal"),
        (6, "150K+", "Performance", "Normal", "High Mileage Risk"),
        (7, "100K-150K", "Standard", "Slow Moving", "Slow Moving Risk"),
        (8, "Under 50K", "Standard", "Fast Moving", "Normal"),
        (9, "150K+", "Standard", "Slow Moving", "Slow Moving Risk"),
        (10, "50K-100K", "Standard", "Fast Moving", "Normal"),
        (11, "Under 50K", "Low Power", "Fast Moving", "Normal"),
        (12, "Under 50K", "High Performance", "Normal", "Normal"),
    ]


def test_rejected_rows_list_all_failed_rules(raw):
    reasons = [
        row[1]
        for row in collect_tuples(
            rejected_listings(raw), "datecrawled", "reject_reasons"
        )
    ]
    assert reasons == [reason for _, reason in REJECTION_CASES]


def test_computes_peer_price_percentiles(clean):
    assert collect_tuples(peer_price_percentiles(clean)) == [
        ("audi", "a3", 2012, 6000, 7000, 8000, 2),
        ("bmw", "x1", 2003, 2500, 3000, 3500, 2),
        ("fiat", "500", 2016, 100000, 100000, 100000, 1),
        ("vw", "golf", 2002, 1500, 2000, 2500, 2),
        ("vw", "golf", 2010, 5500, 7000, 8500, 4),
    ]


def test_flags_and_discounts(clean):
    scored_df = procurement_opportunities(clean)
    assert get_flagged_ids(scored_df) == [1, 7]
    discounts = dict(
        collect_tuples(scored_df, "listing_id", "discount_to_median_percent")
    )
    assert [discounts[i] for i in (1, 6, 11, 12)] == [
        pytest.approx(300 / 7),
        -50,
        None,
        0,
    ]
    assert collect_tuples(validation.opportunity_totals(scored_df)) == [
        (12, 2, 12675, 14)
    ]
    assert collect_tuples(validation.benchmark_coverage(scored_df)) == [(1,)]


def test_model_level_benchmark_lowers_price_threshold_for_newer_cars(clean):
    assert get_flagged_ids(model_level_opportunities(clean)) == [7]


def test_market_reports(clean):
    assert collect_tuples(prices.median_price(clean)) == [(4500,)]
    assert collect_tuples(prices.damage_penalty(clean)) == [
        pytest.approx((16875, 4700, 72.148148))
    ]
    assert collect_tuples(prices.gearbox_premium(clean)) == [
        pytest.approx((31750, 3016.6667, 952.486188))
    ]
    speed_mix = inventory.inventory_speed_mix(clean).collect()
    assert [row[:2] for row in speed_mix] == [
        ("Fast Moving", 5),
        ("Normal", 4),
        ("Slow Moving", 3),
    ]


def test_combined_profile_matches_individual_reports(raw):
    reports = {
        name: report_df.first()
        for name, report_df in profiling.build_raw_reports(raw).items()
    }
    assert reports == {
        name: profiling.build_raw_report(raw, name).first() for name in reports
    }
    assert reports["raw_profile"][:4] == (24, 1, 0, 9999999999)
    assert [
        reports[f"invalid_{field}_count"][1] for field in ("price", "year", "power")
    ] == [5, 2, 3]
    assert reports["missing_categories"] == (24, 0, 1, 0, 1, 1, 1)
    assert reports["date_issue_counts"] == (24, 1, 1, 1, 3)


def test_profile_does_not_overflow_on_large_prices(spark):
    raw_df = make_raw_df(spark, [make_listing(price="9" * 16)] * 2000)
    assert profiling.build_raw_report(
        raw_df, "raw_profile"
    ).first().avg_price == pytest.approx(1e16)


def test_durations_count_calendar_days(spark):
    rows = [
        make_listing(datecreated="2016-03-01 23:00:00", lastseen="2016-03-01 01:00:00"),
        make_listing(datecreated="2016-03-01 23:59:00", lastseen="2016-03-02 00:01:00"),
    ]
    assert collect_tuples(
        get_valid_listings(make_raw_df(spark, rows)), "listing_days"
    ) == [(0,), (1,)]


def test_half_cents_round_up_in_benchmarks_only(spark):
    valid_df = get_valid_listings(
        make_raw_df(spark, [make_listing(price=1024.09), make_listing(price=1024.1)])
    )
    assert peer_price_percentiles(valid_df).first().model_price_median == Decimal(
        "1024.10"
    )
    assert collect_tuples(prices.median_price(valid_df)) == [(1024.095,)]


def test_flags_only_eligible_listings_strictly_below_lower_quartile(spark):
    ineligible_cases = [
        {"notrepaireddamage": "ja"},
        {"notrepaireddamage": None},
        {"kilometer": 150000},
    ]
    low_price_rows = [
        make_listing(price=1000, **overrides) for overrides in [{}, *ineligible_cases]
    ]
    assert get_flagged_ids(
        make_scored_df(spark, low_price_rows + [make_listing(price=2000)] * 20)
    ) == [1]


def test_standardising_spellings_matches_underpriced_listing_to_peer_group(spark):
    variant_row = make_listing(price=1000, brand="VW", model="Golf\t")
    clean_df = make_clean_df(
        spark, [variant_row, make_listing(), make_listing(), make_listing(model=None)]
    )
    assert get_flagged_ids(score_listings(clean_df)) == []
    standardised_df = standardise_model_spellings(clean_df)
    assert (standardised_df.columns, standardised_df.count()) == (clean_df.columns, 4)
    assert get_flagged_ids(score_listings(standardised_df)) == [1]


def test_dimension_deduplicates_colliding_composite_keys(spark):
    rows = [
        make_listing(brand="a | b", model="c"),
        make_listing(brand="a", model="b | c"),
    ]
    scored_df = make_scored_df(spark, rows)
    assert collect_tuples(brand_model_dimension(scored_df)) == [
        ("a | b | c", "a", "b | c")
    ]


def test_rankings_require_min_listing_count_and_break_ties_by_name(spark):
    model_counts = {"b": 100, "a": 100, "rare": 99}
    rows = [
        make_listing(model=model)
        for model, count in model_counts.items()
        for _ in range(count)
    ]
    ranking_df = inventory.slowest_models(get_valid_listings(make_raw_df(spark, rows)))
    assert [row.model for row in ranking_df.collect()] == ["a", "b"]


def test_ids_do_not_depend_on_input_order_or_partitions(spark, as_if_large):
    rows = [
        make_listing(kilometer=km, seller=seller)
        for km in (None, 1, 2)
        for seller in (None, "a")
    ]
    rows *= 3
    expected = collect_tuples(clean_listings(make_raw_df(spark, rows)))
    random.Random(1).shuffle(rows)
    assert (
        collect_tuples(clean_listings(make_raw_df(spark, rows).repartition(3)))
        == expected
    )
    assert [row[0] for row in expected] == list(range(1, 19))


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    listing = make_listing()
    duplicates_df = spark.range(8000, numPartitions=8).select(
        *(F.lit(listing[c]).alias(c) for c in listing)
    )
    partition_counts_df = (
        clean_listings(duplicates_df).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 2000


def test_custom_rules_apply_to_every_stage(raw):
    rules = Rules(
        crawl_final_day=date(2020, 1, 31),
        price_range=(1000, 9000),
        mileage_bands=Bands((100_000,), ("low", "high")),
        opportunity_min_year=2000,
    )
    clean_df = clean_listings(raw, rules)
    assert clean_df.count() == 9 == raw.count() - rejected_listings(raw, rules).count()
    assert clean_df.first().vehicle_age == 10
    assert len(get_flagged_ids(score_listings(clean_df, rules=rules))) == 3
    assert dashboard.pricing_matrix(clean_df, rules).columns[-2:] == [
        "price_low",
        "price_high",
    ]


def test_rules_from_toml_override_only_specified_keys():
    rules = Rules.from_toml("""
        crawl_final_day = 2020-01-31
        year_range = [1950, 2020]
        speed_bands = { edges = [15], labels = ["quick", "slow"] }
        translations.gearbox = { manuell = "Stick" }
        """)
    assert (rules.snapshot_year, rules.year_range, rules.slow_from_days) == (
        2020,
        (1950, 2020),
        15,
    )
    assert rules.translations == {
        **Rules().translations,
        "gearbox": {"manuell": "Stick"},
    }
    assert rules.price_range == Rules().price_range


def test_invalid_rules_raise_value_error():
    with pytest.raises(ValueError, match="price_range"):
        Rules(price_range=(10, 1))
    with pytest.raises(ValueError, match="one label more"):
        Bands((1, 2), ("a", "b"))
    with pytest.raises(ValueError, match="must rise"):
        Bands((2, 1), ("a", "b", "c"))


def test_conform_raw_normalises_column_types_order_and_case(spark):
    raw_df = make_raw_df(spark, [make_listing()])
    typed_df = raw_df.withColumns(
        {
            "price": F.lit(4200),
            "lastseen": F.col("lastseen").cast("timestamp_ntz"),
            "x": F.lit(0),
        }
    )
    reordered_df = typed_df.select(
        *(F.col(name).alias(name.upper()) for name in typed_df.columns[::-1])
    )
    valid_df = get_valid_listings(conform_raw(reordered_df))
    assert collect_tuples(valid_df, "price", "last_seen") == [
        (4200, datetime(2016, 3, 6))
    ]
    assert conform_raw(reordered_df).columns == raw_df.columns
