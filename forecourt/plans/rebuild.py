"""The whole batch job: profile, clean, benchmark, score, report and validate."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listing import is_flagged
from forecourt.functions.numbers import total_money
from forecourt.market import inventory, prices, supply
from forecourt.operators.aggregates import global_summary
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.cleaning import clean_listings
from forecourt.plans.warehouse import (
    BENCHMARK_TABLE,
    CLEAN_TABLE,
    OPPORTUNITY_TABLE,
    Warehouse,
)
from forecourt.quality import profiling, validation
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.inputs import conform_raw

logger = logging.getLogger(__name__)

CLEAN_TABLE_REPORTS = (
    validation.clean_validation,
    supply.market_overview,
    prices.median_price,
    supply.top_brands,
    supply.top_models,
    prices.price_by_age,
    prices.price_by_mileage_band,
    prices.damage_penalty,
    prices.gearbox_premium,
    inventory.inventory_speed_mix,
    inventory.slowest_models,
    inventory.fastest_models,
)
OPPORTUNITY_TABLE_REPORTS = (
    validation.opportunity_by_flag,
    validation.opportunity_totals,
    validation.benchmark_coverage,
)

# Reports end in tiny stages, so they run a few at a time while the next table is being built.
_MAX_CONCURRENT_REPORTS = 6


def rebuild_market_tables(
    raw: DataFrame, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the three market tables under ``location`` and describe them as read back.

    Reports are stored under ``<location>/reports``. Every table is replaced all at once, after its
    key has been checked, so the job can simply be run again after a stop at any point.
    """
    raw = conform_raw(raw)
    warehouse = Warehouse(raw.sparkSession, location, rules)

    def deliver(name: str, report: DataFrame) -> None:
        warehouse.report(name).replace(report)
        logger.info("Delivered %s", name)

    @inheritable_thread_target(raw.sparkSession)
    def profile() -> None:
        for name, report in profiling.build_raw_reports(raw, rules).items():
            deliver(name, report)

    @inheritable_thread_target(raw.sparkSession)
    def report_on(table: DataFrame, report: Callable[[DataFrame], DataFrame]) -> None:
        deliver(report.__name__, report(table))

    with ThreadPoolExecutor(_MAX_CONCURRENT_REPORTS) as pool:
        reports = [pool.submit(profile)]

        logger.info("Building %s", CLEAN_TABLE)
        numbered = clean_listings(raw, rules)
        clean = warehouse.write_clean(numbered)
        reports += [
            pool.submit(report_on, clean, report) for report in CLEAN_TABLE_REPORTS
        ]

        logger.info("Building %s and %s", BENCHMARK_TABLE, OPPORTUNITY_TABLE)
        benchmarks = warehouse.write_benchmarks(
            peer_price_percentiles(clean, rules.peer_keys)
        )
        scored = warehouse.write_opportunities(numbered, benchmarks)
        reports += [
            pool.submit(report_on, scored, report)
            for report in OPPORTUNITY_TABLE_REPORTS
        ]

        for delivery in reports:
            delivery.result()
    return describe_market_tables(warehouse)


def describe_market_tables(warehouse: Warehouse) -> DataFrame:
    """Give counts and checksums by which the three stored tables can be reconciled."""
    rows = F.count("*")
    not_applicable = F.lit(None).cast("bigint")

    def describe(
        name: str, key: Column, covered: Column, price: str, flagged: Column
    ) -> DataFrame:
        table = warehouse.table(name).read()
        totals = global_summary(
            table,
            total_rows=rows,
            listings_covered=F.coalesce(covered, F.lit(0)),
            price_checksum=total_money(price),
            underpriced_count=flagged,
        )
        distinct_keys = table.agg(F.count_distinct(key)).scalar().alias("distinct_keys")
        return totals.select(
            F.lit(name).alias("table_name"),
            "total_rows",
            distinct_keys,
            *totals.columns[1:]
        )

    listing_id = F.col("listing_id")
    peer_key = F.struct(*warehouse.rules.peer_keys)
    peers = F.sum("peer_group_size")
    descriptions = [
        describe(CLEAN_TABLE, listing_id, rows, "price", not_applicable),
        describe(
            BENCHMARK_TABLE, peer_key, peers, "model_price_median", not_applicable
        ),
        describe(
            OPPORTUNITY_TABLE, listing_id, rows, "price", F.count_if(is_flagged())
        ),
    ]
    return reduce(DataFrame.unionByName, descriptions)
