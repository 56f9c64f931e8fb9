"""Summary statistics for sanity-checking the clean and opportunity tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import (
    average_listing_days,
    average_price,
    total_listings,
    underpriced_count,
)
from forecourt.functions.numbers import mean_money, safe_percent
from forecourt.operators.aggregates import global_summary
from forecourt.schema import PEER_KEYS


def clean_validation(listings: DataFrame) -> DataFrame:
    """Return the row count and the ranges of the columns validated during cleaning."""

    def min_max_aggs(column: str) -> dict[str, Column]:
        return {f"min_{column}": F.min(column), f"max_{column}": F.max(column)}

    return global_summary(
        listings,
        clean_total_rows=F.count("*"),
        **min_max_aggs("price"),
        avg_price=mean_money("price"),
        **min_max_aggs("registration_year"),
        **min_max_aggs("power_ps"),
        **min_max_aggs("vehicle_age"),
        **min_max_aggs("listing_days"),
        avg_listing_days=F.avg("listing_days"),
    )


def opportunity_by_flag(scored: DataFrame) -> DataFrame:
    """Return listing count, average price and average listing days by ``underpriced_flag``."""
    by_flag = scored.groupBy("underpriced_flag")
    return by_flag.agg(total_listings(), average_price(), average_listing_days())


def opportunity_totals(scored: DataFrame) -> DataFrame:
    """Return total and flagged listing counts, with averages computed over all listings."""
    row_count = F.count("*").alias("total_clean_rows")
    return scored.agg(
        row_count, underpriced_count(), average_price(), average_listing_days()
    )


def underpriced_share(scored: DataFrame) -> DataFrame:
    """Return flagged listings as a percentage of all listings, with or without a benchmark."""
    share = safe_percent("underpriced_count", "total_clean_rows").alias(
        "underpriced_share_percent"
    )
    return opportunity_totals(scored).select(
        "total_clean_rows", "underpriced_count", share
    )


def benchmark_coverage(scored: DataFrame) -> DataFrame:
    """Count the listings with no peer group benchmark."""
    unmatched_count = F.count_if(F.isnull("model_price_median"))
    return global_summary(scored, listings_without_percentile_benchmark=unmatched_count)


def expected_benchmark_coverage(
    listings: DataFrame, keys: Sequence[str] = PEER_KEYS
) -> DataFrame:
    """Compute ``benchmark_coverage`` without scoring the listings.

    A listing counts towards its own peer group, so it lacks a benchmark only if a key is null.
    """
    unmatched_count = F.count_if(reduce(or_, map(F.isnull, keys)))
    return global_summary(
        listings, listings_without_percentile_benchmark=unmatched_count
    )
