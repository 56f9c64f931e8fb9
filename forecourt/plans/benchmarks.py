"""Price benchmarks for groups of comparable cars.

All listings in a group are included, even damaged and high-mileage ones. There is no minimum
group size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import cents, to_money
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.quantiles import (
    TOTAL_WEIGHT,
    build_histogram,
    histogram_percentiles,
)
from forecourt.operators.rows import filter_not_null
from forecourt.schema import PEER_KEYS, QUARTILES
from forecourt.scratch import checkpoint

_APPROXIMATE_QUARTILES = {"approx_p25": 0.25, "approx_median": 0.5, "approx_p75": 0.75}


def price_counts(listings: DataFrame, keys: Sequence[str] = PEER_KEYS) -> DataFrame:
    """Return a histogram of prices in cents for each group with no null keys."""
    return build_histogram(filter_not_null(listings, keys), keys, cents("price"))


def compute_benchmarks_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float] = QUARTILES,
    *,
    size: str = "peer_group_size",
) -> DataFrame:
    """Compute group sizes and percentiles, rounded to the cent, from checkpointed price counts."""
    percentiles_in_cents = histogram_percentiles(counts, keys, percentiles)
    rounded_prices = (to_money(name).alias(name) for name in percentiles)
    return percentiles_in_cents.select(
        *keys, *rounded_prices, F.col(TOTAL_WEIGHT).alias(size)
    )


def peer_price_percentiles(
    listings: DataFrame, keys: Sequence[str] = PEER_KEYS
) -> DataFrame:
    """Return the exact price quartiles and size of each peer group."""
    return compute_benchmarks_from_counts(
        checkpoint(price_counts(listings, keys)), keys
    )


def approx_peer_percentiles(
    listings: DataFrame, keys: Sequence[str] = PEER_KEYS, rank_error: float = 0.001
) -> DataFrame:
    """Estimate price quartiles with a single shuffle of compact quantile sketches.

    Each estimate is a listed price whose rank is off by at most ``rank_error`` times the group size.
    """
    fractions = list(_APPROXIMATE_QUARTILES.values())
    group_stats = grouped_summary(
        filter_not_null(listings, keys),
        keys,
        peer_group_size=F.count("*"),
        estimates=F.percentile_approx(cents("price"), fractions, round(1 / rank_error)),
    )
    quartiles = (
        to_money(F.col("estimates")[index]).alias(name)
        for index, name in enumerate(_APPROXIMATE_QUARTILES)
    )
    return group_stats.select(*keys, "peer_group_size", *quartiles)
