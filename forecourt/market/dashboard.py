"""Pre-aggregated tables that a dashboard can display directly."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listing import is_flagged, is_slow
from forecourt.functions.measures import total_listings
from forecourt.functions.numbers import cents, mean_money
from forecourt.operators.quantiles import WEIGHT, build_histogram, summarise_histogram
from forecourt.operators.rows import filter_not_null
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint

DASHBOARD_FILTERS = ("brand", "fuel_type", "gearbox", "mileage_band")


def pricing_matrix(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot mean price to one row per model and one column per mileage band; null if empty."""
    price_cols = (
        mean_money(F.when(F.col("mileage_band") == band, F.col("price"))).alias(
            _price_column(band)
        )
        for band in rules.mileage_bands.labels
    )
    return (
        filter_not_null(listings, MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(total_listings(), *price_cols)
    )


def dashboard_measure_cube(
    scored: DataFrame,
    dimensions: Sequence[str] = DASHBOARD_FILTERS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Precompute the measures, including the exact median, as a cube over ``dimensions``.

    A rolled-up dimension is null and has its bit set in ``totalled_mask``, with the first dimension
    as the most significant bit; this distinguishes "brand is null" from "all brands". Listings are
    pre-aggregated into a price histogram before being exploded into the cube, and only the exploded
    rows near a median are shuffled.
    """
    aggregates = {
        "days": F.sum("listing_days"),
        "underpriced_count": F.count_if(is_flagged()),
        "slow_moving_count": F.count_if(is_slow(rules)),
    }
    histogram = checkpoint(
        build_histogram(scored, dimensions, cents("price"), **aggregates)
    )
    masks = F.explode(F.lit(list(range(2 ** len(dimensions)))))
    masked_dimensions = {
        name: F.when(F.getbit("totalled_mask", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    cube = histogram.withColumn("totalled_mask", masks).withColumns(masked_dimensions)
    keys = ["totalled_mask", *dimensions]
    return summarise_histogram(cube, keys).select(
        *keys,
        F.col(WEIGHT).alias("total_listings"),
        (F.col("mean") / 100).alias("average_price"),
        (F.col("median") / 100).alias("median_price"),
        (F.col("days") / F.col(WEIGHT)).alias("average_listing_days"),
        "underpriced_count",
        "slow_moving_count",
    )


def _price_column(band: str) -> str:
    words = re.findall(r"[a-z0-9]+", band.lower().replace("+", " plus"))
    return "_".join(["price", *words])
