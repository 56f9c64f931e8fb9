"""Like-for-like price levels across regions and over time.

A raw median depends on the mix of cars listed. ``price_index`` controls for that mix: it is the
median of each listing's price as a percentage of its peer-group median, so 100 is the market level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listing import is_flagged
from forecourt.functions.numbers import cents, safe_percent
from forecourt.functions.times import week_start
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import join_on
from forecourt.operators.quantiles import (
    VALUE,
    WEIGHT,
    build_histogram,
    histogram_percentiles,
)
from forecourt.operators.rows import explode_rows, filter_not_null
from forecourt.quality.locations import with_postal_area
from forecourt.scratch import checkpoint


def regional_price_levels(scored: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Return price levels by region. Listings with no known region are grouped under null."""
    return price_levels(
        with_postal_area(scored, postal_areas, "region_name"), "region_name"
    )


def weekly_price_levels(scored: DataFrame) -> DataFrame:
    """Return price levels by listing creation week."""
    with_week = scored.withColumn("week_start", week_start("date_created"))
    return price_levels(with_week, "week_start").orderBy("week_start")


def price_levels(scored: DataFrame, key: str) -> DataFrame:
    """Return the listing count, flagged count, exact median price and price index per ``key``."""
    flagged_count = F.count_if(is_flagged())
    histogram = build_histogram(
        scored, [key, "model_price_median"], cents("price"), flagged=flagged_count
    )
    histogram = checkpoint(histogram)
    listing_counts = grouped_summary(
        histogram,
        [key],
        total_listings=F.sum(WEIGHT),
        underpriced_count=F.sum("flagged"),
    )

    measures = {
        "median_price": F.col(VALUE) / 100,
        "price_index": safe_percent(VALUE, cents("model_price_median")),
    }
    values = explode_rows(
        *({"measure": name, VALUE: value} for name, value in measures.items())
    )
    measure_histograms = filter_not_null(histogram.select(key, WEIGHT, values), [VALUE])
    medians = (
        histogram_percentiles(measure_histograms, [key, "measure"], {"median": 50})
        .groupBy(key)
        .pivot("measure", list(measures))
        .agg(F.max("median"))
    )
    return join_on(listing_counts, medians, [key], "inner", nulls_match=True)
