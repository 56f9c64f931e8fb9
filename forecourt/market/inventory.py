"""Inventory turnover reports. Sale dates are unknown, so days online is a proxy for liquidity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match
from forecourt.functions.listing import is_slow
from forecourt.functions.measures import (
    average_listing_days,
    average_mileage,
    average_price,
    total_listings,
)
from forecourt.functions.numbers import safe_percent
from forecourt.market.supply import stock_mix
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.quantiles import WEIGHT, build_histogram, summarise_histogram
from forecourt.operators.ranking import top_k
from forecourt.operators.rows import filter_not_null
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint


def inventory_speed_mix(listings: DataFrame) -> DataFrame:
    """Summarise inventory by speed segment (fast, normal, slow), largest segment first."""
    mix = stock_mix(
        listings, "inventory_speed_segment", average_price(), average_listing_days()
    )
    return mix.orderBy(F.desc("total_listings"), "inventory_speed_segment")


def inventory_risk_mix(listings: DataFrame) -> DataFrame:
    """Summarise inventory by holding-risk segment."""
    return stock_mix(
        listings, "inventory_risk_segment", average_price(), average_listing_days()
    )


def slowest_models(
    listings: DataFrame, k: int = 10, min_listings: int = 100
) -> DataFrame:
    """Return the ``k`` models with the highest mean days online, breaking ties by name.

    Models with fewer than ``min_listings`` listings are excluded.
    """
    return _models_by_duration(
        listings, F.desc("average_listing_days"), k, min_listings
    )


def fastest_models(
    listings: DataFrame, k: int = 10, min_listings: int = 100
) -> DataFrame:
    """Return the ``k`` models with the lowest mean days online, breaking ties by name.

    Models with fewer than ``min_listings`` listings are excluded.
    """
    return _models_by_duration(listings, F.asc("average_listing_days"), k, min_listings)


def liquidity_by_vehicle_type(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the mean days online and share of slow-moving listings per vehicle type."""
    slow_count = F.count_if(is_slow(rules))
    return listings.groupBy("vehicle_type").agg(
        total_listings(),
        average_listing_days(),
        slow_count.alias("slow_moving_count"),
        safe_percent(slow_count, F.count("*")).alias("slow_moving_share_percent"),
    )


def liquidity_by_price_position(
    scored: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise days online by each listing's price quartile within its peer group."""
    price = F.col("price")
    quartile = first_match(
        [
            (F.isnull("model_price_median"), "no benchmark"),
            (price < F.col("model_price_p25"), "below p25"),
            (price <= F.col("model_price_median"), "p25 to median"),
            (price <= F.col("model_price_p75"), "median to p75"),
        ],
        "above p75",
    ).alias("price_position")
    histogram = build_histogram(
        scored, [quartile], F.col("listing_days"), slow=F.count_if(is_slow(rules))
    )
    return summarise_histogram(checkpoint(histogram), ["price_position"]).select(
        "price_position",
        F.col(WEIGHT).alias("total_listings"),
        F.col("mean").alias("average_listing_days"),
        F.col("median").alias("median_listing_days"),
        safe_percent("slow", WEIGHT).alias("slow_moving_share_percent"),
    )


def listing_survival_curve(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each brand's Kaplan-Meier estimate of the share of listings online after n days.

    A listing seen on the crawl's final day is right-censored: its observed duration is only a lower
    bound. A simple mean treats it as ended and so underestimates the duration.
    """
    is_censored = F.to_date("last_seen") >= F.lit(rules.crawl_final_day)
    durations = grouped_summary(
        listings,
        ["brand", "listing_days"],
        ended=F.count_if(~is_censored),
        censored=F.count_if(is_censored),
    )
    # Each window partition has one row per distinct duration, regardless of the listing count.
    window = Window.partitionBy("brand")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        window.orderBy(F.desc("listing_days"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy("listing_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "brand",
        "listing_days",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def _models_by_duration(
    listings: DataFrame, order: Column, k: int, min_listings: int
) -> DataFrame:
    model_stats = (
        filter_not_null(listings, MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(
            total_listings(), average_listing_days(), average_price(), average_mileage()
        )
        .filter(F.col("total_listings") >= min_listings)
    )
    return top_k(model_stats, order, k, tie_break=MODEL_KEYS)
