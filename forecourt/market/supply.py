"""Market supply metrics. Brand and model matching is exact and case-sensitive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import (
    average_listing_days,
    average_mileage,
    average_price,
    total_listings,
)
from forecourt.functions.numbers import cents
from forecourt.operators.aggregates import grouped_summary, share_of_total
from forecourt.operators.ranking import top_k
from forecourt.operators.rows import explode_rows, filter_not_null
from forecourt.schema import MODEL_KEYS


def market_overview(listings: DataFrame) -> DataFrame:
    """Return the listing count and the mean price, mileage, age and listing duration."""
    average_age = F.avg("vehicle_age").alias("average_vehicle_age")
    return listings.agg(
        total_listings(),
        average_price(),
        average_mileage(),
        average_age,
        average_listing_days(),
    )


def top_brands(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by listing count, breaking ties by name."""
    return _top_by_listing_count(listings, ("brand",), k)


def top_models(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brand-model pairs by listing count, breaking ties by name."""
    return _top_by_listing_count(listings, MODEL_KEYS, k)


def stock_mix(listings: DataFrame, group_col: str, *measures: Column) -> DataFrame:
    """Return the listing count, share and ``measures`` for each band or segment."""
    summary = listings.groupBy(group_col).agg(total_listings(), *measures)
    return share_of_total(
        summary, "total_listings", "listing_share_percent", fixed_set=True
    )


def brand_market_share(listings: DataFrame) -> DataFrame:
    """Return each brand's share of the listings with a non-null brand."""
    brand_counts = (
        filter_not_null(listings, ["brand"]).groupBy("brand").agg(total_listings())
    )
    return share_of_total(
        brand_counts, "total_listings", "listing_share_percent", fixed_set=False
    )


def listing_segments(listings: DataFrame) -> DataFrame:
    """Return the count and mean price by mileage, power, inventory speed and risk segment."""
    segments = listings.groupBy(
        "mileage_band",
        "mileage_band_sort",
        "power_band",
        "inventory_speed_segment",
        "inventory_risk_segment",
    )
    return segments.agg(total_listings(), average_price())


def daily_active_stock(listings: DataFrame) -> DataFrame:
    """Return each brand's new, ended and active listing counts for every day its stock changed.

    A listing is active from its creation date to its last-seen date, inclusive. Each listing is
    exploded into two events rather than one row per day, and stock is a running total per brand.
    """
    price_cents = cents("price")

    def build_event(timestamp_col: str, new: int, ended: int) -> dict[str, object]:
        return {"stock_date": F.to_date(timestamp_col), "new": new, "ended": ended}

    events = listings.select(
        "brand",
        price_cents.alias("cents"),
        explode_rows(build_event("date_created", 1, 0), build_event("last_seen", 0, 1)),
    )
    daily_totals = grouped_summary(
        events,
        ["brand", "stock_date"],
        new_listings=F.sum("new"),
        ended_listings=F.sum("ended"),
        new_cents=F.sum(F.col("new") * F.col("cents")),
        ended_cents=F.sum(F.col("ended") * F.col("cents")),
    )

    def sum_active(metric: str) -> Column:
        new = F.col(f"new_{metric}")
        ended = F.col(f"ended_{metric}")
        return (
            F.sum(new - ended).over(Window.partitionBy("brand").orderBy("stock_date"))
            + ended
        )

    return daily_totals.select(
        "brand",
        "stock_date",
        "new_listings",
        "ended_listings",
        sum_active("listings").alias("active_listings"),
        (sum_active("cents") / sum_active("listings") / 100).alias(
            "average_active_price"
        ),
    )


def _top_by_listing_count(
    listings: DataFrame, keys: tuple[str, ...], k: int
) -> DataFrame:
    grouped = filter_not_null(listings, keys).groupBy(*keys)
    summary = grouped.agg(total_listings(), average_price(), average_listing_days())
    return top_k(summary, F.desc("total_listings"), k, tie_break=keys)
