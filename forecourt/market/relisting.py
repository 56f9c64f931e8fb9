"""Detect relisted vehicles to measure their total time on the market.

Two listings match if they agree on all ``SAME_CAR_KEYS``, their prices are within tolerance, and
neither started more than a few days after the other ended. A vehicle is a connected component of
matching listings.

Matching pairs are never materialised, since they grow quadratically with group size. Instead:

1. Bucket prices into bands narrow enough that any two prices in a band are within tolerance. Within
   a band only time matters, so overlapping intervals merge into chains in one ordered pass.
2. Overlapping listings are both active on the later start day. On each start day, compare the
   maximum active price in each band with the minimum in the next non-empty band. If two listings in
   different bands are within tolerance, so are all adjacent pairs between them.
3. Run connected components on this small set of edges between chains to identify the vehicles.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import cents
from forecourt.functions.times import day_number
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.components import label_components
from forecourt.operators.intervals import assign_island_ids
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import filter_not_null
from forecourt.schema import PEER_KEYS
from forecourt.scratch import checkpoint

SAME_CAR_KEYS = (
    *PEER_KEYS,
    "registration_month",
    "power_ps",
    "kilometer",
    "postal_code",
)

_BAND_KEYS = (*SAME_CAR_KEYS, "band")


def relisted_vehicle_groups(
    clean: DataFrame, min_price_percent: int = 90, max_gap_days: int = 7
) -> DataFrame:
    """Return each listing's ``vehicle_id`` (the vehicle's lowest listing ID) and vehicle totals.

    Two prices are within tolerance if the lower is at least ``min_price_percent`` of the higher.
    """
    if not 0 < min_price_percent < 100:
        raise ValueError("min_price_percent must lie between 0 and 100")
    # Narrow the bands slightly so rounding cannot put out-of-tolerance prices in the same band.
    band_width = 0.99 * math.log(100 / min_price_percent)
    listings = clean.withColumns(
        {
            "band": F.floor(F.log("price") / band_width),
            "first_day": day_number("date_created"),
            "open_until": day_number("last_seen") + max_gap_days,
        }
    )

    spans = checkpoint(_build_span_chains(_filter_duplicate_candidates(listings)))
    spans = label_components(
        spans, "chain", _link_chains(spans, min_price_percent), "vehicle_id"
    )
    relisted_vehicles = grouped_summary(
        spans,
        ["vehicle_id"],
        vehicle_listings=F.sum("listings"),
        days_on_market=F.max("open_until") - max_gap_days - F.min("first_day"),
    ).filter(F.col("vehicle_listings") > 1)

    # Listings with the same keys, price band and start day always belong to the same vehicle.
    join_keys = [*_BAND_KEYS, "first_day"]
    lookup = (
        spans.select(*join_keys, "vehicle_id")
        .join(relisted_vehicles, "vehicle_id")
        .distinct()
    )
    return lookup_join(listings, lookup, join_keys).select(
        "listing_id",
        "listing_days",
        F.coalesce("vehicle_id", "listing_id").alias("vehicle_id"),
        F.coalesce("vehicle_listings", F.lit(1)).alias("vehicle_listings"),
        F.coalesce("days_on_market", "listing_days").alias("days_on_market"),
    )


def _filter_duplicate_candidates(listings: DataFrame) -> DataFrame:
    """Filter out most listings with unique keys, shuffling only a hash of the keys.

    Hash collisions are harmless: they only keep a unique listing as a candidate.
    """
    hashed = filter_not_null(listings, SAME_CAR_KEYS).withColumn(
        "hash", F.xxhash64(*SAME_CAR_KEYS)
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return lookup_join(hashed, duplicate_hashes, ["hash"], "semi")


def _build_span_chains(listings: DataFrame) -> DataFrame:
    """Aggregate listings into distinct date spans and group overlapping spans into chains.

    Each chain is labelled with its lowest listing ID. A band has at most one span per pair of
    calendar days, regardless of its listing count.
    """
    spans = grouped_summary(
        listings,
        [*_BAND_KEYS, "first_day", "open_until"],
        listings=F.count("*"),
        lowest_id=F.min("listing_id"),
        cheapest=F.min(cents("price")),
        dearest=F.max(cents("price")),
    )
    islands = assign_island_ids(
        spans, _BAND_KEYS, F.col("first_day"), F.col("open_until"), "island"
    )
    chain_id = F.min("lowest_id").over(Window.partitionBy(*_BAND_KEYS, "island"))
    return islands.withColumn("chain", chain_id).drop("island", "lowest_id")


def _link_chains(spans: DataFrame, min_price_percent: int) -> DataFrame:
    """Return edges between chains in different bands with same-day prices within tolerance.

    Start days per key are bounded by the date range, and bands per day by the valid price range.
    """
    start_days = grouped_summary(
        spans,
        SAME_CAR_KEYS,
        start_days=F.collect_set("first_day"),
        several_bands=F.min("band") < F.max("band"),
    ).filter("several_bands")
    span_bounds = (F.col("first_day"), F.col("open_until"))
    active_days = F.filter("start_days", lambda day: day.between(*span_bounds))
    daily_prices = grouped_summary(
        lookup_join(spans, start_days, SAME_CAR_KEYS, "inner").withColumn(
            "day", F.explode(active_days)
        ),
        [*_BAND_KEYS, "day"],
        chain=F.min("chain"),
        cheapest=F.min("cheapest"),
        dearest=F.max("dearest"),
    )
    band_window = Window.partitionBy(*SAME_CAR_KEYS, "day").orderBy("band")
    return (
        daily_prices.withColumn(
            "below", F.lag(F.struct("chain", "dearest")).over(band_window)
        )
        .filter(F.col("below.dearest") * 100 >= F.col("cheapest") * min_price_percent)
        .select("chain", F.col("below.chain").alias("cheaper_chain"))
    )
