"""Find comparables for flagged listings by mileage and by geographic distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import has_valid_coordinates
from forecourt.functions.listing import is_flagged
from forecourt.functions.numbers import cents
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import assign_row_id, with_lag_lead
from forecourt.operators.quantiles import VALUE, build_histogram
from forecourt.operators.radius import totals_within_radius
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.rows import filter_not_null
from forecourt.rules import UNDAMAGED
from forecourt.schema import PEER_KEYS
from forecourt.scratch import checkpoint

_MILEAGE_KEYS = (*PEER_KEYS, "kilometer")
_LOCATION_KEYS = (*PEER_KEYS, "latitude", "longitude")


def nearest_comparables(scored: DataFrame, k: int = 5) -> DataFrame:
    """Return each flagged listing's ``k`` nearest undamaged peers by mileage, breaking ties by ID.

    Listings with the same peer group and mileage share their nearest neighbors, so these are found
    once per mileage. One extra is fetched because a listing may appear among its own neighbors.
    """
    undamaged = filter_not_null(
        scored.filter(F.col("damage_status") == UNDAMAGED), _MILEAGE_KEYS
    )
    groups = scored.filter(is_flagged()).select(*PEER_KEYS).distinct()
    nearest = _find_nearest_cars_by_mileage(
        lookup_join(undamaged, groups, PEER_KEYS, "semi"), k + 1
    )
    peers = F.filter("closest", lambda car: car["listing_id"] != F.col("listing_id"))
    return (
        lookup_join(scored.filter(is_flagged()), nearest, _MILEAGE_KEYS)
        .select(
            "listing_id",
            "price",
            F.posexplode(F.slice(peers, 1, k)).alias("index", "car"),
        )
        .select(
            "listing_id",
            (F.col("index") + 1).alias("comparable_rank"),
            "price",
            F.col("car.listing_id").alias("comparable_id"),
            F.col("car.price").alias("comparable_price"),
            "car.kilometer_gap",
        )
    )


def local_peer_prices(scored: DataFrame, radius_km: float = 50) -> DataFrame:
    """Compare each flagged listing that has valid coordinates to its peers within ``radius_km``."""
    geocoded = filter_not_null(scored, PEER_KEYS).filter(
        has_valid_coordinates("latitude", "longitude")
    )
    groups = geocoded.filter(is_flagged()).select(*PEER_KEYS).distinct()
    peers = lookup_join(geocoded, groups, PEER_KEYS, "semi")
    points = build_histogram(
        peers, _LOCATION_KEYS, cents("price"), flagged=F.count_if(is_flagged())
    )
    points = checkpoint(points)
    query_points = points.filter(F.col("flagged") > 0).select(*_LOCATION_KEYS, VALUE)
    radius_totals = totals_within_radius(points, query_points, PEER_KEYS, radius_km)

    # The totals include the listing itself, so subtract it.
    peer_count = F.col("near_weight") - 1
    peer_total_cents = F.col("near_value_sum") - F.col(VALUE)
    flagged = geocoded.filter(is_flagged()).withColumn(VALUE, cents("price"))
    return lookup_join(flagged, radius_totals, [*_LOCATION_KEYS, VALUE]).select(
        "listing_id",
        "price",
        peer_count.alias("local_peers"),
        (F.try_divide(peer_total_cents, peer_count) / 100).alias("local_average_price"),
        F.col("lower_weight").alias("cheaper_local_peers"),
    )


def _find_nearest_cars_by_mileage(cars: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest cars for each distinct mileage in a peer group, as ``closest``.

    Candidates are pruned, but the result is exact. Ties are broken by ID, so only the ``k`` lowest
    IDs per mileage can qualify. Each mileage has at least one car, so only the ``k - 1`` distinct
    mileages on either side need to be searched.
    """
    candidates = top_k_per_group(cars, _MILEAGE_KEYS, ["listing_id"], k, "place")
    car_list = F.collect_list(F.struct("kilometer", "listing_id", "price"))
    mileages = grouped_summary(candidates, _MILEAGE_KEYS, cars=car_list)
    mileages = assign_row_id(mileages, _MILEAGE_KEYS, "step")

    group = F.struct(*PEER_KEYS)
    offsets = {
        f"near_{i}": offset for i, offset in enumerate(range(1 - k, k)) if offset
    }
    mileages = with_lag_lead(
        mileages, "step", F.struct(group.alias("group"), "cars"), **offsets
    )
    neighbor_cars = (
        F.when(F.col(f"{name}.group") == group, F.col(f"{name}.cars")).otherwise(
            F.array()
        )
        for name in offsets
    )

    def add_mileage_gap(car: Column) -> Column:
        gap = F.abs(car["kilometer"].cast("bigint") - F.col("kilometer")).alias(
            "kilometer_gap"
        )
        return F.struct(
            gap, *(car[name].alias(name) for name in ("listing_id", "price"))
        )

    ranked = F.sort_array(
        F.transform(F.concat("cars", *neighbor_cars), add_mileage_gap)
    )
    return mileages.select(*_MILEAGE_KEYS, F.slice(ranked, 1, k).alias("closest"))
