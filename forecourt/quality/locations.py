"""Validate listing coordinates against the postal area lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import great_circle_km, has_valid_coordinates
from forecourt.functions.labels import first_match
from forecourt.operators.joins import lookup_join


def with_postal_area(
    listings: DataFrame, postal_areas: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from ``postal_areas``, matching only zero-padded five-digit postal codes."""
    join_key = F.col("postal_code").try_cast("int")
    valid_areas = postal_areas.filter(
        F.format_string("%05d", join_key) == F.col("postal_code")
    )
    area_lookup = valid_areas.select(join_key.alias("postal_code"), *columns)
    return lookup_join(listings, area_lookup, ["postal_code"])


def location_quality(
    clean: DataFrame, postal_areas: DataFrame, tolerance_km: float = 25
) -> DataFrame:
    """Resolve each listing's map coordinates and record the outcome in ``location_status``.

    The listing's coordinates are kept if they are within ``tolerance_km`` of its postal area's
    centre (``confirmed``) or no centre is known (``unchecked``). The centre replaces missing or
    invalid coordinates (``filled``) and those outside the tolerance (``moved``). If neither
    location is usable, the status is ``unlocated``.
    """
    coord_cols = ("latitude", "longitude")
    centre_cols = ("centre_latitude", "centre_longitude")
    has_coords = has_valid_coordinates(*coord_cols)
    has_centre = has_valid_coordinates(*centre_cols)
    status = first_match(
        [
            (~has_centre & has_coords, "unchecked"),
            (~has_centre, "unlocated"),
            (~has_coords, "filled"),
            (great_circle_km(*coord_cols, *centre_cols) <= tolerance_km, "confirmed"),
        ],
        "moved",
    )
    classified = with_postal_area(clean, postal_areas, *centre_cols).withColumn(
        "location_status", status
    )

    keep_coords = F.col("location_status").isin("unchecked", "confirmed")
    map_cols = (
        F.when(keep_coords, F.col(coord))
        .when(has_centre, F.col(centre))
        .alias(f"map_{coord}")
        for coord, centre in zip(coord_cols, centre_cols, strict=True)
    )
    return classified.select("listing_id", "location_status", *map_cols)
