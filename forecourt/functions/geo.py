"""Geospatial functions for coordinates in degrees, assuming a spherical earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.numbers import as_column, clamp

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column | str, longitude: Column | str) -> Column:
    """Return whether both coordinates are non-null and in range. Never null."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.coalesce(in_range, F.lit(False))


def grid_cell(degrees: Column | str, cell_degrees: float) -> Column:
    """Return the grid row or column index for a coordinate."""
    return F.floor(as_column(degrees) / cell_degrees).try_cast("int")


def great_circle_km(
    latitude: Column | str,
    longitude: Column | str,
    other_latitude: Column | str,
    other_longitude: Column | str,
) -> Column:
    """Return the great-circle distance between two points in km (haversine formula)."""
    sin_half_dlat = F.sin(
        F.radians(as_column(other_latitude) - as_column(latitude)) / 2
    )
    sin_half_dlon = F.sin(
        F.radians(as_column(other_longitude) - as_column(longitude)) / 2
    )
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    haversine = clamp(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon,
        0.0,
        1.0,
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))


def cartesian_km(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Return earth-centred x, y and z in km, avoiding special cases at the poles and date line."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )
