"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return true for valid coordinates, false if either is NaN or out of range, otherwise null."""
    return column(latitude).between(-90, 90) & column(longitude).between(-180, 180)


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(column(other_latitude) - column(latitude)) / 2)
    sin_half_dlon = F.sin(F.radians(column(other_longitude) - column(longitude)) / 2)
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Return Earth-centered `x`, `y` and `z`, avoiding edge cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat_rad)
    return {
        "x": axis_distance * F.cos(lon_rad),
        "y": axis_distance * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
