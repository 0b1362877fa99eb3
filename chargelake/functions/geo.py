"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are non-null, in range and not the (0, 0) placeholder. Never null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def haversine_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def to_cartesian_metres(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the poles and the date line."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the equivalent straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_metres / (2 * EARTH_RADIUS_M))
