"""Geospatial helpers based on Earth-centred Cartesian coordinates.

Cartesian coordinates need no special handling at the antimeridian or the poles, and the chord
length between two points increases monotonically with their great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert coordinates to Earth-centred ``x``, ``y`` and ``z`` columns, in metres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_M,
        "y": F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_M,
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def distance_to_chord_threshold(distance_m: float) -> float:
    """Return the chord length below which a distance rounds to at most ``distance_m`` metres."""
    return 2 * EARTH_RADIUS_M * math.sin((distance_m + 0.5) / (2 * EARTH_RADIUS_M))


def length(dx: Column, dy: Column, dz: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def chord_to_distance_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return F.floor(F.asin(F.least(chord / diameter, F.lit(1.0))) * diameter + 0.5)
