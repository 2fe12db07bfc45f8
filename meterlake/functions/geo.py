"""Geospatial helpers for coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, cos, lit, radians, sin, struct

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return coalesce(lat.between(-90, 90) & lon.between(-180, 180), lit(False))


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert to Earth-centred Cartesian coordinates in metres, avoiding edge cases at the poles and the date line."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *[
            (component * EARTH_RADIUS_M).alias(axis)
            for component, axis in zip(unit_vector, AXES)
        ]
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two Cartesian points."""
    return sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES)


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
