"""Geospatial helpers for a spherical Earth.

Positions are Earth-centred Cartesian coordinates `x`, `y`, `z` in kilometres. Chord length
increases monotonically with great-circle distance, so proximity searches need no per-pair
trigonometry and no special cases for the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, regexp_extract, sin

from carelens.functions.measures import COMPARISON_DECIMALS

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# A point in well-known text (WKT): longitude, then latitude.
POINT_PATTERN = r"^POINT \((-?\d++(?:\.\d++)?) (-?\d++(?:\.\d++)?)\)\z"


def longitude(geocode: Column) -> Column:
    """Extract the longitude from a WKT point; null if it is malformed."""
    return regexp_extract(geocode, POINT_PATTERN, 1).try_cast("double")


def latitude(geocode: Column) -> Column:
    """Extract the latitude from a WKT point; null if it is malformed."""
    return regexp_extract(geocode, POINT_PATTERN, 2).try_cast("double")


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Check whether coordinates are in range and not (0, 0), which geocoders return on failure."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))


def position(lon: Column, lat: Column) -> list[Column]:
    """Convert coordinates in degrees to Cartesian `x`, `y` and `z` columns."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_KM
    return [
        (axis_distance * cos(radians(lon))).alias("x"),
        (axis_distance * sin(radians(lon))).alias("y"),
        (sin(radians(lat)) * EARTH_RADIUS_KM).alias("z"),
    ]


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance in kilometres."""
    diameter = 2 * EARTH_RADIUS_KM
    return asin(least(chord_km / diameter, lit(1.0))) * diameter


def max_chord_length(distance_km: float) -> float:
    """Return the chord length below which great-circle distance rounds to at most `distance_km`."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(
        (distance_km + 0.5 * 10**-COMPARISON_DECIMALS) / diameter
    )
