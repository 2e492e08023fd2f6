"""Coordinates, grid cells and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_METRES = 6_371_000
MAP_CELLS_PER_DEGREE = 500
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and not the (0, 0) placeholder."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def map_cell() -> list[Column]:
    """Bin valid coordinates into ``cell_y`` and ``cell_x``. Cells are about 220 metres high."""
    return [
        floor(col(coordinate_col) * float(MAP_CELLS_PER_DEGREE))
        .try_cast("int")
        .alias(name)
        for name, coordinate_col in (("cell_y", "latitude"), ("cell_x", "longitude"))
    ]


def position() -> dict[str, Column]:
    """Convert valid coordinates to Earth-centred Cartesian ``x``, ``y`` and ``z``, in metres.

    A grid in these coordinates has a uniform cell size and needs no special cases at the poles
    or the antimeridian.
    """
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    return {
        "x": EARTH_RADIUS_METRES * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_METRES * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_METRES * sin(lat_rad),
    }


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def great_circle_metres(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(latitude_b - latitude_a) / 2), 2)
    lon_term = F.pow(sin(radians(longitude_b - longitude_a) / 2), 2)
    haversine = (
        lat_term + cos(radians(latitude_a)) * cos(radians(latitude_b)) * lon_term
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))
