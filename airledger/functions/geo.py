"""Geometry on a spherical Earth. Unit vectors avoid special cases at the antimeridian and the poles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that coordinates are in range and are not (0, 0), which devices send when they have no GPS fix."""
    return expr(
        f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180 "
        f"AND ({latitude} != 0 OR {longitude} != 0)"
    )


def unit_vector(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert coordinates in degrees to an (x, y, z) struct on the unit sphere."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return expr(
        f"struct(cos({lat_rad}) * cos({lon_rad}) AS x, cos({lat_rad}) * sin({lon_rad}) AS y, sin({lat_rad}) AS z)"
    )


def vector_to_latitude(vector: str) -> Column:
    """Return a vector's latitude in degrees. The vector need not be normalized."""
    return expr(f"degrees(atan2({vector}.z, hypot({vector}.x, {vector}.y)))")


def vector_to_longitude(vector: str) -> Column:
    """Return a vector's longitude in degrees, in the range (-180, 180]. The vector need not be normalized."""
    return expr(f"coalesce(nullif(degrees(atan2({vector}.y, {vector}.x)), -180), 180)")


def grid_cell_indexes(vector: str, cell_size: float) -> list[Column]:
    """Return the x, y and z indexes of the cubic grid cell containing a unit vector."""
    return [floor(col(f"{vector}.{axis}") / cell_size) for axis in AXES]


def squared_chord_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two unit vectors."""
    x, y, z = (F.pow(left[axis] - right[axis], 2) for axis in AXES)
    return x + y + z


def distance_m(left: str, right: str) -> Column:
    """Return the great-circle distance in meters between unit vectors, accurate for nearby and antipodal points."""
    diff_norm_sq, sum_norm_sq = (
        " + ".join(f"pow({left}.{axis} {sign} {right}.{axis}, 2)" for axis in AXES)
        for sign in "-+"
    )
    return expr(f"atan2(sqrt({diff_norm_sq}), sqrt({sum_norm_sq}))") * (
        2 * EARTH_RADIUS_M
    )


def meters_to_chord(meters: float) -> float:
    """Convert a great-circle distance in meters to a chord length on the unit sphere."""
    return 2 * math.sin(min(meters / EARTH_RADIUS_M, math.pi) / 2)
