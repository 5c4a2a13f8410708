"""Spherical geometry on 3D Cartesian points, avoiding edge cases at the antimeridian and poles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from signyard.functions import ColumnOrName

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether latitude is in [-90, 90] and longitude is in [-180, 180]; never null."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def has_coordinates(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether both coordinates are present, treating (0, 0) as missing; never null."""
    return F.coalesce(F.abs(lat) + F.abs(lon) > 0, F.lit(False))


def to_point(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert latitude and longitude to an Earth-centred (x, y, z) struct in metres."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def great_circle_distance(a: str, b: str) -> Column:
    """Return the great-circle distance in metres between two point columns."""
    return _chord_to_arc(
        " + ".join(f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in AXES)
    )


def min_box_distance(min_a: str, max_a: str, min_b: str, max_b: str) -> Column:
    """Return a lower bound on the great-circle distance in metres between two bounding boxes."""
    squared_gaps = (
        f"pow(greatest({min_a}.{axis} - {max_b}.{axis}, {min_b}.{axis} - {max_a}.{axis}, 0D), 2)"
        for axis in AXES
    )
    return _chord_to_arc(" + ".join(squared_gaps))


def _chord_to_arc(squared_chord: str) -> Column:
    diameter = 2 * EARTH_RADIUS_M
    return F.expr(f"{diameter}D * asin(least(sqrt({squared_chord}) / {diameter}D, 1D))")


def to_grid_cube(point: str, side_m: float) -> Column:
    """Return the grid cube containing a point, as a struct of three integer indices."""
    indices = (f"floor({point}.{axis} / {side_m}D) AS {axis}" for axis in AXES)
    return F.expr(f"struct({', '.join(indices)})")


def cube_index_range(point: str, axis: str, side_m: float, radius_m: float) -> Column:
    """Return the cube indices along one axis that lie within ``radius_m`` of a point."""
    padded_radius = math.ceil(radius_m * 1000 + 1) / 1000
    low, high = (
        f"floor(({point}.{axis} {sign} {padded_radius}D) / {side_m}D)" for sign in "-+"
    )
    return F.expr(f"sequence({low}, {high})")
