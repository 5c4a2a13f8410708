"""Reverse geocoding against a table of known places, with no external service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.sphere import is_valid_coordinate, to_point
from signyard.functions.text import empty_as_null
from signyard.operators.groups import salted_lookup
from signyard.operators.proximity import find_nearest
from signyard.sources.workspace import materialize

SEARCH_RADIUS_M = 250.0


def nearest_place_ids(
    sites: DataFrame,
    places: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest in-range ``place_id`` and ``distance_m`` per distinct site position."""
    targets = places.filter(is_valid_coordinate()).select(
        F.col("place_id").alias("id"), to_point().alias("point"), *per
    )
    matches = find_nearest(sites.filter(is_valid_coordinate()), targets, radius_m, per)
    return matches.withColumnRenamed("id", "place_id")


def nearest_places(
    sites: DataFrame,
    places: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return ``nearest_place_ids`` enriched with each place's name, street, area and city."""
    details = places.select("place_id", "name", "street", "area", "city")
    matches = materialize(nearest_place_ids(sites, places, radius_m, per))
    return salted_lookup(matches, details, ["place_id"], ["lat", "lon"])


def gazetteer_address_table(
    sites: DataFrame, places: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Build a geocoder-compatible address table from the nearest known places."""
    parts = [F.concat(F.lit("Near "), empty_as_null("name"))]
    parts += [empty_as_null(part) for part in ("street", "area", "city")]
    formatted = empty_as_null(F.concat_ws(", ", *parts))
    return nearest_places(sites, places, radius_m).select(
        "lat", "lon", formatted.alias("formatted"), "city", "area", "street"
    )
