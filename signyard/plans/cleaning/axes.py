"""Detect uploads with swapped latitude and longitude.

Swapped coordinates pass validation but place entire files on another continent. Real sites are near
known places, so each position is matched against a gazetteer in both coordinate orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.sphere import has_coordinates
from signyard.operators.groups import salted_lookup
from signyard.plans.addresses.gazetteer import SEARCH_RADIUS_M, nearest_place_ids
from signyard.plans.addresses.replies import POINT_COLUMNS
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.plans.cleaning.steps import read_position
from signyard.sources.workspace import materialize


def match_coordinate_orders(
    raw_df: DataFrame,
    places: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each raw row's coordinates with ``fits_as_read`` and ``fits_swapped`` match flags."""
    positions = materialize(
        read_position(raw_df, rules).select("upload_id", "row_id", *POINT_COLUMNS)
    )
    both_orders = F.expr(
        "stack(2, false, lat, lon, true, lon, lat) AS (swapped, lat, lon)"
    )
    matches = nearest_place_ids(
        positions.filter(has_coordinates()).select(both_orders), places, radius_m
    )
    # A match at (lat, lon) sets fits_as_read for that point and fits_swapped for (lon, lat).
    match_flags = (
        matches.select(both_orders)
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.expr("max(NOT swapped) AS fits_as_read"),
            F.expr("max(swapped) AS fits_swapped"),
        )
    )
    return salted_lookup(positions, match_flags, POINT_COLUMNS, ["row_id"]).fillna(
        False
    )


def classify_coordinate_order(match_results: DataFrame) -> DataFrame:
    """Count matches in each order per upload and classify it as 'ok', 'swapped' or 'unknown'."""
    match_counts = match_results.groupBy("upload_id").agg(
        F.count_if(has_coordinates()).alias("positioned"),
        F.count_if("fits_as_read").alias("near_as_read"),
        F.count_if("fits_swapped").alias("near_swapped"),
    )
    classification = (
        F.when(F.expr("near_swapped > near_as_read"), "swapped")
        .when(F.expr("near_swapped < near_as_read"), "ok")
        .otherwise("unknown")
    )
    return match_counts.withColumn("verdict", classification)


def correct_swapped_coordinates(match_results: DataFrame) -> DataFrame:
    """Return corrected coordinates for rows in swapped uploads, excluding rows that already match.

    A correction is ``confirmed`` if that row's corrected coordinates are near a known place.
    """
    match_results = materialize(match_results.filter(has_coordinates()))
    swapped_uploads = classify_coordinate_order(match_results).filter(
        "verdict = 'swapped'"
    )
    unmatched_df = match_results.filter("NOT fits_as_read")
    return salted_lookup(
        unmatched_df, swapped_uploads, ["upload_id"], ["row_id"], "left_semi"
    ).selectExpr(
        "row_id", "upload_id", "lon AS lat", "lat AS lon", "fits_swapped AS confirmed"
    )
