"""Spatial duplicate detection: nearby inventory rows of the same format are one installation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.sphere import (
    to_grid_cube,
    has_coordinates,
    is_valid_coordinate,
    great_circle_distance,
    to_point,
)
from signyard.operators.groups import salted_lookup
from signyard.operators.proximity import cluster_by_distance, with_nearby_cubes
from signyard.plans.listings.categories import format_key
from signyard.sources.workspace import materialize

SAME_SITE_RADIUS_M = 25.0
# Target bundles per tile (salt bucket). Spreads the join for dense grid cells across tasks.
BUNDLES_PER_TILE = 256


def _is_comparable() -> Column:
    return is_valid_coordinate() & has_coordinates() & (format_key() != "")


def _select_comparable_sites(inventory: DataFrame, *columns: str) -> DataFrame:
    return inventory.filter(_is_comparable()).select(
        F.col("row_id").alias("id"),
        format_key().alias("format_key"),
        to_point().alias("point"),
        *columns,
    )


def near_duplicates(
    inventory: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Find pairs of nearby rows with the same format, from different sheets, with no shared id.

    Blocking avoids comparing large groups of rows that cannot match: co-located rows from one
    sheet, or one id repeated across many sheets. Within a small grid cell, each sheet's rows form a
    block (``bundle``), and sheets whose rows there all have the same id share one. Only distinct
    bundles are joined, so the cost scales with the number of pairs found.
    """
    cell_size_m = radius_m / 2
    sheet_cell_keys = ["format_key", "home", "sheet_id"]
    comparable_sites = _select_comparable_sites(inventory, "sheet_id", "billboard_id")
    sites_with_cell = comparable_sites.withColumn(
        "home", to_grid_cube("point", cell_size_m)
    )
    has_single_id = (
        "count(billboard_id) = count(*) AND min(billboard_id) = max(billboard_id)"
    )
    bundle_names = sites_with_cell.groupBy(*sheet_cell_keys).agg(
        F.expr(
            f"if({has_single_id}, 'id ' || min(billboard_id), 'sheet ' || sheet_id) AS name"
        )
    )
    members = materialize(
        salted_lookup(
            sites_with_cell, bundle_names, sheet_cell_keys, ["id"]
        ).selectExpr(
            "struct(format_key, home, name) AS bundle",
            "struct(id, sheet_id, billboard_id, point) AS site",
        )
    )

    candidate_pairs = _find_neighbouring_bundles(
        members.select("bundle").distinct(), cell_size_m, radius_m
    )
    for side in "ab":
        sites = members.toDF(f"bundle_{side}", side)
        candidate_pairs = salted_lookup(
            sites, candidate_pairs, [f"bundle_{side}"], [f"{side}.id"], "inner"
        )
    return (
        candidate_pairs.filter(
            "a.sheet_id <> b.sheet_id AND (a.billboard_id = b.billboard_id) IS NOT TRUE"
        )
        .select(
            F.least("a.id", "b.id").alias("row_id_a"),
            F.greatest("a.id", "b.id").alias("row_id_b"),
            "bundle_a.format_key",
            great_circle_distance("a.point", "b.point").alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def _find_neighbouring_bundles(
    bundles: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    """Return the unique pairs of differently named bundles whose grid cells are within the radius.

    Uses a salted self-join on a coarser grid. The right side hashes each bundle to one tile of its
    own coarse cell; the left side replicates it to every tile of the coarse cells in range.
    """
    coarse_cell_size_m = 16 * cell_size_m
    search_radius_m = radius_m + cell_size_m
    corner_fields = ", ".join(
        f"bundle.home.{axis} * {cell_size_m}D AS {axis}" for axis in "xyz"
    )
    bundle_corners = bundles.selectExpr(
        "bundle", "bundle.format_key", f"struct({corner_fields}) AS corner"
    )

    join_keys = ["format_key", "cube"]
    right = bundle_corners.withColumn(
        "cube", to_grid_cube("corner", coarse_cell_size_m)
    )
    tile_counts = right.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / BUNDLES_PER_TILE).alias("tiles")
    )
    right = salted_lookup(
        right, tile_counts, join_keys, ["bundle"], "inner"
    ).selectExpr(
        *join_keys, "pmod(xxhash64(bundle), tiles) AS tile", "bundle AS bundle_b"
    )
    left = with_nearby_cubes(
        bundle_corners, "corner", coarse_cell_size_m, search_radius_m
    )
    left = salted_lookup(left, tile_counts, join_keys, ["bundle"], "inner").selectExpr(
        *join_keys, "explode(sequence(0, tiles - 1)) AS tile", "bundle AS bundle_a"
    )

    squared_cell_gap = " + ".join(
        f"pow(greatest(abs(bundle_a.home.{axis} - bundle_b.home.{axis}) - 1, 0), 2)"
        for axis in "xyz"
    )
    return (
        left.join(right, [*join_keys, "tile"])
        .filter(
            f"bundle_a.name < bundle_b.name AND sqrt({squared_cell_gap}) * {cell_size_m}D <= {radius_m}D"
        )
        .select("bundle_a", "bundle_b")
    )


def cluster_installations(
    inventory: DataFrame, radius_m: float = SAME_SITE_RADIUS_M
) -> DataFrame:
    """Assign each row to a single-linkage spatial cluster and add the cluster's cheapest offer."""
    offer_columns = ["sheet_id", "base_rate_per_month"]
    components = cluster_by_distance(
        materialize(_select_comparable_sites(inventory, *offer_columns)),
        ["format_key"],
        radius_m,
    )
    singletons = inventory.filter(~_is_comparable()).selectExpr(
        "row_id", "row_id AS component", *offer_columns
    )
    members = materialize(
        components.selectExpr("id AS row_id", "component", *offer_columns).union(
            singletons
        )
    )

    price_sort_key = (
        "if(base_rate_per_month > 0, struct(base_rate_per_month, row_id), NULL)"
    )
    clusters = members.groupBy("component").agg(
        F.min("row_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("sheet_id").alias("sheets"),
        F.expr(f"min({price_sort_key}).row_id AS cheapest_row_id"),
    )
    clustered = salted_lookup(members, clusters, ["component"], ["row_id"])
    return clustered.select(
        "row_id", "cluster_id", "cluster_size", "sheets", "cheapest_row_id"
    )
