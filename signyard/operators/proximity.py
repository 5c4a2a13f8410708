"""Exact distance searches implemented as equi-joins on a grid of cubes.

Pairwise comparison would be quadratic in dense areas. There, each cube is summarised by a bounding
box and one sample point, and only cubes with inconclusive bounds are subdivided. Input points have
``id`` and ``point`` columns (see ``functions.sphere``).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signyard.functions.sphere import (
    AXES,
    min_box_distance,
    to_grid_cube,
    cube_index_range,
    great_circle_distance,
    to_point,
)
from signyard.operators.components import connected_components
from signyard.operators.groups import salted_lookup
from signyard.sources.workspace import materialize

# Tolerance for treating distances as equal; rounding errors are a thousandth of this value.
RESOLUTION_M = 1e-6
# Cubes with more targets than this are subdivided during the search.
DENSE_CUBE_THRESHOLD = 256


def with_nearby_cubes(
    points: DataFrame, point_col: str, side_m: float, radius_m: float
) -> DataFrame:
    """Explode each row into one row per ``cube`` within ``radius_m`` of its point."""
    columns = points.columns
    for axis in AXES:
        index_range = cube_index_range(point_col, axis, side_m, radius_m)
        points = points.select("*", F.explode(index_range).alias(f"_{axis}"))
    return points.selectExpr(*columns, "struct(_x AS x, _y AS y, _z AS z) AS cube")


def find_nearest(
    positions: DataFrame,
    targets: DataFrame,
    radius_m: float,
    group_cols: Sequence[str] = (),
    dense_threshold: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Return the nearest target's ``id`` and ``distance_m`` for each distinct ``lat`` and ``lon``.

    Positions with no target within the radius are omitted, and ties are broken by lowest id. If
    ``group_cols`` is given, the nearest target is returned for each value of these target columns.
    """
    # At this side length, a position probes fewer than five cubes on average and at most eight.
    side_m = 3.0 * radius_m
    origins = positions.select("lat", "lon")
    probes = _build_probes(origins.distinct(), side_m, radius_m)
    targets = targets.select(
        "id", "point", *group_cols, to_grid_cube("point", side_m).alias("cube")
    )
    dense_cubes = (
        targets.groupBy(*group_cols, "cube")
        .count()
        .filter(F.col("count") > dense_threshold)
        .drop("count")
    )

    def join_probes(cubes: DataFrame) -> DataFrame:
        all_probes = _build_probes(origins, side_m, radius_m)
        return salted_lookup(
            probes, cubes, ["cube"], ["lat", "lon"], "inner", keys_like=all_probes
        )

    dense_candidates = []
    if not dense_cubes.isEmpty():
        dense_cubes = materialize(dense_cubes)
        dense_targets = materialize(
            salted_lookup(
                targets, dense_cubes, [*group_cols, "cube"], ["id"], "left_semi"
            )
        )
        targets = salted_lookup(
            targets, dense_cubes, [*group_cols, "cube"], ["id"], "left_anti"
        )
        dense_candidates = _search_dense_cubes(
            materialize(join_probes(dense_cubes)),
            dense_targets,
            group_cols,
            side_m,
            radius_m,
        )

    columns = [
        "lat",
        "lon",
        *group_cols,
        "id",
        great_circle_distance("origin", "point").alias("distance_m"),
    ]
    candidate_dfs = [join_probes(targets), *dense_candidates]
    candidates = reduce(DataFrame.union, (df.select(*columns) for df in candidate_dfs))
    nearest = F.min(
        F.struct(F.rint(F.col("distance_m") / RESOLUTION_M), "id", "distance_m")
    )
    return (
        candidates.filter(F.col("distance_m") <= radius_m)
        .groupBy("lat", "lon", *group_cols)
        .agg(nearest.alias("best"))
        .select("lat", "lon", *group_cols, "best.id", "best.distance_m")
    )


def distance_weighted_sums(
    positions: DataFrame, targets: DataFrame, radius_m: float, bin_size_m: float
) -> DataFrame:
    """Sum target weights within the radius into ``total`` for each distinct ``lat`` and ``lon``.

    Each positive ``weight`` decays linearly to zero at the radius. Targets in the same cube of side
    ``bin_size_m`` are pre-aggregated at their weighted centroid, which bounds the work per position
    regardless of target density.
    """
    centroid_sql = ", ".join(
        f"sum(weight * point.{axis}) / sum(weight) AS {axis}" for axis in AXES
    )
    centroids = targets.groupBy(to_grid_cube("point", bin_size_m)).agg(
        F.expr(f"struct({centroid_sql})").alias("centre"), F.sum("weight").alias("mass")
    )
    side_m = 3.0 * radius_m
    centroids = centroids.select(
        "centre", "mass", to_grid_cube("centre", side_m).alias("cube")
    )
    probes = _build_probes(positions.select("lat", "lon").distinct(), side_m, radius_m)
    decay = 1 - great_circle_distance("origin", "centre") / radius_m
    matches = salted_lookup(
        probes, centroids, ["cube"], ["lat", "lon"], "inner"
    ).filter(decay > 0)
    return matches.groupBy("lat", "lon").agg(
        F.sum(F.col("mass") * decay).alias("total")
    )


def _build_probes(positions: DataFrame, side_m: float, radius_m: float) -> DataFrame:
    return with_nearby_cubes(
        positions.withColumn("origin", to_point()), "origin", side_m, radius_m
    )


def _search_dense_cubes(
    probes: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str],
    side_m: float,
    radius_m: float,
) -> list[DataFrame]:
    """Find nearest-neighbour candidates in dense cubes using branch and bound.

    A probe descends only into sub-cubes whose bounding box could improve on the nearest sample
    point so far, and stops at sub-cubes that contain a single location.
    """
    candidate_dfs = []
    min_distance = F.min("reached").over(Window.partitionBy("lat", "lon", *group_cols))
    while True:
        subcubes, side_m = _subdivide_cubes(targets, group_cols, side_m, splits=4)
        parent_probes = probes.withColumnRenamed("cube", "parent")
        joined_df = salted_lookup(
            parent_probes, subcubes, [*group_cols, "parent"], ["lat", "lon"], "inner"
        )
        candidates = materialize(
            joined_df.withColumn(
                "gap", min_box_distance("origin", "origin", "low", "high")
            )
            .filter(F.col("gap") <= radius_m)
            .drop("parent", "low", "high")
            .withColumn("reached", great_circle_distance("origin", "point"))
            .withColumn("bound", min_distance + RESOLUTION_M)
            .filter("gap <= bound")
        )
        candidate_dfs.append(candidates.filter("is_spot"))
        probes = candidates.filter("NOT is_spot").select(
            "lat", "lon", "origin", *group_cols, "cube"
        )
        if probes.isEmpty():
            return candidate_dfs


def cluster_by_distance(
    points: DataFrame, group_cols: Sequence[str], radius_m: float
) -> DataFrame:
    """Add a ``component`` label that transitively links a group's points within the radius.

    Cubes are sized so that any two points in the same cube are within the radius, so the graph
    has one node per occupied cube and a bounded number of edges per node. ``points`` is read
    several times.
    """
    # A cube's diagonal is 1.73 times its side.
    side_m = radius_m / 1.75
    indexed_points = points.withColumn("cube", to_grid_cube("point", side_m))
    cubes = materialize(_bounding_boxes(indexed_points, [*group_cols, "cube"]))
    components = connected_components(
        _find_cube_edges(points, cubes, group_cols, side_m, radius_m)
    )
    cube_labels = cubes.join(components, F.col("id") == F.col("node"), "left").select(
        *group_cols, "cube", F.coalesce("component", "id").alias("component")
    )
    return salted_lookup(
        indexed_points, cube_labels, [*group_cols, "cube"], ["id"]
    ).drop("cube")


def _find_cube_edges(
    points: DataFrame,
    cubes: DataFrame,
    group_cols: Sequence[str],
    side_m: float,
    radius_m: float,
) -> DataFrame:
    """Return edges ``(a, b)`` between the ids of cubes with a pair of points within the radius.

    Neighbouring cubes are paired by joining on a coarser grid. Most pairs are resolved immediately:
    accepted if their sample points are within the radius, or pruned if their bounding boxes are
    not. The remaining pairs are subdivided and checked again.
    """
    box = F.struct("cube", "point", "low", "high", "is_spot")
    coarse_side_m = 8 * side_m
    left_df = cubes.select(*group_cols, F.col("id").alias("a"), box.alias("one"))
    right_df = cubes.select(
        *group_cols,
        F.col("id").alias("b"),
        box.alias("other"),
        to_grid_cube("point", coarse_side_m).alias("cube"),
    )
    pairs = with_nearby_cubes(left_df, "one.point", coarse_side_m, 2 * side_m).join(
        right_df, [*group_cols, "cube"]
    )
    pairs = pairs.filter("a < b")

    edges = []
    samples_in_range = great_circle_distance("one.point", "other.point") <= radius_m
    boxes_in_range = (
        min_box_distance("one.low", "one.high", "other.low", "other.high") <= radius_m
    )
    while True:
        evaluated_pairs = materialize(
            pairs.filter(
                samples_in_range
                | (boxes_in_range & ~F.expr("one.is_spot AND other.is_spot"))
            )
            .withColumn("touch", samples_in_range)
            .selectExpr(
                *group_cols,
                "a",
                "b",
                "touch",
                "one.cube AS one_cube",
                "other.cube AS other_cube",
            )
        )
        edges.append(evaluated_pairs.filter("touch").select("a", "b"))
        pairs = evaluated_pairs.filter("NOT touch")
        if pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        pairs = pairs.join(edges[-1], ["a", "b"], "left_anti")
        subcubes, side_m = _subdivide_cubes(points, group_cols, side_m, splits=8)
        for endpoint in ("one", "other"):
            child_boxes = subcubes.select(
                *group_cols,
                F.col("parent").alias(f"{endpoint}_cube"),
                box.alias(endpoint),
            )
            pairs = pairs.join(child_boxes, [*group_cols, f"{endpoint}_cube"])


def _subdivide_cubes(
    points: DataFrame, group_cols: Sequence[str], side_m: float, splits: int
) -> tuple[DataFrame, float]:
    """Return each sub-cube's bounding box and ``parent`` cube, plus the sub-cube side length."""
    grids = {
        "parent": to_grid_cube("point", side_m),
        "cube": to_grid_cube("point", side_m / splits),
    }
    return (
        _bounding_boxes(points.withColumns(grids), [*group_cols, "parent", "cube"]),
        side_m / splits,
    )


def _bounding_boxes(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's lowest id and its point, bounding box, and single-location flag."""

    def axis_struct_sql(template: str) -> str:
        return (
            "struct("
            + ", ".join(f"{template.format(axis)} AS {axis}" for axis in AXES)
            + ")"
        )

    boxes = points.groupBy(*group_cols).agg(
        F.min("id").alias("id"),
        F.expr(axis_struct_sql("min_by(point.{}, id)")).alias("point"),
        F.expr(axis_struct_sql("min(point.{})")).alias("low"),
        F.expr(axis_struct_sql("max(point.{})")).alias("high"),
    )
    return boxes.withColumn(
        "is_spot", great_circle_distance("low", "high") < RESOLUTION_M / 10
    )
