"""Summary statistics and previews for reviewing an inventory sheet before export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import top_n_per_group
from signyard.operators.ordered import with_rank

PREVIEW_COLUMNS = (
    "billboard_id",
    "city",
    "location",
    "format_type",
    "base_rate_per_month",
)


def compute_sheet_statistics(inventory: DataFrame) -> DataFrame:
    """Compute the record count, distinct locality count and mean dimensions per sheet."""
    return inventory.groupBy("sheet_id").agg(
        F.count("*").alias("records"),
        F.count_distinct("locality").alias("localities"),
        F.avg("width_ft").alias("mean_width_ft"),
        F.avg("height_ft").alias("mean_height_ft"),
    )


def value_counts(inventory: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value per sheet and string column, ranked by descending frequency."""
    counts = (
        inventory.unpivot("sheet_id", list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("sheet_id", "column_name", "value")
        .agg(F.count("*").alias("sites"))
    )
    ranked = with_rank(
        counts, ["sheet_id", "column_name"], [F.desc("sites"), "value"], "value_rank"
    )
    return ranked.select(*counts.columns, "value_rank")


def get_map_points(inventory: DataFrame) -> DataFrame:
    """Return the coordinates of rows that have both a latitude and a longitude."""
    geolocated = inventory.filter("lat IS NOT NULL AND lon IS NOT NULL")
    return geolocated.selectExpr(
        "row_id", "sheet_id", "lat AS latitude", "lon AS longitude"
    )


def preview_sites(inventory: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows of each sheet in file order."""
    first_rows = top_n_per_group(inventory, ["sheet_id"], ["row_id"], limit, "pos")
    return first_rows.select("sheet_id", "pos", "row_id", *PREVIEW_COLUMNS)
