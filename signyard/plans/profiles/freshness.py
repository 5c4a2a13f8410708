"""Detect stale profiles. Runs that skip stored sites never refresh them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup

# Site attributes that a profile depends on. A rate change alone does not make it stale.
PROFILED_COLUMNS = (
    "lat",
    "lon",
    "width_ft",
    "height_ft",
    "frequency_per_minute",
    "quantity",
    "locality",
    "format_type",
    "lighting_type",
    "image_urls",
)


def detect_outdated_profiles(inventory: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each outdated profile with its site's latest inventory row and a ``reason``.

    The reason is 'empty' for a null profile, 'site_changed' if the site differs in
    ``changed_fields`` from the last row received before the profile was computed, and
    'unverified' if there is no such baseline row.
    """
    profiles = stored.filter("billboard_id <> ''").selectExpr(
        "billboard_id", "computed_at", "profile IS NULL AS is_empty"
    )
    site = F.struct("row_id", "sheet_id", *PROFILED_COLUMNS)
    sort_key = F.struct("received_at", "row_id")
    versions = (
        salted_lookup(inventory, profiles, ["billboard_id"], ["row_id"], "inner")
        .groupBy(*profiles.columns)
        .agg(
            F.max_by(site, sort_key).alias("newest"),
            F.max_by(
                site, F.when(F.expr("received_at <= computed_at"), sort_key)
            ).alias("basis"),
        )
    )
    changed_fields_sql = ", ".join(
        f"if(basis IS NOT NULL AND basis.{name} IS DISTINCT FROM newest.{name}, '{name}', NULL)"
        for name in PROFILED_COLUMNS
    )
    reason = (
        F.when(F.col("is_empty"), "empty")
        .when(F.isnull("basis"), "unverified")
        .when(F.size("changed_fields") > 0, "site_changed")
    )
    output_columns = ("billboard_id", "computed_at", "newest.row_id", "newest.sheet_id")
    return (
        versions.withColumn(
            "changed_fields", F.expr(f"array_compact(array({changed_fields_sql}))")
        )
        .select(*output_columns, reason.alias("reason"), "changed_fields")
        .filter("reason IS NOT NULL")
    )
