"""Retry listing for sheets blocked by missing categories, after correcting the category map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.plans.addresses.replies import Addresses
from signyard.plans.listings.builder import Seller, publish_listings, to_listings
from signyard.plans.listings.categories import (
    IS_UNKNOWN_FORMAT,
    build_category_map,
    update_category_map,
)
from signyard.sources.published import Published


def list_and_retry(
    sites: DataFrame,
    addresses: Addresses,
    default_entries: DataFrame,
    corrections: DataFrame,
    seller: Seller,
    out_dir: str,
) -> DataFrame:
    """Export listings using ``default_entries``, then add ``corrections`` and retry blocked sheets.

    Writes the category map to ``categories`` under ``out_dir``, and each attempt's export and
    unknown formats to ``attempt-1`` and ``attempt-2``. A sheet appears in at most one export.
    """
    spark = sites.sparkSession
    category_map = Published(spark, f"{out_dir}/categories")

    def run_attempt(attempt: int, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        folder = f"{out_dir}/attempt-{attempt}"
        export = publish_listings(
            to_listings(df, addresses, category_map.read(), seller), folder
        )
        listings = (
            Published(spark, folder)
            .read("listings")
            .withColumn("attempts", F.lit(attempt))
        )
        return listings, export.missing_categories.select("sheet_id").distinct()

    category_map.replace(build_category_map(default_entries))
    initial, blocked_sheets = run_attempt(1, sites)
    category_map.replace(update_category_map(category_map.read(), corrections))
    retried, _ = run_attempt(
        2, salted_lookup(sites, blocked_sheets, ["sheet_id"], ["row_id"], "left_semi")
    )

    initial = initial.withColumn("first_category_id", F.col("category_id"))
    blocked_rows = initial.filter("NOT exported").select(
        "sheet_id", "row_id", "first_category_id"
    )
    combined = initial.filter("exported").unionByName(
        retried.join(blocked_rows, ["sheet_id", "row_id"])
    )
    return combined.selectExpr(
        *(
            "row_id",
            "sheet_id",
            "attempts",
            "exported",
            "first_category_id",
            "category_id",
        ),
        f"if({IS_UNKNOWN_FORMAT}, format_type, NULL) AS missing_format",
    )
