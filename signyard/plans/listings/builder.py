"""Build one marketplace listing per site, blocking the export of sheets with unknown formats."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import attach, group_totals
from signyard.plans.addresses.replies import Addresses, with_addresses
from signyard.plans.intake.sheets import MISSING_COLUMN_DEFAULTS, LISTING_SOURCE_COLUMNS
from signyard.plans.listings.categories import (
    IS_UNKNOWN_FORMAT,
    find_unknown_formats,
    with_category,
)
from signyard.plans.listings.texts import CURRENCY, with_texts
from signyard.sources.csv_tables import write_csv
from signyard.sources.published import Published, save_table
from signyard.sources.tables import SITE_TYPES, require_columns
from signyard.sources.workspace import run_concurrently

_NULL_STRING = "CAST(NULL AS STRING)"
# The marketplace's import columns, in order, mapped to their SQL expressions.
LISTING_COLUMNS = {
    "organization_id": "organization_id",
    "owner_id": "owner_id",
    "source_iid": "billboard_id",
    "category_id": "category_id",
    "lighting_type": "lighting_code",
    "quantity": "quantity",
    "title": "title",
    "description": "description",
    "lat": "lat",
    "lon": "lon",
    "google_location": "google_location",
    "address": "location",
    "city": "city",
    "street": "street",
    "area": "area",
    "landmark": "district",
    "height": "height_ft",
    "width": "width_ft",
    "unit": "'ft'",
    "resolution": _NULL_STRING,
    "area_sqm": "CAST(NULL AS DOUBLE)",
    "card_rate_per_unit": "card_rate_per_unit",
    "base_rate_per_unit": "base_rate_per_unit",
    "listing_status": "'active'",
    "verification_status": "'approved'",
    "thumbnail_url": "image_urls",
    "verified_by": _NULL_STRING,
    "verified_at": "CAST(NULL AS TIMESTAMP)",
    "admin_notes": _NULL_STRING,
    "supporting_documents": _NULL_STRING,
    "is_archived": "false",
    "updated_by": _NULL_STRING,
    "representative_id": _NULL_STRING,
    "representative_name": _NULL_STRING,
    "representative_email": _NULL_STRING,
}


class Seller(NamedTuple):
    """The organization, owner and currency applied to the listings."""

    organization_id: str
    owner_id: str
    currency: str = CURRENCY


class ListingExport(NamedTuple):
    """All listings, exported or not, and the unknown formats that block sheets from export."""

    listings: DataFrame
    missing_categories: DataFrame


def to_listings(
    sites: DataFrame, addresses: Addresses, category_entries: DataFrame, seller: Seller
) -> DataFrame:
    """Build one listing per site, keyed by ``row_id`` and ``sheet_id``.

    Coordinates are the only required site columns; other missing columns use their defaults.
    ``exported`` is set per sheet, so a sheet is never partially exported.
    """
    categorized = with_category(_with_site_columns(sites), category_entries)
    unknown_count = F.count_if(F.expr(IS_UNKNOWN_FORMAT))
    sheet_totals = group_totals(
        categorized, ["sheet_id"], "row_id", unknown_in_sheet=unknown_count
    )
    return (
        with_addresses(categorized, addresses)
        .transform(attach, sheet_totals, ["sheet_id"], "row_id")
        .transform(with_texts, seller.currency)
        .withColumns(
            {
                "organization_id": F.lit(seller.organization_id),
                "owner_id": F.lit(seller.owner_id),
            }
        )
        .selectExpr(
            "row_id",
            "sheet_id",
            "unknown_in_sheet = 0 AS exported",
            "format_type",
            *(f"{expr} AS {name}" for name, expr in LISTING_COLUMNS.items()),
        )
    )


def _with_site_columns(sites: DataFrame) -> DataFrame:
    """Resolve each standard site column from its preferred source (ignoring case) or default."""
    normalized = sites.toDF(*(name.strip().lower() for name in sites.columns))
    input_cols = set(normalized.columns)
    resolved_cols = {
        name: F.col(sources[0]).try_cast(data_type)
        for name, data_type in SITE_TYPES.items()
        if (
            sources := [
                source
                for source in LISTING_SOURCE_COLUMNS[name]
                if source in input_cols
            ]
        )
    }
    require_columns(
        [*input_cols, *resolved_cols],
        ("sheet_id", "row_id", "lat", "lon"),
        "build listings",
    )
    default_cols = {
        name: F.lit(MISSING_COLUMN_DEFAULTS.get(name)).cast(data_type)
        for name, data_type in SITE_TYPES.items()
        if name not in resolved_cols
    }
    return normalized.withColumns(resolved_cols | default_cols).select(
        "sheet_id", "row_id", *SITE_TYPES
    )


def publish_listings(
    listings: DataFrame, out_dir: str, **reports: DataFrame
) -> ListingExport:
    """Publish the marketplace's ``csv``, all ``listings``, ``missing_categories`` and reports."""
    spark = listings.sparkSession
    with Published(spark, out_dir).replacement() as folder:
        tables = {"listings": listings, **reports}
        save_tasks = (
            partial(save_table, df, f"{folder}/{name}") for name, df in tables.items()
        )
        saved_listings, *_ = run_concurrently(spark, *save_tasks)
        missing_categories, _ = run_concurrently(
            spark,
            lambda: save_table(
                find_unknown_formats(saved_listings), f"{folder}/missing_categories"
            ),
            lambda: write_csv(
                saved_listings.filter("exported").select(*LISTING_COLUMNS),
                f"{folder}/csv",
            ),
        )
        return ListingExport(saved_listings.drop("format_type"), missing_categories)
