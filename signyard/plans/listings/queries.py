"""Listing jobs over the ``site_inventory`` and ``category_entries`` tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.plans.addresses.queries import parse_addresses, recorded_addresses
from signyard.plans.addresses.replies import with_addresses
from signyard.plans.cleaning.inventory import (
    clean_and_validate,
    count_input_rows,
    compute_step_metrics,
)
from signyard.plans.intake import sheets
from signyard.plans.intake.mapping import file_problems
from signyard.plans.listings import builder, categories, marketplace, retries, texts
from signyard.plans.profiles.queries import AS_OF
from signyard.sources.published import Published
from signyard.sources.tables import RAW_COLUMNS, read_with_inferred_schema, read_table
from signyard.sources.vendor_files import open_files
from signyard.sources.workspace import materialize, new_folder_path

ORGANIZATION_ID = "org-1"
OWNER_ID = "owner-1"

# Listing columns that vary by site, excluding the long description.
_SITE_SPECIFIC_COLUMNS = (
    "source_iid",
    "category_id",
    "lighting_type",
    "quantity",
    "title",
    "lat",
    "lon",
    "google_location",
    "address",
    "city",
    "street",
    "area",
    "landmark",
    "height",
    "width",
    "card_rate_per_unit",
    "base_rate_per_unit",
    "thumbnail_url",
)


def _read_category_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_entries")


def _load_categorized_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    inventory = read_table(spark, data_dir, "site_inventory")
    return categories.with_category(inventory, _read_category_entries(spark, data_dir))


def build_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    organization_id: str = ORGANIZATION_ID,
    owner_id: str = OWNER_ID,
) -> DataFrame:
    """Build listings from inventory sheets and export the sheets that have no unknown formats.

    Every site gets a listing, but a single unknown format excludes its whole sheet from the
    marketplace ``csv``, as indicated by ``exported``. Unknown formats are published alongside it.
    """
    listings = builder.to_listings(
        read_with_inferred_schema(spark, data_dir, "site_inventory"),
        parse_addresses(spark, data_dir),
        _read_category_entries(spark, data_dir),
        builder.Seller(organization_id, owner_id),
    )
    return builder.publish_listings(
        listings, out_dir or new_folder_path(spark, "listings")
    ).listings


def raw_rows_to_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    organization_id: str = ORGANIZATION_ID,
    owner_id: str = OWNER_ID,
) -> DataFrame:
    """Clean raw vendor rows and build listings in one run, treating each upload as a sheet.

    Intended for vendor data that needs no manual editing between the two steps. Publishes the same
    outputs as ``build_listings`` plus cleaning metrics, and returns the site-specific columns.
    """
    raw_rows = read_table(spark, data_dir, "site_rows").select(
        "upload_id", "row_id", *RAW_COLUMNS
    )
    addresses = materialize(parse_addresses(spark, data_dir))
    validated = clean_and_validate(raw_rows, addresses)
    listings = builder.to_listings(
        validated.filter("rejection IS NULL").withColumnRenamed(
            "upload_id", "sheet_id"
        ),
        addresses,
        _read_category_entries(spark, data_dir),
        builder.Seller(organization_id, owner_id),
    )
    out_dir = out_dir or new_folder_path(spark, "listings")
    metrics = compute_step_metrics(validated, count_input_rows(raw_rows))
    saved_listings = builder.publish_listings(
        listings, out_dir, cleaning_metrics=metrics
    ).listings
    return saved_listings.selectExpr(
        "row_id", "sheet_id AS upload_id", "exported", *_SITE_SPECIFIC_COLUMNS
    )


def sheet_files_to_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    organization_id: str = ORGANIZATION_ID,
    owner_id: str = OWNER_ID,
) -> DataFrame:
    """Build listings directly from uploaded sheet files and report rejected files.

    Like ``build_listings``, but reads files as uploaded and keys the result by file and row number.
    Rejects raw vendor files (those with a mapping spec) and sheets without coordinates or ids.
    """
    files = read_table(spark, data_dir, "vendor_files")
    # Raw vendor files are rejected regardless of content, so skip decoding their bytes.
    files = files.withColumn(
        "content", F.expr("if(mapping_spec IS NULL, content, X'')")
    )
    sheet_files = materialize(sheets.as_exportable_sheets(open_files(files)))
    listings = builder.to_listings(
        materialize(sheets.as_inventory(sheets.parse_listing_sites(sheet_files))),
        recorded_addresses(spark, data_dir),
        _read_category_entries(spark, data_dir),
        builder.Seller(organization_id, owner_id),
    )
    out_dir = out_dir or new_folder_path(spark, "listings")
    export = builder.publish_listings(
        listings, out_dir, refused_files=file_problems(sheet_files)
    )
    return export.listings.withColumnsRenamed(
        {"sheet_id": "file_id", "row_id": "row_no"}
    )


def retry_blocked_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    organization_id: str = ORGANIZATION_ID,
    owner_id: str = OWNER_ID,
) -> DataFrame:
    """Build listings with the default category map, apply corrections, and retry blocked sheets.

    Sheets exported on the first attempt are not reprocessed. Each row includes its sheet's attempt
    count, its category before and after the corrections, and its format if still unknown.
    """
    entries = _read_category_entries(spark, data_dir)
    return retries.list_and_retry(
        read_table(spark, data_dir, "site_inventory"),
        materialize(parse_addresses(spark, data_dir)),
        entries.filter("saved_at IS NULL"),
        entries.filter("saved_at IS NOT NULL"),
        builder.Seller(organization_id, owner_id),
        out_dir or new_folder_path(spark, "listings"),
    )


def import_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    organization_id: str = ORGANIZATION_ID,
    owner_id: str = OWNER_ID,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert all exported sheets into a copy of the marketplace listings table.

    This step runs between building listings and the link sync, and uses each site's latest exported
    row. Returns every listing with its ``action`` and, unless that is 'kept', its source row id and
    new values. ``out_dir`` contains ``export``, including the unknown formats, and ``marketplace``,
    with the full merged table and the rows skipped for having no site id.
    """
    out_dir = out_dir or new_folder_path(spark, "import")
    listings = build_listings(
        spark, data_dir, f"{out_dir}/export", organization_id, owner_id
    )
    received_times = read_table(spark, data_dir, "site_inventory").select(
        "row_id", "received_at"
    )
    offers = listings.filter("exported").join(received_times, "row_id")
    existing = read_table(spark, data_dir, "listings")
    result = marketplace.upsert_offers(
        existing, offers, f"{out_dir}/marketplace", as_of
    )
    change_cols = ("row_id", "category_id", "title", "base_rate_per_unit")
    changes = result.changes.select("id", "action", *change_cols)
    return (
        result.listings.drop(*change_cols)
        .join(changes, "id", "left")
        .selectExpr(
            "id",
            "source_iid",
            "nvl(action, 'kept') AS action",
            "organization_id",
            "created_at",
            *change_cols,
        )
    )


def merge_category_fixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the saved corrections to the category map and publish it.

    A later entry overwrites a name's id but preserves its position in the map. Entries without an
    id are ignored.
    """
    category_map = categories.build_category_map(
        _read_category_entries(spark, data_dir)
    )
    return Published(spark, out_dir or new_folder_path(spark, "categories")).replace(
        category_map
    )


def assign_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each inventory row's category by format, ignoring case and spacing.

    Returns the cleaned format, its join key, and the category id (null if unmatched).
    """
    columns = ("row_id", "format_type", "format_key", "category_id")
    return _load_categorized_inventory(spark, data_dir).select(*columns)


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped formats that block each sheet's export.

    Sites with no format do not block the export.
    """
    return categories.find_unknown_formats(_load_categorized_inventory(spark, data_dir))


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest category name for each unknown format, to fix misspellings in bulk.

    Returns one row per unknown format with the number of sheets and sites it blocks. Suggestions
    are limited to an edit distance of two.
    """
    unknown_formats = materialize(missing_categories(spark, data_dir))
    return categories.find_closest_categories(
        unknown_formats, _read_category_entries(spark, data_dir)
    )


def code_lighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text lighting values to the marketplace's five codes and their labels.

    Unrecognized values default to unlit.
    """
    sites = texts.with_lighting_code(read_table(spark, data_dir, "site_inventory"))
    return sites.selectExpr(
        "row_id", "lighting_code AS code", "lighting_label AS label"
    )


def compose_listing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each listing's title and description.

    Neither is ever null: missing values are left blank, and a missing rate is shown as
    'Price on Request'.
    """
    sites = categories.with_clean_format(read_table(spark, data_dir, "site_inventory"))
    sites_with_addresses = with_addresses(sites, parse_addresses(spark, data_dir))
    return texts.with_texts(sites_with_addresses).select(
        "row_id", "title", "description"
    )
