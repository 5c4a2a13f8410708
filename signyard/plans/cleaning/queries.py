"""Cleaning jobs over the ``site_rows`` and ``vendor_files`` tables."""

from pyspark.sql import DataFrame, SparkSession

from signyard.plans.addresses.queries import recorded_addresses
from signyard.plans.cleaning import axes, files, imputation, inventory, quality, steps
from signyard.sources.published import Published
from signyard.sources.tables import read_table
from signyard.sources.vendor_files import filter_files_by_name, open_files
from signyard.sources.workspace import materialize, new_folder_path

_LOCATION_COLUMNS = ("upload_id", "row_id", "lat", "lon", "location", "needs_location")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.deduplicate_sites(read_table(spark, data_dir, "site_rows"))


def _load_coordinate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_rows = read_table(spark, data_dir, "site_rows")
    return axes.match_coordinate_orders(raw_rows, read_table(spark, data_dir, "places"))


def clean_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate, standardize, geocode, impute and validate all uploads; publish the inventory.

    Returns the valid sites: the first row per id in each upload, provided that it has an image and
    coordinates. They are written to ``out_dir`` as ``csv``, with ``metrics`` per upload.
    """
    raw_rows = read_table(spark, data_dir, "site_rows")
    out_dir = out_dir or new_folder_path(spark, "inventory")
    return inventory.clean_and_publish(
        raw_rows, recorded_addresses(spark, data_dir), out_dir
    ).sites


def clean_vendor_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filename: str | None = None,
) -> DataFrame:
    """Clean vendor files, optionally filtered by ``filename``, and publish one CSV per file.

    Each file is processed independently from raw bytes to valid sites using its mapping spec. A
    failed file does not block the others; its error is reported in the published ``metrics``.
    """
    chunks = open_files(
        filter_files_by_name(read_table(spark, data_dir, "vendor_files"), filename)
    )
    out_dir = out_dir or new_folder_path(spark, "processed")
    result = files.clean_files_and_publish(
        chunks, recorded_addresses(spark, data_dir), out_dir
    )
    return result.sites.drop("original_filename", "extras")


def vendor_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per vendor file how many rows cleaning would keep, fill and drop, or why it fails.

    This is a dry run of ``clean_vendor_files``; nothing is published.
    """
    chunks = open_files(read_table(spark, data_dir, "vendor_files"))
    return files.clean_files(chunks, recorded_addresses(spark, data_dir)).metrics


def standardize_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per upload and site id, and standardize format and lighting terms.

    Ids are trimmed and then compared exactly; ``copies`` is the row count before deduplication.
    """
    term_columns = ("format_type", "lighting_type")
    raw_rows = read_table(spark, data_dir, "site_rows").select(
        *steps.SITE_KEY, "row_id", *term_columns
    )
    sites = steps.standardize_terms(steps.deduplicate_sites_with_counts(raw_rows))
    return sites.select(*steps.SITE_KEY, "row_id", "copies", *term_columns)


def resolve_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's coordinates from the separate columns or the combined string.

    The combined string is parsed longitude first, and only used if a separate column is null.
    Unparseable values become null, and ``source`` records which input was used.
    """
    parsed = steps.read_position(read_table(spark, data_dir, "site_rows"))
    return parsed.selectExpr("row_id", "lat", "lon", "position_source AS source")


def backfill_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's city and district, and reverse geocode blank locations.

    ``needed`` flags rows that had coordinates but no location. Their location stays null if the
    geocoder returned no address.
    """
    normalized = steps.normalize_place_names(
        steps.read_position(read_table(spark, data_dir, "site_rows"))
    )
    locations = materialize(normalized.select(*_LOCATION_COLUMNS, "city", "district"))
    geocoded = steps.fill_locations(locations, recorded_addresses(spark, data_dir))
    return geocoded.selectExpr(
        "row_id", "city", "district", "location", "needs_location AS needed"
    )


def impute_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse or impute each site's width and height, and record the source of each value.

    In order of precedence: the dedicated column ('own'), the dimensions string ('text'), the
    standard shelter size ('shelter'), the upload's per-format mean ('mean'), then 'default'.
    """
    sites = steps.standardize_terms(_sites(spark, data_dir))
    imputed = imputation.impute_sizes(steps.read_sizes(sites))
    size_columns = ("width_ft", "width_source", "height_ft", "height_source")
    return imputed.select("row_id", "upload_id", "format_type", *size_columns)


def default_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's face count and plays per minute as integers, applying defaults.

    The face count defaults to 1. Plays per minute default to 10 for digital sites, otherwise 0.
    """
    count_columns = ("quantity", "frequency_per_minute")
    sites = steps.standardize_terms(_sites(spark, data_dir))
    return steps.read_counts(sites).select("row_id", *count_columns, "digital")


def derive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each site's base and card rates, and record the source of the base rate.

    In order of precedence: the site's 'own' rate, its 'minimal' price, the upload's 'median' price,
    then 'default'. A missing card rate is the base rate plus the markup.
    """
    sites = steps.read_prices(_sites(spark, data_dir))
    prices = materialize(sites.select("upload_id", "row_id", *steps.PRICE_COLUMNS))
    return imputation.impute_rates(prices).select(
        "row_id",
        "upload_id",
        "minimal_price",
        "base_rate_per_month",
        "base_source",
        "card_rate_per_month",
        "base_rate_per_unit",
        "card_rate_per_unit",
    )


def quarantine_rejected_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every rejected raw row with its original values and rejection reason.

    These rows are returned to the vendor for correction. Every raw row ends up either in quarantine
    or in the clean inventory.
    """
    rejected = quality.get_rejected_rows(read_table(spark, data_dir, "site_rows"))
    quarantined = Published(
        spark, out_dir or new_folder_path(spark, "quarantine")
    ).replace(rejected)
    return quarantined.selectExpr(
        "row_id", "upload_id", "site_id AS billboard_id", "reason", "first_row_id"
    )


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning step receives, fills and drops, per upload.

    The status indicates whether validation dropped any site; duplicates and rows without an id do
    not affect it.
    """
    sites = steps.normalize_place_names(steps.read_position(_sites(spark, data_dir)))
    validated = materialize(
        sites.select(*_LOCATION_COLUMNS, steps.rejection().alias("rejection"))
    )
    geocoded = steps.fill_locations(validated, recorded_addresses(spark, data_dir))
    input_counts = inventory.count_input_rows(read_table(spark, data_dir, "site_rows"))
    return inventory.compute_step_metrics(geocoded, input_counts)


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor by how much of its data passes cleaning and how much is imputed.

    Every raw row is counted under exactly one outcome, which shows what a vendor needs to fix.
    """
    return quality.build_vendor_scorecard(read_table(spark, data_dir, "site_rows"))


def audit_coordinate_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose latitudes and longitudes match known places better when swapped.

    Each upload is classified by which coordinate order puts more of its rows near a known place.
    """
    return axes.classify_coordinate_order(_load_coordinate_matches(spark, data_dir))


def correct_swapped_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the coordinates in uploads whose latitude and longitude are swapped.

    Only corrected rows are returned. Rows that are already near a known place are skipped, since
    an upload may mix both orders.
    """
    return axes.correct_swapped_coordinates(_load_coordinate_matches(spark, data_dir))
