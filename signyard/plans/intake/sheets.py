"""Parse inventory sheets for the listing and profile jobs from files without a mapping spec."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.numbers import (
    DECIMAL_PATTERN,
    extract_number,
    number,
    whole_number,
)
from signyard.functions.text import SPACE
from signyard.operators.barrier import with_columns_barrier
from signyard.sources.tables import SITE_COLUMNS, SITE_TYPES
from signyard.sources.vendor_files import has_column, extract_named_cells

# '12.95, 77.60' with the latitude first, and '20x10' with the width first.
LAT_LON_PATTERN = rf"(-?{DECIMAL_PATTERN})[,{SPACE}]++(-?{DECIMAL_PATTERN})"
DIMENSIONS_PATTERN = rf"({DECIMAL_PATTERN}){SPACE}*+[xX*]{SPACE}*+({DECIMAL_PATTERN})"

# Candidate source columns for each listing field, in priority order.
LISTING_SOURCE_COLUMNS = {
    name: [name] for name in (*SITE_COLUMNS, "coordinates", "dimensions")
} | {
    "lat": ["latitude", "lat"],
    "lon": ["longitude", "lng", "lon"],
    "base_rate_per_unit": ["base_rate_per_unit", "base_rate_per_month"],
    "card_rate_per_unit": ["card_rate_per_unit", "card_rate_per_month"],
}
# Listing defaults, applied only when the sheet lacks the column entirely.
MISSING_COLUMN_DEFAULTS = {
    "billboard_id": "",
    "quantity": 1,
    "base_rate_per_unit": 0.0,
    "card_rate_per_unit": 0.0,
    "city": "",
    "area": "",
    "district": "",
    "location": "",
    "image_urls": "",
}


def cast_site_column(name: str) -> Column:
    """Cast a site column from string to its declared type."""
    parsers = {"double": number, "bigint": whole_number, "string": F.col}
    return parsers[SITE_TYPES[name]](name)


def as_listing_sheets(chunks: DataFrame) -> DataFrame:
    """Use lowercased headers as column names and set ``problem`` for invalid files."""
    normalized = with_columns_barrier(
        chunks, column_names=F.expr("transform(headers, h -> lower(h))")
    )
    has_lat, has_lon = (
        has_column(*LISTING_SOURCE_COLUMNS[n], "coordinates") for n in ("lat", "lon")
    )
    return normalized.withColumn(
        "problem", _validation_error(has_lat & has_lon, F.lit("coordinates"))
    )


def as_exportable_sheets(chunks: DataFrame) -> DataFrame:
    """Apply ``as_listing_sheets`` and also set ``problem`` for files unfit for marketplace export.

    A file with a mapping spec is a raw vendor file, whose combined coordinates usually have the
    longitude first. A sheet without ids produces listings that cannot be linked to profiles.
    """
    is_raw = (
        F.isnotnull("mapping_spec")
        if "mapping_spec" in chunks.columns
        else F.lit(False)
    )
    problem = F.coalesce(
        F.when(is_raw, "a vendor file with a mapping spec: clean it first"),
        "problem",
        _validation_error(has_column("billboard_id"), F.lit("billboard_id")),
    )
    return as_listing_sheets(chunks).withColumn("problem", problem)


def parse_listing_sites(sheets: DataFrame) -> DataFrame:
    """Parse valid listing sheets into typed site records keyed by ``file_id`` and ``row_no``.

    Combined coordinates or dimensions are split only when the sheet lacks the separate column.
    """
    fallbacks = {
        name: F.lit(value) for name, value in MISSING_COLUMN_DEFAULTS.items()
    } | {
        "lat": extract_number("coordinates", LAT_LON_PATTERN, 1),
        "lon": extract_number("coordinates", LAT_LON_PATTERN, 2),
        "width_ft": extract_number("dimensions", DIMENSIONS_PATTERN, 1),
        "height_ft": extract_number("dimensions", DIMENSIONS_PATTERN, 2),
    }
    presence_flags = [
        has_column(*LISTING_SOURCE_COLUMNS[name]).alias(f"has_{name}")
        for name in fallbacks
    ]
    records = extract_named_cells(
        sheets.filter("problem IS NULL"),
        LISTING_SOURCE_COLUMNS,
        ["file_id", *presence_flags],
    )

    def resolve_column(name: str) -> Column:
        if name not in fallbacks:
            return cast_site_column(name)
        return F.when(F.col(f"has_{name}"), cast_site_column(name)).otherwise(
            fallbacks[name]
        )

    return records.select(
        "file_id",
        "row_no",
        *(resolve_column(name).alias(name) for name in SITE_COLUMNS),
    )


def as_profile_sheets(chunks: DataFrame) -> DataFrame:
    """Use exact headers as column names and set ``problem`` for unreadable or incomplete files."""
    missing = F.array_except(F.lit(list(SITE_COLUMNS)), "headers")
    problem = _validation_error(F.size(missing) == 0, F.array_join(missing, ", "))
    return chunks.withColumns({"column_names": F.col("headers"), "problem": problem})


def profile_sites(sheets: DataFrame) -> DataFrame:
    """Parse valid profile sheets into typed site records keyed by ``file_id`` and ``row_no``."""
    sources = {name: [name] for name in SITE_COLUMNS}
    records = extract_named_cells(
        sheets.filter("problem IS NULL"), sources, ["file_id"]
    )
    return records.select(
        "file_id", "row_no", *(cast_site_column(n).alias(n) for n in SITE_COLUMNS)
    )


def as_inventory(sites: DataFrame) -> DataFrame:
    """Rename the key columns for the listing and profile jobs, treating each file as a sheet."""
    return sites.withColumnsRenamed({"file_id": "sheet_id", "row_no": "row_id"})


def _validation_error(is_complete: Column, missing: Column) -> Column:
    return F.coalesce(
        F.concat(F.lit("unreadable: "), "unreadable"),
        F.when(~is_complete, F.concat(F.lit("missing columns: "), missing)),
    )
