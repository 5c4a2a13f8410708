"""Cleaning steps that need no statistics. Each takes and returns a DataFrame of sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.numbers import (
    DECIMAL_PATTERN,
    extract_number,
    number,
    price,
    whole_number,
)
from signyard.functions.sphere import has_coordinates
from signyard.functions.text import SPACE, has_text, recode, strip, title_case
from signyard.operators.groups import salted_lookup, top_n_per_group
from signyard.plans.addresses.replies import POINT_COLUMNS, Addresses, resolve_addresses
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.plans.intake.sheets import DIMENSIONS_PATTERN

SITE_KEY = ("upload_id", "billboard_id")
DIMENSIONS = ("width", "height")
PRICE_COLUMNS = ("minimal_price", "base_rate_per_month", "card_rate_per_month")
POSITION_COLUMNS = ("latitude", "longitude", "coordinates")
# Sentinel values for a missing image, compared after trimming and lower-casing.
MISSING_IMAGE_VALUES = ("", "nan", "null", "none", "[]")


def _clean_site_ids(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.filter("billboard_id IS NOT NULL").withColumn(
        "billboard_id", strip("billboard_id")
    )


def deduplicate_sites(raw_rows: DataFrame) -> DataFrame:
    """Keep the first row per upload and trimmed site id, dropping duplicates before the shuffle."""
    return top_n_per_group(
        _clean_site_ids(raw_rows), SITE_KEY, ["row_id"], 1, "_place"
    ).drop("_place")


def deduplicate_sites_with_counts(raw_rows: DataFrame) -> DataFrame:
    """Like ``deduplicate_sites``, plus a ``copies`` count. The aggregation supports streaming."""
    first_row = F.min_by(
        F.struct(*(name for name in raw_rows.columns if name not in SITE_KEY)), "row_id"
    )
    return (
        _clean_site_ids(raw_rows)
        .groupBy(*SITE_KEY)
        .agg(first_row.alias("first"), F.count("*").alias("copies"))
        .select(*SITE_KEY, "first.*", "copies")
    )


def standardize_terms(
    sites: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Map ``format_type`` and ``lighting_type`` to their standard terms."""
    format_type = recode(F.col("format_type"), rules.format_terms, F.col("format_type"))
    lighting = strip(F.upper("lighting_type"))
    return sites.withColumns(
        {
            "format_type": F.replace(format_type, F.lit(" "), F.lit("_")),
            "lighting_type": recode(
                lighting, rules.lighting_terms, title_case(lighting)
            ),
        }
    )


def read_position(sites: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse ``lat`` and ``lon`` from the separate columns if both are set, else ``coordinates``."""
    has_lat_lon = F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")
    first, second = (
        number(F.get(F.split("coordinates", ",", 3), index)) for index in (0, 1)
    )
    lon, lat = (first, second) if rules.longitude_first else (second, first)
    lat_lon = F.when(
        has_lat_lon, F.array(number("latitude"), number("longitude"))
    ).when(strip("coordinates") != "0,0", F.array(lat, lon))
    is_usable = has_lat_lon | F.expr("_pair[0] IS NOT NULL AND _pair[1] IS NOT NULL")
    return (
        sites.withColumn("_pair", lat_lon)
        .withColumns(
            {
                "lat": F.when(is_usable, F.col("_pair")[0]),
                "lon": F.when(is_usable, F.col("_pair")[1]),
                "position_source": F.when(has_lat_lon, "split").otherwise("combined"),
            }
        )
        .drop("_pair")
    )


def normalize_place_names(sites: DataFrame) -> DataFrame:
    """Title-case the city, default the district to it, and add the ``needs_location`` flag."""
    has_position = F.expr("lat IS NOT NULL AND lon IS NOT NULL")
    return sites.withColumn("city", title_case("city")).withColumns(
        {
            "district": F.coalesce("district", "city"),
            "needs_location": ~has_text(strip("location")) & has_position,
        }
    )


def fill_locations(sites: DataFrame, addresses: Addresses) -> DataFrame:
    """Reverse geocode sites flagged ``needs_location``; the location is null if there is no match.

    Only this small subset is joined to its addresses, so the remaining sites avoid a shuffle.
    """
    missing_location = sites.filter("needs_location").drop("location")
    address_lookup = resolve_addresses(missing_location, addresses).selectExpr(
        *POINT_COLUMNS, "formatted AS location"
    )
    geocoded = salted_lookup(
        missing_location, address_lookup, POINT_COLUMNS, ["upload_id", "row_id"]
    )
    return sites.filter("NOT needs_location").unionByName(geocoded)


def read_sizes(sites: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse width and height from their columns ('own') or ``dimensions`` ('text'), else null."""
    columns = {}
    for index, dim in enumerate(DIMENSIONS):
        explicit_size = number(f"{dim}_ft")
        extracted_size = extract_number(
            "dimensions", rf"(?i)({DECIMAL_PATTERN}){SPACE}*+{dim[0]}"
        )
        if rules.read_crossed_sizes:
            positional_size = extract_number(
                "dimensions", DIMENSIONS_PATTERN, index + 1
            )
            extracted_size = F.coalesce(extracted_size, positional_size)
        columns[f"{dim}_ft"] = F.coalesce(explicit_size, extracted_size)
        columns[f"{dim}_source"] = F.when(explicit_size.isNotNull(), "own").when(
            extracted_size.isNotNull(), "text"
        )
    return sites.withColumns(columns)


def read_counts(sites: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse face and play counts as integers, with defaults. Run after ``standardize_terms``."""
    is_digital = F.col("format_type").eqNullSafe(rules.digital_format)
    is_digital |= F.col("lighting_type").eqNullSafe(rules.digital_lighting)
    default_frequency = F.when(is_digital, rules.digital_plays_per_minute).otherwise(0)
    return sites.withColumns(
        {
            "digital": is_digital,
            "quantity": F.coalesce(F.nullifzero(whole_number("quantity")), F.lit(1)),
            "frequency_per_minute": F.coalesce(
                whole_number("frequency_per_minute"), default_frequency
            ),
        }
    )


def read_prices(sites: DataFrame) -> DataFrame:
    """Parse the minimal price and both monthly rates from free text."""
    return sites.withColumns({name: price(name) for name in PRICE_COLUMNS})


def rejection() -> Column:
    """Return the rejection reason: 'no_image', else 'no_coordinates', or null for a valid site."""
    is_image_missing = F.isnull("image_urls") | F.lower(strip("image_urls")).isin(
        *MISSING_IMAGE_VALUES
    )
    return F.when(is_image_missing, "no_image").when(
        ~has_coordinates(), "no_coordinates"
    )
