"""Summary jobs over the ``site_inventory`` and ``site_rows`` tables."""

from pyspark.sql import DataFrame, SparkSession

from signyard.plans.addresses.queries import parse_addresses
from signyard.plans.addresses.replies import with_addresses
from signyard.plans.cleaning.inventory import get_priced_sites
from signyard.plans.cleaning.steps import deduplicate_sites, read_prices
from signyard.plans.insights import rates, sheets, sketches
from signyard.sources.tables import read_table


def sheet_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each inventory sheet: record count, distinct localities and mean size.

    Used as a sanity check before the sheet is submitted for profile generation.
    """
    return sheets.compute_sheet_statistics(
        read_table(spark, data_dir, "site_inventory")
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's sites per format and per lighting type, most frequent first.

    Values are not normalized, so misspellings show up at the bottom of the ranking.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    return sheets.value_counts(inventory, ["format_type", "lighting_type"])


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the site coordinates to plot on each sheet's map.

    Invalid coordinates are intentionally kept so that reviewers can spot them on the map.
    """
    return sheets.get_map_points(read_table(spark, data_dir, "site_inventory"))


def preview_sheets(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows of each inventory sheet for review.

    ``pos`` is the row number in file order.
    """
    return sheets.preview_sites(read_table(spark, data_dir, "site_inventory"), count)


def city_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply and monthly rates by city and format, with subtotals.

    Uses the geocoded city where available. Zero rates count as unpriced; medians are exact.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    return rates.build_rate_card(
        with_addresses(inventory, parse_addresses(spark, data_dir))
    )


def flag_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned rates that are outliers for their format, such as '1.5 Lakh' parsed as 1.5.

    A rate is flagged 'high' or 'low' if it differs from its format's median by more than 20x.
    """
    raw_rows = read_table(spark, data_dir, "site_rows")
    return rates.find_rate_outliers(get_priced_sites(raw_rows, ["format_type"]))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each upload's median price and price band.

    Uses a single-pass quantile sketch, for when the exact median used by cleaning is not needed.
    """
    raw_rows = read_table(spark, data_dir, "site_rows")
    return sketches.approx_price_percentiles(read_prices(deduplicate_sites(raw_rows)))


def approx_inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of uploaded sites and localities, per month and overall.

    Sites are keyed by vendor and id. Row counts are exact; distinct counts have about 1% error.
    """
    return sketches.approx_monthly_counts(read_table(spark, data_dir, "site_rows"))


def approx_placeholder_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder image values, which occur too frequently to be real photos.

    Placeholders pass image validation, so their sites would be listed without a real photo.
    """
    return sketches.find_frequent_photos(read_table(spark, data_dir, "site_rows"))
