"""Inventory cleaning job: deduplicate, impute and validate each upload independently.

Step order affects the result. Deduplication keeps an invalid first row over a valid duplicate, and
rows that fail validation still contribute to the means and the median.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.counts import conditional_counts
from signyard.plans.addresses.replies import Addresses
from signyard.plans.cleaning import imputation, steps
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.sources.csv_tables import write_csv
from signyard.sources.published import Published, save_table
from signyard.sources.tables import RAW_COLUMNS, SITE_COLUMNS, require_columns
from signyard.sources.workspace import materialize, run_concurrently

CLEAN_COLUMNS = (*(name for name in SITE_COLUMNS if name != "locality"), "locality")


class CleaningResult(NamedTuple):
    """The valid sites from a cleaning job and its metrics per upload or file."""

    sites: DataFrame
    metrics: DataFrame


def parse_sites(raw_rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return one typed row per upload and site with its ``rejection``, without imputation."""
    return (
        steps.deduplicate_sites(raw_rows)
        .transform(steps.standardize_terms, rules)
        .transform(steps.read_position, rules)
        .transform(steps.read_sizes, rules)
        .transform(steps.read_counts, rules)
        .transform(steps.read_prices)
        .withColumn("rejection", steps.rejection())
        .drop(*steps.POSITION_COLUMNS, "dimensions", "position_source", "digital")
    )


def get_priced_sites(
    raw_rows: DataFrame, columns: Sequence[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid sites with rates and the given ``parse_sites`` columns, pruning the rest."""
    required_columns = dict.fromkeys(
        ["upload_id", "row_id", "rejection", *steps.PRICE_COLUMNS, *columns]
    )
    sites = materialize(parse_sites(raw_rows, rules).select(*required_columns))
    return imputation.impute_rates(sites, rules).filter("rejection IS NULL")


def clean_and_validate(
    raw_rows: DataFrame, addresses: Addresses, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate, reverse geocode and impute all sites. Valid sites have a null ``rejection``.

    Raw rows are keyed by ``upload_id`` and ``row_id``; extra columns are passed through. The
    result is a projection of two materialized tables, so it is cheap to reuse.
    """
    require_columns(
        raw_rows.columns, ("upload_id", "row_id", *RAW_COLUMNS), "clean sites"
    )
    sites = materialize(steps.normalize_place_names(parse_sites(raw_rows, rules)))
    # Most sites have no missing values, so they skip both joins and the second write.
    is_incomplete = F.expr(
        f"needs_location OR {imputation.IS_SIZE_MISSING} OR {imputation.IS_RATE_MISSING}"
    )
    geocoded = steps.fill_locations(sites.filter(is_incomplete), addresses)
    sites_with_stats = materialize(imputation.with_statistics(geocoded, sites))
    all_sites = sites.filter(~is_incomplete).unionByName(
        sites_with_stats, allowMissingColumns=True
    )
    return imputation.impute_missing_values(all_sites, rules)


def count_input_rows(raw_rows: DataFrame) -> DataFrame:
    """Count the raw rows in each upload."""
    return raw_rows.groupBy("upload_id").agg(F.count("*").alias("input_rows"))


def compute_step_metrics(geocoded: DataFrame, input_counts: DataFrame) -> DataFrame:
    """Compute each upload's status and the row counts received, filled and dropped per step."""
    counts = geocoded.groupBy("upload_id").agg(
        *conditional_counts(
            deduped_rows="true",
            empty_location="needs_location",
            geocode_success="needs_location AND location IS NOT NULL",
            geocode_failed="needs_location AND location IS NULL",
            dropped_images="rejection = 'no_image'",
            dropped_coords="rejection = 'no_coordinates'",
            validated_rows="rejection IS NULL",
        )
    )
    status = F.expr(
        "if(validated_rows < deduped_rows, 'SUCCESS_WITH_DROPS', 'SUCCESS')"
    )
    return (
        input_counts.join(counts, "upload_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def clean_and_publish(
    raw_rows: DataFrame,
    addresses: Addresses,
    out_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningResult:
    """Clean all uploads and publish the valid sites as ``csv``, with ``metrics`` per upload."""
    validated = clean_and_validate(
        raw_rows.select("upload_id", "row_id", *RAW_COLUMNS), addresses, rules
    )
    sites = validated.filter("rejection IS NULL").select(
        "row_id", "upload_id", *CLEAN_COLUMNS
    )
    with Published(raw_rows.sparkSession, out_dir).replacement() as version_dir:
        _, metrics = run_concurrently(
            raw_rows.sparkSession,
            lambda: write_csv(sites, f"{version_dir}/csv"),
            lambda: save_table(
                compute_step_metrics(validated, count_input_rows(raw_rows)),
                f"{version_dir}/metrics",
            ),
        )
        return CleaningResult(sites, metrics)
