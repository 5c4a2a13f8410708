"""Data quality reports on rejected rows and imputed values, so vendors can correct their data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.counts import conditional_counts
from signyard.functions.text import strip
from signyard.operators.barrier import with_columns_barrier
from signyard.operators.groups import salted_lookup
from signyard.plans.cleaning import steps
from signyard.plans.cleaning.imputation import IS_RATE_MISSING, IS_SIZE_MISSING
from signyard.plans.cleaning.inventory import parse_sites
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules


def get_rejected_rows(
    raw_rows: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that cleaning rejects, with their original values and a ``reason``.

    ``site_id`` is the trimmed id. For duplicates, ``first_row_id`` is the row deduplication kept.
    """
    keyed = raw_rows.withColumn("site_id", strip("billboard_id"))
    duplicate_keys = (
        keyed.filter("billboard_id IS NOT NULL")
        .groupBy("upload_id", "site_id")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    reason = (
        F.when(F.isnull("site_id"), "no_id")
        .when(F.expr("first_row_id < row_id"), "duplicate")
        .otherwise(steps.rejection())
    )
    joined = salted_lookup(keyed, duplicate_keys, ["upload_id", "site_id"], ["row_id"])
    return (
        with_columns_barrier(steps.read_position(joined, rules), reason=reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            *keyed.columns, "reason", "nullif(first_row_id, row_id) AS first_row_id"
        )
    )


def build_vendor_scorecard(
    raw_rows: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each vendor's rows by outcome, and its valid rows that need an imputed size or rate.

    A value is imputed if and only if it is missing from the row, so no statistics are needed here.
    """
    input_counts = raw_rows.groupBy("vendor_id").agg(
        F.count_distinct("upload_id").alias("uploads"),
        F.count("*").alias("input_rows"),
        F.count_if(F.isnull("billboard_id")).alias("no_id"),
    )
    outcome_aggregates = conditional_counts(
        kept="true",
        no_image="rejection = 'no_image'",
        no_coordinates="rejection = 'no_coordinates'",
        valid_rows="rejection IS NULL",
        guessed_sizes=f"rejection IS NULL AND {IS_SIZE_MISSING}",
        guessed_rates=f"rejection IS NULL AND {IS_RATE_MISSING}",
    )
    outcome_counts = (
        parse_sites(raw_rows, rules).groupBy("vendor_id").agg(*outcome_aggregates)
    )
    return (
        input_counts.join(outcome_counts, "vendor_id", "left")
        .fillna(0)
        .selectExpr(
            *input_counts.columns,
            "input_rows - no_id - kept AS duplicates",
            "no_image",
            "no_coordinates",
            "valid_rows",
            "guessed_sizes",
            "guessed_rates",
            "valid_rows / input_rows AS valid_share",
        )
    )
