"""Imputation of missing sizes and rates from per-upload statistics.

Statistics cover all deduplicated sites in an upload, including invalid ones. The optional
``has_format`` and ``has_price`` flags disable imputation for files missing the column it requires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import attach, group_totals, lookup_join, salted_lookup
from signyard.operators.medians import exact_medians
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.plans.cleaning.steps import DIMENSIONS

IS_SIZE_MISSING = "(width_ft IS NULL OR height_ft IS NULL)"
IS_RATE_MISSING = "(base_rate_per_month IS NULL AND minimal_price IS NULL)"

_UPLOAD_FORMAT_KEY = ("upload_id", "format_type")
_SIZE_AGGREGATES = {
    "width_sum": "sum(width_ft)",
    "width_count": "count(width_ft)",
    "height_sum": "sum(height_ft)",
    "height_count": "count(height_ft)",
}


def impute_sizes(sites: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Impute sizes from the standard shelter size, the upload's per-format mean, or the default."""
    return _fill_sizes(
        attach(sites, _compute_size_totals(sites), _UPLOAD_FORMAT_KEY, "row_id"), rules
    )


def impute_rates(sites: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Impute rates from the site's minimal price, the upload's median price, or the default."""
    sites_with_stats = salted_lookup(
        sites, _compute_median_prices(sites), ["upload_id"], ["row_id"]
    )
    return _fill_rates(sites_with_stats, rules)


def with_statistics(sites: DataFrame, all_sites: DataFrame) -> DataFrame:
    """Add size and price statistics computed over ``all_sites`` to ``sites`` in a single join."""
    statistics = lookup_join(
        _compute_size_totals(all_sites),
        _compute_median_prices(all_sites),
        ["upload_id"],
    )
    return attach(sites, statistics, _UPLOAD_FORMAT_KEY, "row_id")


def impute_missing_values(
    sites_with_stats: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Impute sizes and rates after ``with_statistics``; complete rows may have null statistics."""
    return _fill_rates(_fill_sizes(sites_with_stats, rules), rules)


def _compute_size_totals(sites: DataFrame) -> DataFrame:
    aggregates = {name: F.expr(sql) for name, sql in _SIZE_AGGREGATES.items()}
    return group_totals(sites, _UPLOAD_FORMAT_KEY, "row_id", **aggregates)


def _compute_median_prices(sites: DataFrame) -> DataFrame:
    medians = exact_medians(sites, ["upload_id"], "minimal_price", "median_price")
    return medians.select("upload_id", "median_price")


def _flag_or_true(sites: DataFrame, name: str) -> Column:
    return F.col(name) if name in sites.columns else F.lit(True)


def _coalesce_with_source(candidates: dict[str, Column]) -> tuple[Column, Column]:
    """Return the first non-null candidate value and the name of its source."""
    sources = (F.when(value.isNotNull(), name) for name, value in candidates.items())
    return F.coalesce(*candidates.values()), F.coalesce(*sources)


def _fill_sizes(sites_with_stats: DataFrame, rules: CleaningRules) -> DataFrame:
    enabled = _flag_or_true(sites_with_stats, "has_format")
    columns = {}
    for dim, shelter_ft, default_ft in zip(
        DIMENSIONS, rules.shelter_size, rules.default_size
    ):
        imputed_size, source = _coalesce_with_source(
            {
                "shelter": F.when(
                    F.col("format_type") == rules.shelter_format, shelter_ft
                ),
                "mean": F.try_divide(f"{dim}_sum", f"{dim}_count"),
                "default": F.lit(default_ft),
            }
        )
        columns[f"{dim}_ft"] = F.coalesce(f"{dim}_ft", F.when(enabled, imputed_size))
        columns[f"{dim}_source"] = F.coalesce(f"{dim}_source", F.when(enabled, source))
    return sites_with_stats.withColumns(columns).drop(*_SIZE_AGGREGATES)


def _fill_rates(sites_with_stats: DataFrame, rules: CleaningRules) -> DataFrame:
    base_rate, source = _coalesce_with_source(
        {
            "own": F.col("base_rate_per_month"),
            "minimal": F.col("minimal_price"),
            "median": F.nullifzero("median_price"),
            "default": F.when(
                _flag_or_true(sites_with_stats, "has_price"), rules.default_rate
            ),
        }
    )
    card_rate = F.coalesce("card_rate_per_month", base_rate * rules.card_markup)
    rates = {
        "base_rate_per_month": base_rate,
        "card_rate_per_month": card_rate,
        "base_source": source,
        "base_rate_per_unit": base_rate,
        "card_rate_per_unit": card_rate,
    }
    return sites_with_stats.withColumns(rates).drop("median_price")
