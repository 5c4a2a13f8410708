"""Change detection between consecutive uploads in a series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.operators.ordered import running
from signyard.plans.catalogue.series import SERIES_KEY, extract_uploads, with_version
from signyard.plans.cleaning.inventory import get_priced_sites
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.sources.workspace import materialize, run_concurrently

# Absolute tolerance for numeric comparisons, to ignore differences from notation or averaging.
TOLERANCE = 1e-7
COMPARED_COLUMNS = ("lat", "lon", "format_type", "lighting_type", "base_rate_per_month")
_STRING_COLUMNS = ("format_type", "lighting_type")


def _differs_expr(name: str) -> str:
    is_distinct = f"old.{name} IS DISTINCT FROM new.{name}"
    if name in _STRING_COLUMNS:
        return is_distinct
    return f"({is_distinct} AND (abs(old.{name} - new.{name}) <= {TOLERANCE}D) IS NOT TRUE)"


def _chain(raw_df: DataFrame) -> DataFrame:
    """Return each upload with its version and the previous and next uploads in its series."""
    uploads = materialize(with_version(extract_uploads(raw_df)))
    join_keys = [*SERIES_KEY, "version"]
    previous_uploads = uploads.selectExpr(
        *SERIES_KEY, "version + 1 AS version", "upload_id AS previous_id"
    )
    next_uploads = uploads.selectExpr(
        *SERIES_KEY,
        "version - 1 AS version",
        "upload_id AS next_id",
        "uploaded_at AS replaced_at",
    )
    return materialize(
        uploads.join(previous_uploads, join_keys, "left").join(
            next_uploads, join_keys, "left"
        )
    )


def _join_consecutive_versions(
    raw_df: DataFrame, columns: Sequence[str], rules: CleaningRules
) -> DataFrame:
    """Full outer join each upload's valid sites (``new``) to the previous upload's (``old``).

    A side is null where the site is absent, including before the first and after the last upload.
    """

    def materialize_valid_sites() -> DataFrame:
        sites = get_priced_sites(raw_df, ["billboard_id", *columns], rules)
        return materialize(
            sites.select("upload_id", "row_id", "billboard_id", *columns)
        )

    sites, version_chain = run_concurrently(
        raw_df.sparkSession, materialize_valid_sites, lambda: _chain(raw_df)
    )
    versioned_sites = salted_lookup(sites, version_chain, ["upload_id"], ["row_id"])
    # Including both upload ids keeps the join key unique when one of them is null.
    join_condition = F.expr(
        "old.upload_id = new.previous_id AND old.next_id = new.upload_id "
        "AND old.billboard_id = new.billboard_id"
    )
    return versioned_sites.alias("old").join(
        versioned_sites.alias("new"), join_condition, "full"
    )


def _coalesce_new_old(name: str) -> str:
    return f"nvl(new.{name}, old.{name}) AS {name}"


def detect_site_changes(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sites added, removed or changed by each re-uploaded file."""
    changed_fields_sql = ", ".join(
        f"if({_differs_expr(name)}, '{name}', NULL)" for name in COMPARED_COLUMNS
    )
    change_type_sql = (
        "CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed' "
        "ELSE 'changed' END"
    )
    return (
        _join_consecutive_versions(raw_df, COMPARED_COLUMNS, rules)
        .selectExpr(
            "nvl(new.upload_id, old.next_id) AS upload_id",
            _coalesce_new_old("billboard_id"),
            "nvl(old.upload_id, new.previous_id) AS previous_upload_id",
            f"{change_type_sql} AS change",
            f"if({change_type_sql} = 'changed', array_compact(array({changed_fields_sql})), array()) AS changed_fields",
            "old.base_rate_per_month AS old_rate",
            "new.base_rate_per_month AS new_rate",
        )
        .dropna(subset=["upload_id", "previous_upload_id"])
        .filter("change <> 'changed' OR size(changed_fields) > 0")
    )


def build_rate_history(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build each site's SCD Type 2 rate history; the current period has a null ``valid_to``.

    A change point is a version in which a site is added, removed or repriced. A period starts at
    a change point where the site is present and ends at the next change point.
    """
    site_key = ["billboard_id", *SERIES_KEY]
    change_points = materialize(
        _join_consecutive_versions(raw_df, ["base_rate_per_month"], rules)
        .filter(_differs_expr("base_rate_per_month"))
        .selectExpr(
            "new.upload_id AS first_upload_id",
            *map(_coalesce_new_old, site_key),
            "new.base_rate_per_month",
            "new.uploaded_at AS valid_from",
            "old.replaced_at",
            "nvl(new.version, old.version + 1) AS version",
        )
    )
    next_change_cols = {
        "next_break": F.col("version"),
        "valid_to": F.col("replaced_at"),
    }
    periods = running(
        change_points,
        site_key,
        -F.col("version"),
        latest=next_change_cols,
        inclusive=False,
    )
    return periods.filter("first_upload_id IS NOT NULL").selectExpr(
        "first_upload_id",
        *site_key,
        "base_rate_per_month",
        "valid_from",
        "valid_to",
        "next_break - version AS uploads",
    )
