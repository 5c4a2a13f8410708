"""Upload series, keyed by vendor and file name, and the catalogue of their latest sites."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.operators.ordered import with_rank
from signyard.plans.cleaning.imputation import impute_missing_values, with_statistics
from signyard.plans.cleaning.inventory import parse_sites
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.sources.published import Journal, Published, save_table
from signyard.sources.workspace import materialize

SERIES_KEY = ["vendor_id", "file_name"]
CATALOGUE_COLUMNS = (
    *SERIES_KEY,
    "billboard_id",
    "upload_id",
    "version",
    "row_id",
    "lat",
    "lon",
    "format_type",
    "width_ft",
    "height_ft",
    "base_rate_per_month",
)
_STORED_COLUMNS = (
    "delivery",
    *(name for name in CATALOGUE_COLUMNS if name not in (*SERIES_KEY, "version")),
)
_IMPUTATION_COLUMNS = (
    "width_source",
    "height_source",
    "minimal_price",
    "card_rate_per_month",
)


def extract_uploads(raw_df: DataFrame) -> DataFrame:
    """Return one row per upload, with the vendor, file name and timestamp of its first row."""
    first_row = F.min_by(F.struct(*SERIES_KEY, "uploaded_at"), "row_id").alias("first")
    return raw_df.groupBy("upload_id").agg(first_row).select("upload_id", "first.*")


def with_version(uploads: DataFrame) -> DataFrame:
    """Add ``version``, each upload's 1-based sequence number within its series."""
    return with_rank(uploads, SERIES_KEY, ["uploaded_at", "upload_id"], "version")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload in each series, with the series' upload count as ``version``."""
    return uploads.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"),
        F.count("*").alias("version"),
    )


def refresh_catalogue(
    raw_df: DataFrame, out_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert complete uploads into the catalogue at ``out_dir`` and return its sites.

    The latest upload in a series supersedes all earlier ones; other series are unaffected. Only
    the latest uploads are cleaned and have their sites written. The catalogue tracks every
    ingested upload, so late-arriving or duplicate batches are safe. A batch (``delivery``) is
    never read again once all its uploads have been superseded.
    """
    spark = raw_df.sparkSession
    batch_id = uuid.uuid4().hex
    uploads_table = Published(spark, f"{out_dir}/uploads")
    uploads = incoming_uploads = extract_uploads(raw_df).withColumn(
        "delivery", F.lit(batch_id)
    )
    if uploads_table.current():
        uploads = incoming_uploads.unionByName(
            uploads_table.read().join(incoming_uploads, "upload_id", "left_anti")
        )

    # Sites become visible only after the uploads that reference their batch are published.
    with uploads_table.replacement() as staging_dir:
        uploads = save_table(uploads, staging_dir)
        latest_uploads = get_latest_uploads(uploads).join(
            uploads.select("upload_id", "delivery"), "upload_id"
        )
        latest_uploads = materialize(latest_uploads)
        changed_uploads = latest_uploads.filter(F.col("delivery") == batch_id)
        parsed_sites = parse_sites(
            _join_uploads(raw_df.drop(*SERIES_KEY), changed_uploads, ["upload_id"]),
            rules,
        )
        parsed_sites = materialize(
            parsed_sites.select(*_STORED_COLUMNS, *_IMPUTATION_COLUMNS, "rejection")
        )
        sites_with_stats = with_statistics(
            parsed_sites.filter("rejection IS NULL"), parsed_sites
        )
        sites = impute_missing_values(sites_with_stats, rules).select(*_STORED_COLUMNS)
        sites_journal = Journal(spark, f"{out_dir}/sites", sites.schema.toDDL())
        sites_journal.append(sites, batch_id)
    active_batch_sites = sites_journal.read(latest_uploads.select("delivery"))
    return _join_uploads(
        active_batch_sites, latest_uploads, ["upload_id", "delivery"]
    ).select(*CATALOGUE_COLUMNS)


def _join_uploads(df: DataFrame, uploads: DataFrame, join_keys: list[str]) -> DataFrame:
    return salted_lookup(df, uploads, join_keys, ["row_id"], "inner")
