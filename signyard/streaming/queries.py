"""Entry points for the streaming jobs over the input tables.

Each job processes the available files, stops, and returns its current result. When called again
with the same ``out_dir``, it resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from signyard.operators.calls import Service
from signyard.plans.addresses.queries import recorded_addresses
from signyard.plans.cleaning.steps import deduplicate_sites_with_counts
from signyard.plans.profiles.queries import get_call_policy, get_or_create_store
from signyard.plans.profiles.rehearsal import make_dry_run_service
from signyard.plans.profiles.store import LINK_COLUMNS, stored_title
from signyard.plans.runs.issues import hourly_issue_counts
from signyard.sources.tables import read_table, stream_table
from signyard.sources.workspace import new_folder_path
from signyard.streaming.files import FileCleaningStream
from signyard.streaming.links import LinkSyncStream
from signyard.streaming.profiles import EnrichmentStream, start_reply_upserts
from signyard.streaming.progress import ProgressStream
from signyard.streaming.runner import start_aggregate_upserts


def _run_available_now(
    aggregate_df: DataFrame, keys: list[str], out_dir: str
) -> DataFrame:
    query, table = start_aggregate_upserts(aggregate_df, keys, out_dir)
    query.awaitTermination()
    return table.read()


def stream_clean_vendor_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming vendor files, keeping the latest output per vendor and filename.

    An outdated or unprocessable file does not replace existing output. Returns the sites from the
    current version of each file.
    """
    job = FileCleaningStream(spark, out_dir or new_folder_path(spark, "file-stream"))
    addresses = recorded_addresses(spark, data_dir)
    job.start(
        stream_table(spark, data_dir, "vendor_files"), addresses
    ).awaitTermination()
    source_columns = ("file_id", "row_no", "vendor_id", "original_filename")
    numeric_columns = ("lat", "lon", "width_ft", "height_ft", "base_rate_per_month")
    return job.current_sites().select(
        *source_columns, "billboard_id", *numeric_columns, "location", "format_type"
    )


def stream_dedup_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate rows by upload and site id as they arrive incrementally and out of order.

    The row with the lowest row id is kept, so a late row can still replace the current one.
    """
    keys = ["upload_id", "billboard_id"]
    site_rows = stream_table(spark, data_dir, "site_rows").select(
        *keys, "row_id", "image_urls"
    )
    return _run_available_now(
        deduplicate_sites_with_counts(site_rows),
        keys,
        out_dir or new_folder_path(spark, "site-stream"),
    )


def enrich_arriving_inventory(
    inventory: DataFrame, data_dir: str, out_dir: str, service: Service | None = None
) -> DataFrame:
    """Enrich the available rows of an inventory stream, skipping sites in the initial store."""
    spark = inventory.sparkSession
    job = EnrichmentStream(spark, out_dir)
    job.start(
        inventory,
        service or make_dry_run_service(),
        get_or_create_store(spark, data_dir, out_dir),
        skip=read_table(spark, data_dir, "profile_store"),
        policy=get_call_policy(spark, service),
    ).awaitTermination()
    return job.results().drop("profile", "computed_at", "micro_batch")


def stream_profile_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Enrich inventory incrementally, so a restart processes only the remaining rows.

    Returns one outcome per input row: either skipped or the service's result.
    """
    inventory = stream_table(spark, data_dir, "site_inventory")
    out_dir = out_dir or new_folder_path(spark, "enrichment-stream")
    return enrich_arriving_inventory(inventory, data_dir, out_dir, service)


def stream_profile_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert profiles into the store from replies that may be late, out of order or duplicated.

    The profile with the latest ``received_at`` wins, regardless of processing order. Returns the
    store, with each profile's title.
    """
    out_dir = out_dir or new_folder_path(spark, "reply-stream")
    store = get_or_create_store(spark, data_dir, out_dir)
    replies = stream_table(spark, data_dir, "profile_replies")
    start_reply_upserts(replies, store, out_dir).awaitTermination()
    return store.read().select(
        "billboard_id", stored_title(), "computed_at", *LINK_COLUMNS
    )


def stream_link_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link profiles to listings as the listings are created.

    Only sites with new listings are written. Returns the links and listing count for every
    profile.
    """
    out_dir = out_dir or new_folder_path(spark, "link-stream")
    store = get_or_create_store(spark, data_dir, out_dir)
    job = LinkSyncStream(spark, out_dir)
    job.start(stream_table(spark, data_dir, "listings"), store).awaitTermination()
    links = store.read().select("billboard_id", *LINK_COLUMNS)
    return links.join(job.matched(), "billboard_id", "left").fillna(0, ["matches"])


def stream_live_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain live counters for every profile run as its log lines arrive.

    Returns one row per run, equal to its last row in ``running_progress``.
    """
    job = ProgressStream(spark, out_dir or new_folder_path(spark, "progress-stream"))
    job.start(stream_table(spark, data_dir, "log_lines")).awaitTermination()
    return job.counters()


def stream_issue_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count retries, errors and warnings per hour across all runs as log lines arrive.

    Many affected ``runs`` in one hour point to a shared cause, such as a bad connection.
    """
    counts = hourly_issue_counts(stream_table(spark, data_dir, "log_lines"))
    return _run_available_now(
        counts, ["window_start"], out_dir or new_folder_path(spark, "issue-stream")
    )
