"""Link jobs over the ``profile_store`` and ``listings`` tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signyard.plans.links import audit, sync
from signyard.plans.profiles.queries import AS_OF, get_or_create_store
from signyard.sources.tables import read_table
from signyard.sources.workspace import new_folder_path


def _read_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_store")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings").select(*sync.LISTING_LINK_COLUMNS)


def sync_profile_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update matching profiles in the store with their listing and organization ids.

    No profiles are inserted or deleted, and ``updated`` flags those that matched a listing.
    ``out_dir`` contains the ``store``, initialized from the input table, and a ``sync_report`` with
    summary counts and unmatched listings.
    """
    out_dir = out_dir or new_folder_path(spark, "link-sync")
    store = get_or_create_store(spark, data_dir, out_dir)
    result = sync.sync_links(
        store, _listings(spark, data_dir), f"{out_dir}/sync_report", as_of
    )
    return store.profiles.read().join(result.links, "billboard_id")


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary counts of a link sync without writing anything.

    Returns one row that counts every listing as matched, not found or missing a source id.
    """
    return sync.summary(
        _listings(spark, data_dir), _read_profile_store(spark, data_dir)
    )


def unmatched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose source site has no stored profile.

    Ids must match exactly, so this includes ids that differ only in padding or case.
    """
    return sync.unmatched(
        _listings(spark, data_dir), _read_profile_store(spark, data_dir)
    )


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles, listings and linked profiles across the whole store.

    Returns one row. A link counts as set even if its listing no longer exists; use
    ``find_stale_links`` to detect those.
    """
    return audit.compute_link_coverage(
        _read_profile_store(spark, data_dir), _listings(spark, data_dir)
    )


def profile_link_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each profile has content and both links, and when it was synced.

    Missing links are shown as 'Not Set'. Filter on ``synced`` for fully linked profiles.
    """
    return audit.get_link_status(_read_profile_store(spark, data_dir))


def find_stale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale links, which the sync itself never clears.

    Each row includes the ``problem`` and the listing that the profile should point to, if any.
    """
    return audit.detect_stale_links(
        _read_profile_store(spark, data_dir), _listings(spark, data_dir)
    )


def superseded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that the sync does not link because their site has a newer listing.

    These are either marketplace duplicates or sites listed by two different organizations.
    """
    return audit.superseded(_listings(spark, data_dir))


def site_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites per sheet that have a stored profile, a listing and a valid link.

    Sites are counted by distinct id, so duplicate rows and listings do not inflate any stage.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    return audit.build_funnel(
        inventory, _read_profile_store(spark, data_dir), _listings(spark, data_dir)
    )
