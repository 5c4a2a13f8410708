"""Duplicate detection jobs over the ``site_rows`` and ``site_inventory`` tables."""

from pyspark.sql import DataFrame, SparkSession

from signyard.plans.duplicates import identities, nearby
from signyard.sources.tables import read_table


def shared_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site ids used by multiple vendors.

    The profile store is keyed only by id, so these sites overwrite each other there.
    ``last_vendor_id`` is the vendor that uploaded the id most recently.
    """
    return identities.find_shared_ids(read_table(spark, data_dir, "site_rows"))


def link_sites_by_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link sites across id changes and resale using shared photos.

    Returns one row per vendor, file and site id, with its group. Photos used by too many sites are
    treated as placeholders and ignored.
    """
    return identities.cluster_sites_by_photo(read_table(spark, data_dir, "site_rows"))


def near_duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physical sites listed in different sheets under different ids.

    Returns one row per same-format pair within 25 metres. When many offers are co-located,
    ``cluster_duplicate_sites`` reports the duplicates in far fewer rows.
    """
    return nearby.near_duplicates(read_table(spark, data_dir, "site_inventory"))


def cluster_duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster inventory rows into physical installations and find the cheapest offer for each.

    Same-format rows within 25 metres are linked transitively, so a line of poles forms one cluster.
    Every row is returned; rows without neighbours form singleton clusters.
    """
    return nearby.cluster_installations(read_table(spark, data_dir, "site_inventory"))
