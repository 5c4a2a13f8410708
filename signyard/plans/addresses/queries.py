"""Address jobs over the ``geocoder_replies``, ``places`` and ``site_inventory`` tables."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.plans.addresses import cache, gazetteer, replies
from signyard.sources.tables import read_table
from signyard.sources.workspace import new_folder_path

CACHED_BEFORE = datetime(2025, 4, 1, tzinfo=UTC)


def recorded_addresses(spark: SparkSession, data_dir: str) -> replies.Addresses:
    """Return an address provider that parses recorded responses for the requested points only."""
    return partial(
        replies.address_table, read_table(spark, data_dir, "geocoder_replies")
    )


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address table, one row per point, from raw geocoder responses.

    Each point's latest response is used. If it failed, ``found`` is false and the address is null.
    """
    return replies.address_table(read_table(spark, data_dir, "geocoder_replies"))


def enrich_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each inventory row with its geocoded address, falling back to its own place names.

    Coordinates must match exactly. The resulting place names are shown in the row's listing.
    """
    inventory = read_table(spark, data_dir, "site_inventory")
    enriched_df = replies.with_addresses(inventory, parse_addresses(spark, data_dir))
    return enriched_df.select("row_id", "google_location", "city", "area", "street")


def refresh_address_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cached_before: datetime = CACHED_BEFORE,
) -> DataFrame:
    """Seed a cache with the older responses, then resolve cache misses from the newer ones.

    Recorded responses stub the geocoder; to use a real one, pass it to ``AddressCache.refresh``.
    The cache persists in ``out_dir``, so a rerun reports every point as 'cached' and makes no calls.
    """
    recorded_replies = read_table(spark, data_dir, "geocoder_replies")
    is_before_cutoff = F.col("fetched_at") < F.lit(cached_before)
    address_cache = cache.AddressCache(
        spark, out_dir or new_folder_path(spark, "address-cache")
    )
    address_cache.seed(replies.address_table(recorded_replies.filter(is_before_cutoff)))
    return address_cache.refresh(
        read_table(spark, data_dir, "site_inventory"),
        cache.recorded_geocoder(recorded_replies.filter(~is_before_cutoff)),
        replace(cache.GEOCODER_POLICY, delay_seconds=0),
    )


def gazetteer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an address table for the inventory's points from the gazetteer, with no geocoder.

    The result can be passed to any cleaning or listing step that accepts addresses. Points with no
    place within the search radius are omitted.
    """
    sites = read_table(spark, data_dir, "site_inventory")
    return gazetteer.gazetteer_address_table(
        sites, read_table(spark, data_dir, "places")
    )


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each inventory row's nearest known place within 250 metres.

    Unmatched rows are returned with null place columns. Ties are broken by lowest place id.
    """
    sites = read_table(spark, data_dir, "site_inventory").select("row_id", "lat", "lon")
    matches = gazetteer.nearest_places(sites, read_table(spark, data_dir, "places"))
    return salted_lookup(sites, matches, ["lat", "lon"], ["row_id"]).select(
        "row_id", "place_id", "name", "street", "area", "city", "distance_m"
    )
