"""Coverage and staleness checks for the links between profiles and listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.counts import conditional_counts
from signyard.functions.text import has_text
from signyard.operators.groups import salted_lookup
from signyard.plans.links.sync import build_site_links

NOT_SET = "Not Set"


def compute_link_coverage(store: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row counting profiles, listings, and profiles with both, one or no links set."""
    link_count = has_text("market_id").cast("int") + has_text("organization_id").cast(
        "int"
    )
    profiles = store.select(link_count.alias("links"))
    combined = profiles.unionByName(
        listings.selectExpr("true AS is_listing"), allowMissingColumns=True
    )
    return combined.select(
        conditional_counts(
            profiles="links IS NOT NULL",
            listings="is_listing",
            synced="links = 2",
            half_synced="links = 1",
            unsynced="links = 0",
        )
    )


def get_link_status(store: DataFrame) -> DataFrame:
    """Return each profile's content flag, links and sync time, formatted for operators."""
    is_synced = "organization_id IS NOT NULL AND market_id IS NOT NULL"
    return store.selectExpr(
        "billboard_id",
        "profile IS NOT NULL AS has_profile",
        f"nvl(organization_id, '{NOT_SET}') AS organization_id",
        f"nvl(market_id, '{NOT_SET}') AS market_id",
        f"{is_synced} AS synced",
        f"if({is_synced}, synced_at, NULL) AS synced_at",
    )


def detect_stale_links(store: DataFrame, listings: DataFrame) -> DataFrame:
    """Return profiles whose linked listing is missing, belongs to another site or is superseded."""
    current_links = build_site_links(listings).selectExpr(
        "billboard_id", "listed_as AS current_market_id"
    )
    stored_links = store.filter("market_id <> ''").select("billboard_id", "market_id")
    joined = stored_links.join(current_links, "billboard_id", "left")
    stale_links = joined.filter("market_id IS DISTINCT FROM current_market_id")
    listing_lookup = listings.selectExpr(
        "id AS market_id", "source_iid", "true AS is_listed"
    )
    stale_reason = (
        F.when(F.isnull("is_listed"), "listing_gone")
        .when(F.expr("source_iid = billboard_id AND source_iid <> ''"), "superseded")
        .otherwise("other_site")
    )
    enriched = salted_lookup(
        stale_links,
        listing_lookup,
        ["market_id"],
        ["billboard_id"],
        keys_like=stored_links,
    )
    return enriched.select(*stale_links.columns, stale_reason.alias("problem"))


def superseded(listings: DataFrame) -> DataFrame:
    """Return listings superseded by a newer listing of the same site, ``current_market_id``.

    ``other_organization`` flags those whose organization differs from that of the current link.
    """
    listings_with_source = listings.filter("source_iid <> ''")
    current_links = build_site_links(listings).withColumnRenamed(
        "billboard_id", "source_iid"
    )
    relisted = salted_lookup(
        listings_with_source,
        current_links.filter("matches > 1"),
        ["source_iid"],
        ["id"],
        "inner",
    )
    return relisted.filter("id <> listed_as").selectExpr(
        *listings.columns,
        "listed_as AS current_market_id",
        "(organization_id NOT IN ('', listed_by)) IS TRUE AS other_organization",
    )


def build_funnel(
    inventory: DataFrame, store: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count distinct sites per sheet, and how many are profiled, listed, both, and linked."""
    profiled_sites = store.filter(
        "profile IS NOT NULL AND billboard_id <> ''"
    ).selectExpr("billboard_id", "market_id", "true AS profiled", "false AS listed")
    listed_sites = listings.filter("source_iid <> ''").selectExpr(
        "source_iid AS billboard_id",
        "id AS market_id",
        "false AS profiled",
        "true AS listed",
    )
    flag_aggs = [F.max(name).alias(name) for name in ("profiled", "listed")]
    # A link is valid if a profile and a listing match on both site id and listing id.
    site_status = (
        profiled_sites.unionByName(listed_sites)
        .groupBy("billboard_id", "market_id")
        .agg(*flag_aggs)
        .groupBy("billboard_id")
        .agg(*flag_aggs, F.expr("max(profiled AND listed) AS linked"))
    )
    sheet_sites = inventory.select("sheet_id", "billboard_id")
    sites = salted_lookup(
        sheet_sites.distinct(),
        site_status,
        ["billboard_id"],
        ["sheet_id"],
        keys_like=sheet_sites,
    )
    stage_counts = conditional_counts(
        sites="billboard_id <> ''",
        profiled="profiled",
        listed="listed",
        profiled_and_listed="profiled AND listed",
        linked="linked",
    )
    return sites.groupBy("sheet_id").agg(*stage_counts)
