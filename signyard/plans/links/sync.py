"""Update-only sync of listing and organization ids to matching profiles."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.text import empty_as_null, has_text
from signyard.functions.times import audit_timestamp
from signyard.operators.groups import salted_lookup
from signyard.plans.profiles.store import LINK_COLUMNS, ProfileStore
from signyard.sources.published import Published, save_table
from signyard.sources.workspace import run_concurrently

LISTING_LINK_COLUMNS = ("id", "source_iid", "organization_id")


class SyncResult(NamedTuple):
    """Output of a sync: every profile's links, summary counts and unmatched listings."""

    links: DataFrame
    summary: DataFrame
    unmatched: DataFrame


def build_site_links(listings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest listing id, latest non-empty organization id and listing count per site.

    Listing ids increase over time, so the maximum id is the latest.
    """
    has_organization = has_text("organization_id")
    return (
        listings.filter("source_iid <> ''")
        .groupBy(F.col("source_iid").alias("billboard_id"))
        .agg(
            F.max("id").alias("listed_as"),
            F.max_by("organization_id", F.when(has_organization, F.col("id"))).alias(
                "listed_by"
            ),
            F.count("*").alias("matches"),
            *extra_aggs,
        )
    )


def with_links(
    store: DataFrame, links: DataFrame, synced_at: Column, how: str
) -> DataFrame:
    """Apply ``build_site_links`` output to profiles, keeping stored values where it has none."""
    is_matched = F.isnotnull("listed_as")
    return (
        store.join(links, "billboard_id", how)
        .withColumns(
            {
                "market_id": F.coalesce("listed_as", "market_id"),
                "organization_id": F.coalesce("listed_by", "organization_id"),
                "synced_at": F.when(is_matched, synced_at).otherwise(
                    F.col("synced_at")
                ),
                "updated": is_matched,
            }
        )
        .select(*store.columns, "updated")
    )


def unmatched(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Return listings that reference a source site with no stored profile."""
    listings_with_source = listings.select(*LISTING_LINK_COLUMNS).filter(
        "source_iid <> ''"
    )
    stored_ids = store.select(F.col("billboard_id").alias("source_iid"))
    return salted_lookup(
        listings_with_source, stored_ids, ["source_iid"], ["id"], "left_anti"
    )


def summary(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Count listings by outcome in one row. The write is atomic, so all matches are updated."""
    source_counts = listings.groupBy(
        empty_as_null("source_iid").alias("billboard_id")
    ).count()
    stored_ids = store.selectExpr("billboard_id", "true AS is_stored")
    conditions = {
        "total_listings": "true",
        "no_source": "billboard_id IS NULL",
        "matched": "is_stored",
        "updated": "is_stored",
        "not_found": "billboard_id IS NOT NULL AND is_stored IS NULL",
    }
    return source_counts.join(stored_ids, "billboard_id", "left").selectExpr(
        *(
            f"nvl(sum(count) FILTER (WHERE {c}), 0) AS {name}"
            for name, c in conditions.items()
        ),
        "count(is_stored) AS profiles_touched",
    )


def sync_links(
    store: ProfileStore,
    listings: DataFrame,
    report_dir: str,
    as_of: datetime | None = None,
) -> SyncResult:
    """Atomically update the store's profile links from ``listings`` and publish a report."""
    if not store.profiles.exists():
        raise FileNotFoundError(f"There is no profile store at {store.path}")
    spark = listings.sparkSession
    stored_links = store.read().select("billboard_id", *LINK_COLUMNS)
    merged_links = with_links(
        stored_links, build_site_links(listings), audit_timestamp(as_of), "left"
    )
    with Published(spark, report_dir).replacement() as folder:
        # The saved links cover every profile, so the reports avoid merging the store again.
        saved_links = store.links.replace(merged_links)
        reports = run_concurrently(
            spark,
            lambda: save_table(summary(listings, saved_links), f"{folder}/summary"),
            lambda: save_table(unmatched(listings, saved_links), f"{folder}/unmatched"),
        )
        return SyncResult(saved_links, *reports)
