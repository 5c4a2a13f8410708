"""Upsert exported listings into the marketplace table without creating duplicates for a site."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.times import audit_timestamp
from signyard.operators.groups import top_n_per_group
from signyard.plans.listings.builder import LISTING_COLUMNS
from signyard.sources.published import Published, save_table
from signyard.sources.workspace import run_concurrently

# Columns managed by the marketplace, which an import never overwrites.
PRESERVED_COLUMNS = ("id", "organization_id", "created_at")


class ImportResult(NamedTuple):
    """The merged table, the upserts with their ``action``, and skipped rows with no site id."""

    listings: DataFrame
    changes: DataFrame
    without_id: DataFrame


def build_listing_upserts(
    existing: DataFrame, offers: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Build one upsert per site from its latest offer, ordered by ``received_at`` and ``row_id``.

    If the site is already listed, its listing with the highest id (the one the link sync uses) is
    'updated'. Otherwise a listing is 'inserted' with an id derived from ``row_id``. Site ids must
    match exactly.
    """
    newest_first = [F.desc("received_at"), F.desc("row_id")]
    latest_offers = top_n_per_group(
        offers.filter("source_iid <> ''"), ["source_iid"], newest_first, 1, "recency"
    )
    current_listings = existing.groupBy("source_iid").agg(
        F.max(F.struct(*PRESERVED_COLUMNS)).alias("standing")
    )
    new_id = F.expr("'import-' || row_id AS id")
    created_at = audit_timestamp(as_of).alias("created_at")
    preserved_values = F.coalesce(
        "standing", F.struct(new_id, "organization_id", created_at)
    )
    return (
        latest_offers.join(current_listings, "source_iid", "left")
        .withColumns({name: preserved_values[name] for name in PRESERVED_COLUMNS})
        .withColumn("action", F.expr("if(standing IS NULL, 'inserted', 'updated')"))
        .select("action", "row_id", "id", "created_at", *LISTING_COLUMNS)
    )


def upsert_offers(
    existing: DataFrame, offers: DataFrame, out_dir: str, as_of: datetime | None = None
) -> ImportResult:
    """Upsert offers into the listings table and publish it atomically. No listings are deleted.

    The target is the table last published to ``out_dir``, or a copy of ``existing`` on the first
    run. The import is idempotent. Raises ``ValueError`` if a new listing's id already belongs to
    another site, which happens when row ids are reused.
    """
    spark = offers.sparkSession
    output = Published(offers.sparkSession, out_dir)
    existing = output.read("listings") if output.current() else existing
    missing_id_rows = offers.filter("nvl(source_iid, '') = ''").select(
        "sheet_id", "row_id", "title"
    )
    with output.replacement() as folder:
        changes, without_id = run_concurrently(
            spark,
            lambda: save_table(
                build_listing_upserts(existing, offers, as_of), f"{folder}/changes"
            ),
            lambda: save_table(missing_id_rows, f"{folder}/without_id"),
        )
        new_ids = changes.filter("action = 'inserted'").select("id")
        if conflict := new_ids.join(existing, "id", "left_semi").first():
            raise ValueError(
                f"The listing id {conflict.id} already belongs to another site"
            )
        unchanged = existing.join(changes, "id", "left_anti")
        merged = changes.drop("action", "row_id").unionByName(
            unchanged, allowMissingColumns=True
        )
        return ImportResult(
            save_table(merged, f"{folder}/listings"), changes, without_id
        )
