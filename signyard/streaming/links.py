"""Streaming job that links profiles to newly created listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signyard.plans.links.sync import build_site_links, with_links
from signyard.plans.profiles.store import LINK_COLUMNS, ProfileStore
from signyard.sources.keyed import KeyedTable
from signyard.sources.workspace import materialize, run_concurrently
from signyard.streaming.runner import start_stream

SOURCES_SCHEMA = "billboard_id string, matches bigint, has_profile boolean"


class LinkSyncStream:
    """Updates links on existing profiles (no inserts) and counts listings per source id."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        self._sources = KeyedTable(
            spark, f"{out_dir}/sources", SOURCES_SCHEMA, ["billboard_id"]
        )

    def start(
        self, listings: DataFrame, store: ProfileStore, interval: str | None = None
    ) -> StreamingQuery:
        """Sync links from a stream of listings, keeping each site's best links so far in state.

        Each micro-batch reads only the store partitions that contain its sites.
        """

        def sync_batch(batch_df: DataFrame, _: int) -> None:
            links = materialize(batch_df)
            stored_links = store.read(links).select("billboard_id", *LINK_COLUMNS)
            updated_links = with_links(
                stored_links, links, F.col("listed_at"), "inner"
            ).drop("updated")
            profile_ids = stored_links.selectExpr("billboard_id", "true AS has_profile")
            sources = links.select("billboard_id", "matches").join(
                profile_ids, "billboard_id", "left"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: store.links.upsert(updated_links),
                lambda: self._sources.upsert(sources.fillna(False)),
            )

        site_links = build_site_links(listings, F.max("created_at").alias("listed_at"))
        return start_stream(site_links, sync_batch, self.out_dir, interval)

    def matched(self) -> DataFrame:
        """Return the linked site ids, with their listing counts in ``matches``."""
        return self._sources.read().filter("has_profile").drop("has_profile")

    def unmatched(self) -> DataFrame:
        """Return the source ids that had no profile when they were last listed."""
        sources = self._sources.read().filter("NOT has_profile")
        return sources.selectExpr("billboard_id AS source_iid", "matches AS listings")
