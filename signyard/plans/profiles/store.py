"""The profile store: one row per site id, holding its profile and its marketplace links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.functions.documents import parse_object_lenient
from signyard.sources.folders import Folder
from signyard.sources.keyed import KeyedTable
from signyard.sources.spool import SpoolWriter, read_spool
from signyard.sources.tables import create_empty_df
from signyard.sources.workspace import run_concurrently

PROFILES_SCHEMA = "billboard_id string, profile string, computed_at timestamp"
LINKS_SCHEMA = (
    "billboard_id string, market_id string, organization_id string, synced_at timestamp"
)
LINK_COLUMNS = ("market_id", "organization_id", "synced_at")
# Sort keys for deduplication: the last answer for each site is kept.
RUN_ORDER = ("sheet_id", "batch_num", "pos")
ARRIVAL_ORDER = ("received_at", "sheet_id", "batch_num", "attempt", "pos")


def stored_title() -> Column:
    """Extract the stored profile's top-level title; null if missing or the JSON is invalid."""
    return parse_object_lenient("profile", "title string")["title"].alias("title")


def get_latest_successful_profiles(
    answers: DataFrame, order_by: Sequence[str], computed_at: Column
) -> DataFrame:
    """Return each site's latest successful ``profile``, even if null, and its ``computed_at``."""
    latest = F.max_by(
        F.struct("profile", computed_at.alias("computed_at")), F.struct(*order_by)
    )
    return (
        answers.filter("status = 'success' AND billboard_id IS NOT NULL")
        .groupBy("billboard_id")
        .agg(latest.alias("last"))
        .select("billboard_id", "last.*")
    )


def merged_store(existing: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Return the store's rows with new profiles upserted, and the ``action`` applied to each."""
    updates = new_profiles.selectExpr(
        "billboard_id", "struct(profile, computed_at) AS fresh"
    )
    joined = existing.withColumn("was_stored", F.lit(True)).join(
        updates, "billboard_id", "full"
    )
    return joined.selectExpr(
        "billboard_id",
        "CASE WHEN fresh IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END "
        "AS action",
        "if(fresh IS NULL, profile, fresh.profile) AS profile",
        "if(fresh IS NULL, computed_at, fresh.computed_at) AS computed_at",
        *LINK_COLUMNS,
    )


class ProfileTable(KeyedTable):
    """Profile table with a staging area (the inbox) that running tasks write to batch by batch.

    Staged rows are merged on read and override stored rows. The inbox lives in the table's latest
    version directory, so the write that commits its rows also retires it atomically. After a crash,
    staged rows remain visible.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PROFILES_SCHEMA, ["billboard_id"])

    def open_inbox(self) -> SpoolWriter:
        """Return an inbox writer for records with the table's columns plus ``RUN_ORDER``."""
        self.seed(create_empty_df(self.spark, self.schema))
        self._absorb_inbox()
        return SpoolWriter(Folder(self.spark, self._inbox_path()).uri())

    def close_inbox(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which supersede the entire contents of the inbox."""
        super().upsert(rows)

    def upsert(self, rows: DataFrame) -> DataFrame:
        self._absorb_inbox()
        return super().upsert(rows)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        staged, stored = self._arrived(), super().read(keys)
        if staged is None:
            return stored
        staged = staged if keys is None else staged.join(keys, self.keys, "left_semi")
        return staged.unionByName(stored.join(staged, self.keys, "left_anti"))

    def _absorb_inbox(self) -> None:
        if (staged := self._arrived()) is not None:
            self.close_inbox(staged)

    def _arrived(self) -> DataFrame | None:
        """Return each site's latest staged profile, or None if there is no inbox."""
        if not (
            self.exists() and Folder(self.spark, path := self._inbox_path()).exists()
        ):
            return None
        schema = ", ".join([self.schema, *(f"{name} bigint" for name in RUN_ORDER)])
        successes = read_spool(self.spark, path, schema).withColumn(
            "status", F.lit("success")
        )
        return get_latest_successful_profiles(
            successes, RUN_ORDER, F.col("computed_at")
        )

    def _inbox_path(self) -> str:
        return f"{next(self._newest_first())[1]}/_inbox/profiles"


class ProfileStore:
    """Profile store backed by two tables with the same key in shared storage.

    Profile jobs write only ``profiles`` and the sync writes only ``links``. Profile updates thus
    preserve links without reading them, syncs never rewrite profiles, and both can run in parallel.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.profiles = ProfileTable(spark, f"{path}/profiles")
        self.links = KeyedTable(spark, f"{path}/links", LINKS_SCHEMA, ["billboard_id"])

    def seed(self, rows: DataFrame) -> None:
        """Initialize the store from a ``profile_store`` table, unless the store already exists."""
        run_concurrently(
            rows.sparkSession,
            lambda: self.profiles.seed(rows.drop(*LINK_COLUMNS)),
            lambda: self.links.seed(rows.select("billboard_id", *LINK_COLUMNS)),
        )

    def read(self, sites: DataFrame | None = None) -> DataFrame:
        """Read profiles with their links, optionally limited to ``sites`` by partition pruning."""
        return self.profiles.read(sites).join(
            self.links.read(sites), "billboard_id", "left"
        )
