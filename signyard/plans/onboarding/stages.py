"""Onboarding pipeline stages. Each reads its upstream outputs from a shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.functions.counts import conditional_counts
from signyard.operators.calls import CallPolicy, Service
from signyard.operators.groups import salted_lookup
from signyard.operators.ordered import with_rank
from signyard.plans.addresses.replies import Addresses
from signyard.plans.cleaning.files import clean_files_and_publish
from signyard.plans.intake.fields import Field
from signyard.plans.intake.uploads import ingest_files
from signyard.plans.links.sync import LISTING_LINK_COLUMNS, sync_links
from signyard.plans.listings.builder import Seller, publish_listings, to_listings
from signyard.plans.profiles.results import outcomes_with_skipped
from signyard.plans.profiles.run import ProfileRun, RunOptions
from signyard.plans.profiles.store import ProfileStore, stored_title
from signyard.sources.published import Published
from signyard.sources.tables import SITE_COLUMNS
from signyard.sources.vendor_files import open_files

_ROW_KEY = ["sheet_id", "row_id"]


class Onboarding:
    """Onboarding stages, to be called in order. Each accepted file becomes one sheet.

    ``list_sites`` and ``profile_sites`` can run concurrently, as can ``finish_profiles`` and
    ``link_sites``. Sheets are numbered by upload time, so the newer file's result takes precedence
    when a site appears in multiple files.
    """

    def __init__(self, spark: SparkSession, out_dir: str, store: ProfileStore):
        self.spark = spark
        self.out_dir = out_dir
        self.store = store

    def accept_and_clean(
        self, files: DataFrame, fields: list[Field], addresses: Addresses
    ) -> None:
        """Ingest the files that map all required fields, then clean the stored copies."""
        ingestion = ingest_files(files, fields, f"{self.out_dir}/uploads")
        self._output("refused").replace(ingestion.refused)
        accepted = ingestion.audit.select("file_id", "upload_timestamp", "uploaded_at")
        sheets = with_rank(accepted, [], ["uploaded_at", "file_id"], "sheet_id")
        sheets = self._output("sheets").replace(sheets)

        parsed_files = open_files(ingestion.stored)
        sites, _ = clean_files_and_publish(
            parsed_files, addresses, f"{self.out_dir}/clean"
        )
        # Pass rows downstream as a table, since CSV cannot distinguish empty strings from nulls.
        inventory = salted_lookup(sites, sheets, ["file_id"], ["row_no"]).selectExpr(
            "sheet_id", "row_no AS row_id", "file_id", "upload_timestamp", *SITE_COLUMNS
        )
        self._output("inventory").replace(inventory)

    def list_sites(
        self,
        addresses: Addresses,
        category_entries: DataFrame,
        seller: Seller,
        listed: DataFrame,
    ) -> None:
        """Export sheets whose categories are known, and union their listings with ``listed``."""
        inventory = self._output("inventory").read()
        listings = to_listings(inventory, addresses, category_entries, seller)
        publish_listings(listings, f"{self.out_dir}/list")
        new_listings = (
            self._listings().filter("exported").withColumnRenamed("listing_id", "id")
        )
        new_listings = new_listings.selectExpr(
            *LISTING_LINK_COLUMNS, "uploaded_at AS created_at"
        )
        self._output("marketplace").replace(listed.unionByName(new_listings))

    def profile_sites(
        self, service: Service, skip: DataFrame, options: RunOptions, policy: CallPolicy
    ) -> ProfileRun:
        """Send all sheets, exported or not, to the service. The run is resumable until finished."""
        inventory = self._output("inventory").read()
        checkpoint = f"{self.out_dir}/checkpoint"
        log_dir = f"{self.out_dir}/log"
        run = ProfileRun.resume_or_start(inventory, skip, checkpoint, options, log_dir)
        run.send(service, self.store, policy)
        return run

    def finish_profiles(self, run: ProfileRun) -> None:
        """Write each row's status and the run report."""
        outcomes = outcomes_with_skipped(run.plan, run.finished_batches())
        self._output("statuses").replace(outcomes.select(*_ROW_KEY, "status"))
        run.finish(f"{self.out_dir}/report")

    def link_sites(self, as_of: datetime | None = None) -> None:
        """Link the updated profile store to the updated listings."""
        listings = self._output("marketplace").read()
        sync_links(self.store, listings, f"{self.out_dir}/sync_report", as_of)

    def report(self) -> DataFrame:
        """Publish per-file progress to ``files`` and return the outcome of each cleaned row."""
        listings = self._listings().selectExpr(
            *_ROW_KEY,
            "file_id",
            "source_iid AS billboard_id",
            *("exported", "category_id", "city", "base_rate_per_unit", "listing_id"),
        )
        profiles = self.store.read().select(
            "billboard_id",
            stored_title().alias("profile_title"),
            "market_id",
            "organization_id",
        )
        with_status = listings.join(self._output("statuses").read(), _ROW_KEY)
        inventory = self._output("inventory").read()
        sites = salted_lookup(
            with_status, profiles, ["billboard_id"], _ROW_KEY, keys_like=inventory
        )
        sites = sites.selectExpr(
            "file_id", "row_id AS row_no", "* EXCEPT (file_id, row_id)"
        )
        sites = self._output("sites").replace(sites.drop("sheet_id"))

        counts = sites.groupBy("file_id").agg(
            *conditional_counts(
                exported_rows="exported",
                skipped_rows="status = 'skipped'",
                profiled_rows="status = 'success'",
                linked_rows="market_id = listing_id",
            )
        )
        failure_reason_sql = """
            CASE
                WHEN problem IS NOT NULL THEN problem
                WHEN validated_rows = 0 THEN 'no valid row'
                WHEN exported_rows = 0 THEN 'not exported: a format has no category'
            END
        """
        sheets = self._output("sheets").read().select("file_id", "sheet_id")
        metrics = (
            self._output("clean")
            .read("metrics")
            .join(counts, "file_id", "left")
            .fillna(0)
        )
        accepted = metrics.join(sheets, "file_id")
        rejected = self._output("refused").read().withColumn("status", F.lit("REFUSED"))
        files = accepted.withColumn("problem", F.expr(failure_reason_sql)).unionByName(
            rejected, True
        )
        self._output("files").replace(files)
        return sites

    def _listings(self) -> DataFrame:
        """Read the published listings, adding file metadata and, if exported, a ``listing_id``."""
        listings = self._output("list").read("listings")
        sheets = self._output("sheets").read()
        listing_id_sql = (
            "if(exported, concat_ws('-', upload_timestamp, file_id, source_iid), NULL)"
        )
        with_file = salted_lookup(listings, sheets, ["sheet_id"], ["row_id"])
        return with_file.withColumn("listing_id", F.expr(listing_id_sql))

    def _output(self, name: str) -> Published:
        return Published(self.spark, f"{self.out_dir}/{name}")
