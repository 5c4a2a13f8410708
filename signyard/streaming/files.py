"""Streaming job that cleans incoming vendor files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signyard.operators.groups import salted_lookup
from signyard.plans.addresses.replies import Addresses
from signyard.plans.cleaning.files import clean_files
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.sources.published import Journal
from signyard.sources.tables import SITE_SCHEMA
from signyard.sources.vendor_files import open_files
from signyard.sources.workspace import materialize
from signyard.streaming.runner import start_stream

SITES_SCHEMA = (
    f"file_id bigint, row_no bigint, {SITE_SCHEMA}, extras map<string,string>"
)
REPORT_SCHEMA = """
    file_id bigint, vendor_id bigint, original_filename string, uploaded_at timestamp,
    problem string, input_rows bigint, deduped_rows bigint, empty_location bigint,
    geocode_success bigint, geocode_failed bigint, dropped_images bigint, dropped_coords bigint,
    validated_rows bigint, status string
"""


class FileCleaningStream:
    """Appends cleaned sites and a report row per file; readers see each file's latest version.

    Superseded files are never rewritten, so the cost of a micro-batch depends only on its size.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        self._sites = Journal(spark, f"{out_dir}/sites", SITES_SCHEMA)
        self._reports = Journal(spark, f"{out_dir}/reports", REPORT_SCHEMA)

    def start(
        self,
        files: DataFrame,
        addresses: Addresses,
        rules: CleaningRules = DEFAULT_RULES,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Clean a stream of whole files, reporting and skipping any that cannot be processed."""

        def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
            cleaned = clean_files(open_files(batch_df), addresses, rules)
            self._sites.append(cleaned.sites, f"batch{batch_id}")
            # The report row makes a file visible to readers, so write it after the sites.
            self._reports.append(cleaned.metrics, f"batch{batch_id}")

        return start_stream(files, clean_batch, self.out_dir, interval)

    def reports(self) -> DataFrame:
        """Return a report row for every file seen so far, with its metrics or its ``problem``."""
        return self._reports.read()

    def current_sites(self) -> DataFrame:
        """Return the sites from the latest successfully processed file per vendor and filename.

        Only the micro-batches that contain those files are read.
        """
        latest_files = materialize(
            self._reports.labelled()
            .filter("problem IS NULL")
            .groupBy("vendor_id", "original_filename")
            .agg(F.max(F.struct("uploaded_at", "file_id", "label")).alias("newest"))
            .select("vendor_id", "original_filename", "newest.file_id", "newest.label")
        )
        sites = self._sites.labelled(latest_files.select("label"))
        return salted_lookup(
            sites, latest_files, ["file_id", "label"], ["row_no"], "inner"
        ).drop("label")
