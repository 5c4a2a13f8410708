"""Catalogue jobs over the ``site_rows`` table."""

from pyspark.sql import DataFrame, SparkSession

from signyard.plans.catalogue import changes, series
from signyard.sources.tables import read_table
from signyard.sources.workspace import new_folder_path


def current_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the valid sites from the latest upload of each vendor file.

    A re-uploaded file fully replaces its earlier versions, so any site it omits is delisted.
    Rerunning with the same ``out_dir`` replaces only the files present in the input.
    """
    raw_df = read_table(spark, data_dir, "site_rows")
    return series.refresh_catalogue(
        raw_df, out_dir or new_folder_path(spark, "catalogue")
    )


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites added, removed or changed by each re-uploaded file.

    Values are compared after cleaning, so differences in spelling or notation alone are ignored.
    """
    return changes.detect_site_changes(read_table(spark, data_dir, "site_rows"))


def site_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's rate history as validity periods.

    A period ends at the first upload that changes the rate or omits the site. Open periods
    correspond to the current catalogue.
    """
    return changes.build_rate_history(read_table(spark, data_dir, "site_rows"))
