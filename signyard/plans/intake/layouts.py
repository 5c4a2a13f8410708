"""Detect schema drift between consecutive uploads of a vendor file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.operators.ordered import running, with_position
from signyard.sources.workspace import materialize

FILE_SERIES_KEY = ["vendor_id", "original_filename"]


def detect_layout_changes(files_with_spec: DataFrame) -> DataFrame:
    """List the headers ``added`` and ``removed`` since each readable file's previous upload.

    A spec ignores headers that a file lacks, so reusing an old one can silently drop fields.
    ``lost_fields`` lists them, and ``spec_reusable`` is true if the old spec is still compatible.
    """
    layout = F.struct("file_id", "headers", "renames")
    files = materialize(
        files_with_spec.select(*FILE_SERIES_KEY, "uploaded_at", layout.alias("new"))
    )
    indexed = with_position(
        files, [*FILE_SERIES_KEY, "uploaded_at", "new.file_id"], "place"
    )
    lag_columns = {"old": F.col("new")}
    with_previous = running(
        indexed, FILE_SERIES_KEY, F.col("place"), latest=lag_columns, inclusive=False
    )
    stale_renames = "map_filter(old.renames, (header, _) -> NOT array_contains(new.headers, header))"
    return with_previous.filter("old IS NOT NULL").selectExpr(
        "new.file_id",
        *FILE_SERIES_KEY,
        "old.file_id AS previous_file_id",
        "array_except(new.headers, old.headers) AS added",
        "array_except(old.headers, new.headers) AS removed",
        f"sort_array(array_distinct(map_values({stale_renames}))) AS lost_fields",
        f"size(old.renames) > 0 AND size({stale_renames}) = 0 AS spec_reusable",
    )
