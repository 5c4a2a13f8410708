"""Ingest uploaded files: validate them, store a copy and append to the audit table."""

import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signyard.operators.groups import salted_lookup
from signyard.plans.intake.fields import Field, with_field_check
from signyard.plans.intake.mapping import with_spec
from signyard.sources.folders import Folder, resolve_file_system, with_contents
from signyard.sources.landing import list_landed_files, open_landed_files
from signyard.sources.pieces import copy_in_pieces
from signyard.sources.published import Journal, save_table
from signyard.sources.tables import SCHEMAS
from signyard.sources.vendor_files import is_large, open_files, open_large_files
from signyard.sources.workspace import materialize, run_concurrently

BUCKET = "input"
AUDIT_SCHEMA = (
    "file_id bigint, upload_timestamp bigint, original_filename string, stored_filename string, "
    "file_format string, uploaded_at timestamp, storage_bucket string, storage_path string, "
    "public_url string, status string"
)
STORED_SCHEMA = (
    f"{SCHEMAS['vendor_files']}, stored_filename string, size bigint, pieces string"
)
# A landed file is considered unchanged if it matches its stored copy on these columns.
_VERSION_KEY = ["file_id", "uploaded_at", "size", "mapping_spec"]


class IngestionResult(NamedTuple):
    """The new audit rows, stored copies and rejected files of one ingestion batch."""

    audit: DataFrame
    stored: DataFrame
    refused: DataFrame


def get_upload_audit(spark: SparkSession, out_dir: str) -> Journal:
    """Return the audit table for all batches ingested into ``out_dir``."""
    return Journal(spark, f"{out_dir}/audit", AUDIT_SCHEMA)


def read_stored_files(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Return each file's latest copy for ``open_stored_files``, or None if there are no batches.

    Large landed files have a ``pieces`` path instead of ``content``. Superseded copies are
    identified from the audit table, which avoids sorting the file contents to find the latest.
    """
    audit = get_upload_audit(spark, out_dir)
    batch_paths = [f"{out_dir}/{BUCKET}/{batch_id}" for batch_id in audit.labels()]
    if not batch_paths:
        return None
    latest_label = F.max("label").over(Window.partitionBy("file_id")).alias("newest")
    superseded = (
        audit.labelled()
        .select("file_id", "label", latest_label)
        .filter("label < newest")
    )
    label = F.regexp_extract("_metadata.file_path", "([^/]*)/[^/]*$", 1)
    copies = (
        spark.read.schema(STORED_SCHEMA)
        .parquet(*batch_paths)
        .withColumn("label", label)
    )
    return copies.join(materialize(superseded), ["file_id", "label"], "left_anti").drop(
        "label"
    )


def open_stored_files(stored: DataFrame, out_dir: str) -> DataFrame:
    """Parse files from ``read_stored_files`` into chunks, reading multipart files by byte range."""
    chunks = open_files(stored.filter("pieces IS NULL").drop("size", "pieces"))
    large_files = stored.filter("pieces IS NOT NULL")
    if large_files.isEmpty():
        return chunks
    uri = Folder(stored.sparkSession, out_dir).uri()
    with_paths = large_files.withColumn(
        "path", F.concat(F.lit(f"{resolve_file_system(uri)[1]}/"), "pieces")
    )
    return chunks.unionByName(
        open_large_files(materialize(with_paths.drop("content", "pieces")), uri)
    )


def ingest_files(
    files: DataFrame, fields: Sequence[Field], out_dir: str
) -> IngestionResult:
    """Store the files whose mapping covers the required fields, and report the others.

    Contents and specs are written to one table per batch to avoid millions of small objects. Audit
    rows are written last, so they never reference a copy that does not exist.
    """
    projected = files.select(
        "file_id", "original_filename", "uploaded_at", "content", "mapping_spec"
    )
    opened = open_files(projected, with_records=False)
    return _validate_and_store(
        opened, fields, out_dir, lambda filenames, _: files.join(filenames, "file_id")
    )


def ingest_landing_folder(
    spark: SparkSession, path: str, fields: Sequence[Field], out_dir: str
) -> IngestionResult:
    """Ingest new or changed files of any size from a landing folder, as in ``ingest_files``.

    A file whose timestamp, size and spec match its stored copy is not opened, so a rerun adds no
    copy and no audit row. Rejected files are revalidated and reported on every run until fixed.
    Large files are validated by byte range and copied in parts, so no task loads one in full.
    """
    source_uri = Folder(spark, path).uri()
    target_uri = Folder(spark, out_dir).uri()
    files, stored = list_landed_files(spark, source_uri), read_stored_files(
        spark, out_dir
    )
    files = materialize(
        files if stored is None else files.join(stored, _VERSION_KEY, "left_anti")
    )

    def build_copies(filenames: DataFrame, batch_id: str) -> DataFrame:
        accepted = files.join(filenames, "file_id")
        is_multipart = is_large(F.col("size"))
        large_files = copy_in_pieces(
            accepted.filter(is_multipart), source_uri, target_uri, f"pieces/{batch_id}"
        )
        small_files = with_contents(accepted.filter(~is_multipart), source_uri)
        return small_files.unionByName(large_files, allowMissingColumns=True).drop(
            "path"
        )

    return _validate_and_store(
        open_landed_files(files, source_uri, with_records=False),
        fields,
        out_dir,
        build_copies,
    )


def _validate_and_store(
    opened: DataFrame,
    fields: Sequence[Field],
    out_dir: str,
    build_copies: Callable[[DataFrame, str], DataFrame],
) -> IngestionResult:
    """Validate opened files and store the rows that ``build_copies`` returns for the valid ones."""
    spark = opened.sparkSession
    batch_id = f"{time.time_ns()}-{uuid.uuid4().hex}"
    batch_path = f"{out_dir}/{BUCKET}/{batch_id}"
    journal = get_upload_audit(spark, out_dir)

    checked = with_field_check(with_spec(opened), fields)
    validation_results = materialize(
        checked.selectExpr(
            "file_id",
            "original_filename",
            "uploaded_at",
            "concat(unix_millis(uploaded_at), '_', original_filename) AS stored_filename",
            "passed",
            "missing",
            "coalesce(problem, 'required fields are not mapped') AS problem",
        )
    )
    accepted = _resolve_filename_collisions(
        validation_results.filter("passed"), journal.read()
    )
    rejected = validation_results.filter("NOT passed").select(
        "file_id", "original_filename", "problem", "missing"
    )
    contents = build_copies(accepted.select("file_id", "stored_filename"), batch_id)
    stored, rejected = run_concurrently(
        spark,
        lambda: save_table(contents, batch_path),
        lambda: save_table(rejected, f"{out_dir}/refused/{batch_id}"),
    )
    audit = accepted.select(
        "file_id",
        F.unix_millis("uploaded_at").alias("upload_timestamp"),
        "original_filename",
        "stored_filename",
        F.lower(F.substring_index("original_filename", ".", -1)).alias("file_format"),
        "uploaded_at",
        F.lit(BUCKET).alias("storage_bucket"),
        F.col("stored_filename").alias("storage_path"),
        F.concat(F.lit(f"{batch_path}#file_id="), "file_id").alias("public_url"),
        F.lit("uploaded").alias("status"),
    )
    return IngestionResult(journal.append(audit, batch_id), stored, rejected)


def _resolve_filename_collisions(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Make stored filenames unique by adding the file id to all but one of the colliding files.

    The file that already has the name in ``existing`` keeps it; otherwise the lowest id does.
    """
    candidates = existing.selectExpr(
        "stored_filename", "file_id", "false AS is_new"
    ).union(accepted.selectExpr("stored_filename", "file_id", "true AS is_new"))
    first_id = F.expr("min((is_new, file_id)).file_id AS first_id")
    first_ids = candidates.groupBy("stored_filename").agg(first_id)
    filename_with_id = (
        "concat(unix_millis(uploaded_at), '-', file_id, '_', original_filename)"
    )
    return salted_lookup(
        accepted, first_ids, ["stored_filename"], ["file_id"]
    ).withColumn(
        "stored_filename",
        F.expr(f"if(file_id = first_id, stored_filename, {filename_with_id})"),
    )
