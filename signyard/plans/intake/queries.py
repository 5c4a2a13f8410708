"""Intake jobs over the ``vendor_files`` and ``target_fields`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.plans.intake import fields, layouts, mapping, sheets, uploads
from signyard.sources import vendor_files
from signyard.sources.csv_tables import read_csv, write_csv, write_csv_per_file
from signyard.sources.published import Published
from signyard.sources.tables import SITE_COLUMNS, read_table
from signyard.sources.workspace import materialize, new_folder_path


def _files(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    files = read_table(spark, data_dir, "vendor_files")
    return files.select("file_id", "original_filename", "content", *extra_columns)


def _fields(spark: SparkSession, data_dir: str) -> list[fields.Field]:
    return fields.load_fields(read_table(spark, data_dir, "target_fields"))


def _publish_problems(problems: DataFrame, out_dir: str | None) -> None:
    spark = problems.sparkSession
    Published(spark, out_dir or new_folder_path(spark, "file-problems")).replace(
        problems
    )


def _cells(files: DataFrame, out_dir: str | None) -> DataFrame:
    chunks = materialize(vendor_files.open_files(files))
    _publish_problems(vendor_files.get_unreadable_files(chunks), out_dir)
    return vendor_files.filled_cells(chunks)


def scan_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read CSV files into cells using each file's header and encoding; report unreadable files.

    Schemas vary by vendor, so the result is in long format: one row per non-empty cell, keyed by
    file, record and column. Unreadable files are published to ``out_dir`` with the reason.
    """
    files = _files(spark, data_dir).filter(~vendor_files.is_workbook())
    return _cells(files, out_dir).withColumnRenamed("read_as", "encoding")


def scan_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of every workbook into cells; report unreadable files.

    The result uses the same long format as ``scan_csv_files``. Cells keep their position in the
    sheet and their stored text, which preserves leading zeros in ids.
    """
    files = _files(spark, data_dir).filter(vendor_files.is_workbook())
    return _cells(files, out_dir).drop("read_as")


def audit_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how each file can be parsed, with its headers and record count.

    Use this to inspect a delivery before writing its mapping spec. Unreadable files also get a
    row, with ``readable`` false and no other details.
    """
    opened = vendor_files.open_files(_files(spark, data_dir), with_records=False)
    return vendor_files.audit_files(opened)


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a mapping from each file's headers to the standard fields.

    Each file gets two sets of suggestions: 'split' assumes separate columns for coordinates and
    dimensions, 'combined' one column for each. Rows include the matched alias, since aliases are
    matched as substrings and need manual review.
    """
    headers = vendor_files.get_readable_headers(_files(spark, data_dir))
    return fields.suggest_mapping(headers, _fields(spark, data_dir))


def draft_mapping_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a mapping spec from each file's suggestions and list the fields left to map manually.

    Returns one row per file with suggestions. The spec is JSON that cleaning can use directly.
    """
    headers = vendor_files.get_readable_headers(_files(spark, data_dir))
    return fields.draft_specs(headers, _fields(spark, data_dir))


def score_mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field precision and recall of suggestions against user-confirmed mappings.

    Low precision indicates an overly broad alias; low recall indicates a missing one.
    """
    headers = vendor_files.get_readable_headers(_files(spark, data_dir, "mapping_spec"))
    files_with_spec = materialize(
        mapping.with_spec(headers).select("headers", "renames")
    )
    return fields.score_suggestions(
        files_with_spec, read_table(spark, data_dir, "target_fields")
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's mapping against the required fields before cleaning.

    Returns one row per file. A combined column satisfies its component fields, and a field that
    cleaning can derive is listed as ``waived``, not ``missing``.
    """
    opened = vendor_files.open_files(
        _files(spark, data_dir, "mapping_spec"), with_records=False
    )
    checked = fields.with_field_check(
        mapping.with_spec(opened), _fields(spark, data_dir)
    )
    return checked.select(
        "file_id",
        F.size("mapped_fields").alias("mapped_fields"),
        "missing",
        "waived",
        "passed",
    )


def diff_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's headers with the columns that the profile job requires.

    Returns one row per readable file and column name, so that a sheet can be fixed before any
    service calls are made.
    """
    return fields.diff_columns(
        vendor_files.get_readable_headers(_files(spark, data_dir)), SITE_COLUMNS
    )


def track_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header changes in re-uploaded files and whether the previous spec still applies.

    A file is a re-upload if its vendor previously sent a readable file with the same name.
    """
    headers = vendor_files.get_readable_headers(
        read_table(spark, data_dir, "vendor_files")
    )
    return layouts.detect_layout_changes(mapping.with_spec(headers))


def accept_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the files that pass field validation and record them in the upload audit table.

    Within ``out_dir``, writes the copies and their specs to ``input``, the rejections to
    ``refused`` and the new audit rows to ``audit``. Returns the new audit rows.
    """
    files = read_table(spark, data_dir, "vendor_files")
    out_dir = out_dir or new_folder_path(spark, "uploads")
    return uploads.ingest_files(files, _fields(spark, data_dir), out_dir).audit


def map_vendor_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each file to the standard columns using its spec; report unmappable files.

    Returns one row per record, with raw values unchanged. A file is skipped, and published to
    ``out_dir``, if it is unreadable, has no valid spec or maps two columns to one field.
    """
    opened = vendor_files.open_files(_files(spark, data_dir, "mapping_spec"))
    chunks_with_spec = materialize(mapping.with_spec(opened))
    _publish_problems(mapping.file_problems(chunks_with_spec), out_dir)
    return mapping.to_standard_records(mapping.apply_specs(chunks_with_spec)).drop(
        "cells"
    )


def export_mapped_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each file's mapped columns as CSV, uncleaned, and return the main ones.

    This shows the effect of a spec before cleaning changes the values. Dimensions and rates that
    fail strict numeric parsing are left empty.
    """
    opened = vendor_files.open_files(_files(spark, data_dir, "mapping_spec"))
    mapped = mapping.apply_specs(materialize(mapping.with_spec(opened)))
    records = mapping.extract_mapped_values(mapped)
    files = mapped.withColumn("header", F.col("mapped_fields")).filter("chunk_no = 0")
    rows = records.withColumns(
        {"header": F.map_keys("fields"), "cells": F.map_values("fields")}
    )
    with Published(
        spark, out_dir or new_folder_path(spark, "mapped")
    ).replacement() as folder:
        exportable = (df.filter("size(header) > 0") for df in (files, rows))
        outputs = write_csv_per_file(*exportable, f"{folder}/csv", "mapped")
        outputs.write.parquet(f"{folder}/outputs")
    numeric_columns = (
        "width_ft",
        "height_ft",
        "base_rate_per_month",
        "card_rate_per_month",
    )
    return records.selectExpr(
        "file_id",
        "row_no",
        *(f"fields['{name}'] AS {name}" for name in ("billboard_id", "city")),
        *(f"CAST(fields['{name}'] AS DOUBLE) AS {name}" for name in numeric_columns),
    )


def read_listing_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read coordinates, dimensions and rates from listing sheets; report those without coordinates.

    These sheets have no spec, so columns are matched case-insensitively against known names.
    Rejected files are published to ``out_dir``.
    """
    opened = materialize(
        sheets.as_listing_sheets(vendor_files.open_files(_files(spark, data_dir)))
    )
    _publish_problems(mapping.file_problems(opened), out_dir)
    columns = (
        "lat",
        "lon",
        "width_ft",
        "height_ft",
        "base_rate_per_unit",
        "card_rate_per_unit",
    )
    return sheets.parse_listing_sites(opened).select("file_id", "row_no", *columns)


def export_inventory_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inventory as CSV for the downstream job and read it back.

    The round trip preserves every value, except that empty strings become null.
    """
    inventory = read_table(spark, data_dir, "site_inventory").drop("received_at")
    with Published(
        spark, out_dir or new_folder_path(spark, "inventory-csv")
    ).replacement() as folder:
        write_csv(inventory, folder)
    return read_csv(spark, folder, inventory.schema)
