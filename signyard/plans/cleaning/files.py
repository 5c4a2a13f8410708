"""File-to-CSV cleaning job: each file is read, mapped and cleaned as a separate upload."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.functions.text import before, strip
from signyard.plans.addresses.replies import Addresses
from signyard.plans.cleaning.inventory import (
    CLEAN_COLUMNS,
    CleaningResult,
    clean_and_validate,
    compute_step_metrics,
)
from signyard.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from signyard.plans.cleaning.steps import POSITION_COLUMNS
from signyard.plans.intake import mapping
from signyard.sources.csv_tables import open_csv_per_file, write_csv_per_file
from signyard.sources.published import Published, save_table
from signyard.sources.vendor_files import has_column
from signyard.sources.workspace import materialize, run_concurrently

# Maps a standard column to the fallback used when a file does not have it.
FALLBACK_COLUMNS = {"location": "address", "image_urls": "image_url"}
# Columns that cleaning consumes or always writes, so a spec cannot request them as extras.
STANDARD_COLUMNS = (*CLEAN_COLUMNS, *POSITION_COLUMNS, "dimensions")


def clean_files(
    chunks: DataFrame, addresses: Addresses, rules: CleaningRules = DEFAULT_RULES
) -> CleaningResult:
    """Clean parsed vendor files according to their mapping specs.

    Non-standard ``keep_columns`` from the spec are stored in the ``extras`` map column. The metrics
    have one row per file; files that could not be processed have status 'FAILED' and a ``problem``.
    """
    return _clean(materialize(mapping.with_spec(chunks)), addresses, rules)


def _clean(
    chunks_with_spec: DataFrame, addresses: Addresses, rules: CleaningRules
) -> CleaningResult:
    metadata_columns = ["vendor_id", "original_filename", "uploaded_at", "problem"]
    input_counts = chunks_with_spec.groupBy(
        F.col("file_id").alias("upload_id"), *metadata_columns
    ).agg(F.expr("nvl(sum(array_size(records.row_no)), 0) AS input_rows"))
    validated = clean_and_validate(
        _to_raw_rows(mapping.apply_specs(chunks_with_spec)), addresses, rules
    )

    price_text = F.col("minimal_price").cast("string")
    extras = F.transform_values(
        "extras",
        lambda key, value: F.when(key == "minimal_price", price_text).otherwise(value),
    )
    sites = validated.filter("rejection IS NULL").select(
        F.col("upload_id").alias("file_id"),
        F.col("row_id").alias("row_no"),
        "original_filename",
        *CLEAN_COLUMNS,
        extras.alias("extras"),
    )
    status = F.expr("if(problem IS NULL, status, 'FAILED')")
    metrics = compute_step_metrics(validated, input_counts).withColumn("status", status)
    return CleaningResult(sites, metrics.withColumnRenamed("upload_id", "file_id"))


def _extra_column_names() -> Column:
    """Return the non-standard columns of a mapped file that its spec keeps."""
    requested_columns = F.expr("array_compact(coalesce(spec.keep_columns, array()))")
    return F.array_except(
        F.array_intersect(requested_columns, "column_names"),
        F.lit(list(STANDARD_COLUMNS)),
    )


def _to_raw_rows(mapped: DataFrame) -> DataFrame:
    """Convert mapped records to the raw row schema, handling columns missing from a file."""
    file_columns = [
        F.col("file_id").alias("upload_id"),
        "original_filename",
        mapping.column_positions_by_name(_extra_column_names()).alias("extra_slots"),
        has_column("area").alias("has_area"),
        has_column("format_type").alias("has_format"),
        has_column("minimal_price").alias("has_price"),
    ]
    area = (
        F.when(F.col("has_area"), F.col("area"))
        .when(F.col("locality").contains(","), strip(before("locality", ",")))
        .otherwise(F.col("locality"))
    )
    return (
        mapping.to_standard_records(mapped, file_columns, FALLBACK_COLUMNS)
        .withColumns({"area": area, "extras": mapping.cells_by_name("extra_slots")})
        .withColumnRenamed("row_no", "row_id")
        .drop("cells", "extra_slots", "has_area")
    )


def clean_files_and_publish(
    chunks: DataFrame,
    addresses: Addresses,
    out_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningResult:
    """Clean files and publish one ``processed_<stem>`` CSV per file, plus a ``metrics`` table.

    The ``outputs`` manifest lists the current CSV for every file ever published to this directory.
    It is upserted by ``file_id``: reprocessed files replace their entries and the rest are kept.
    """
    spark = chunks.sparkSession
    chunks_with_spec = materialize(mapping.with_spec(chunks))
    sites, metrics = _clean(chunks_with_spec, addresses, rules)
    standard_header = F.lit(list(CLEAN_COLUMNS))
    files = mapping.apply_specs(chunks_with_spec.filter("chunk_no = 0"))
    files = files.withColumn("header", F.concat(standard_header, _extra_column_names()))
    string_casts = ", ".join(f"CAST({name} AS STRING)" for name in CLEAN_COLUMNS)
    cells = F.expr(f"array({string_casts}) || map_values(extras)")
    header = F.concat(standard_header, F.map_keys("extras"))
    records = sites.withColumns({"header": header, "cells": cells})

    output = Published(spark, out_dir)
    previous_manifest = output.read("outputs") if output.current() else None
    with output.replacement(
        builds_on_earlier=previous_manifest is not None
    ) as version_dir:
        path_prefix = F.lit(f"{posixpath.basename(version_dir)}/csv/")
        manifest = write_csv_per_file(
            files, records, f"{version_dir}/csv", "processed"
        ).withColumn(
            "parts", F.transform("parts", lambda part: F.concat(path_prefix, part))
        )
        if previous_manifest is not None:
            manifest = manifest.unionByName(
                previous_manifest.join(files, "file_id", "left_anti")
            )
        _, metrics = run_concurrently(
            spark,
            lambda: manifest.write.parquet(f"{version_dir}/outputs"),
            lambda: save_table(metrics, f"{version_dir}/metrics"),
        )
        return CleaningResult(sites, metrics)


def open_cleaned_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current CSV outputs in ``out_dir``, with their source file ids and names."""
    return open_csv_per_file(Published(spark, out_dir).read("outputs"), out_dir)
