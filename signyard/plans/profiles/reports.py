"""Profile run reports in JSON Lines, with one record per sheet (``runs``), batch and result."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signyard.plans.profiles.results import (
    build_run_results,
    outcomes_per_batch,
    summarize_sheets,
)
from signyard.sources.published import Published
from signyard.sources.workspace import run_concurrently

RUNS_SCHEMA = """
    sheet_id bigint,
    pipeline_run struct<
        timestamp timestamp, flow_run_id string, input_file string, batch_size bigint,
        execution_time_seconds double, resumed_from_checkpoint boolean,
        skip_existing_enabled boolean, total_records bigint, records_to_process bigint,
        total_batches bigint, skipped_count bigint>,
    summary struct<
        total_processed bigint, total_success bigint, total_errors bigint, total_skipped bigint,
        success_rate double>
"""
BATCHES_SCHEMA = """
    sheet_id bigint, batch_num bigint, calls int, after_restart boolean, sent bigint,
    failed boolean, successes bigint, errors bigint, first_errors array<string>
"""
RESULTS_SCHEMA = """
    sheet_id bigint, batch_num bigint, pos bigint, origin string, billboard_id string,
    status string, message string, title string, profile string, reason string, input string
"""
SIZE_COLUMNS = ("total_records", "records_to_process", "total_batches")
SUMMARY_COLUMNS = (
    "total_processed",
    "total_success",
    "total_errors",
    "total_skipped",
    "success_rate",
)


class Report(NamedTuple):
    """A report loaded from storage."""

    runs: DataFrame
    batches: DataFrame
    results: DataFrame

    def overview(self) -> DataFrame:
        """Return each sheet's record and batch counts, summary metrics and result count."""
        result_counts = self.results.groupBy("sheet_id").agg(
            F.count("*").alias("result_rows")
        )
        size_columns = (f"pipeline_run.{name}" for name in SIZE_COLUMNS)
        sheets = self.runs.select("sheet_id", *size_columns, "summary.*")
        return sheets.join(result_counts, "sheet_id", "left").fillna(0, ["result_rows"])


def write_report(
    plan: DataFrame, finished_batches: DataFrame, run_metadata: dict, report_dir: str
) -> str:
    """Publish the report and return its directory. ``run_metadata`` applies to every sheet."""
    pipeline_run = F.struct(
        *(F.lit(value).alias(name) for name, value in run_metadata.items()),
        *SIZE_COLUMNS,
        F.col("total_skipped").alias("skipped_count"),
    )
    runs = summarize_sheets(plan, finished_batches).select(
        "sheet_id",
        pipeline_run.alias("pipeline_run"),
        F.struct(*SUMMARY_COLUMNS).alias("summary"),
    )
    variant_columns = {
        name: F.coalesce(F.try_parse_json(name), F.col(name).cast("variant"))
        for name in ("profile", "input")
    }
    results = build_run_results(plan, finished_batches).withColumns(variant_columns)
    batches = outcomes_per_batch(finished_batches, "calls", "after_restart")
    with Published(plan.sparkSession, report_dir).replacement() as version_dir:
        run_concurrently(
            plan.sparkSession,
            lambda: runs.write.json(f"{version_dir}/runs", encoding="UTF-8"),
            lambda: batches.write.json(f"{version_dir}/batches", encoding="UTF-8"),
            lambda: results.write.json(f"{version_dir}/results", encoding="UTF-8"),
        )
    return version_dir


def read_report(spark: SparkSession, report_dir: str) -> Report:
    """Read the currently published report."""
    version_dir = Published(spark, report_dir).current()
    if version_dir is None:
        raise FileNotFoundError(f"No report is published at {report_dir}")
    return Report(
        spark.read.json(f"{version_dir}/runs", RUNS_SCHEMA, mode="FAILFAST"),
        spark.read.json(f"{version_dir}/batches", BATCHES_SCHEMA, mode="FAILFAST"),
        spark.read.json(f"{version_dir}/results", RESULTS_SCHEMA, mode="FAILFAST"),
    )
