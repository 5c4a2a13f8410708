"""Estimate the remaining time for active profile runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.plans.runs.progress import extract_progress_lines
from signyard.plans.runs.tasks import STATE_FLAGS

BATCH_COMPLETE_MARKER = "status: completed"
# Fallback used until a run's batch duration can be measured.
DEFAULT_SECONDS_PER_BATCH = 10.0


def estimate_remaining_time(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate batch duration and remaining time for each active run that has logged a batch.

    A progress line implies that all earlier batches are finished, as is the current one if the line
    contains ``status: completed``. Duration is ``measured`` from the run's first progress line to
    the first with its highest finished count. A stale ``last_seen`` indicates a stalled run.
    """
    flagged_lines = lines.withColumn(
        "is_done", F.col("line").contains(BATCH_COMPLETE_MARKER)
    )
    progress_lines = extract_progress_lines(flagged_lines, "ts", "is_done").filter(
        "batch_num IS NOT NULL"
    )
    snapshot = F.struct("ts", "batch_num", "total_batches", "finished")
    run_progress = (
        progress_lines.withColumn(
            "finished", F.expr("greatest(batch_num - int(NOT is_done), 0)")
        )
        .groupBy("run_id")
        .agg(
            F.min_by(snapshot, "line_no").alias("start"),
            F.min_by(snapshot, F.struct(-F.col("finished"), "line_no")).alias(
                "furthest"
            ),
            F.max_by(snapshot, "line_no").alias("now"),
        )
    )
    is_active = F.isnull("parent_run_id") & F.col("state_name").isin(
        STATE_FLAGS["is_active"]
    )
    is_measured = F.expr(
        "furthest.finished > start.finished AND furthest.ts > start.ts"
    )
    elapsed_seconds = (F.unix_micros("furthest.ts") - F.unix_micros("start.ts")) / 1e6
    avg_batch_seconds = elapsed_seconds / F.expr("furthest.finished - start.finished")
    seconds_per_batch = F.when(is_measured, avg_batch_seconds).otherwise(
        DEFAULT_SECONDS_PER_BATCH
    )
    return run_progress.join(history.filter(is_active), "run_id").select(
        "run_id",
        "state_name",
        "now.batch_num",
        F.col("furthest.finished").alias("finished_batches"),
        "now.total_batches",
        F.col("now.ts").alias("last_seen"),
        is_measured.alias("measured"),
        seconds_per_batch.alias("seconds_per_batch"),
        (
            seconds_per_batch
            * F.expr("greatest(now.total_batches - furthest.finished, 0)")
        ).alias("seconds_left"),
    )
