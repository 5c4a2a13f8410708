"""Progress tracking for profile runs, parsed from their log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.numbers import extract_group, floor_percent
from signyard.operators.copies import deduplicate
from signyard.operators.ordered import running

COMPLETE_MARKER = "PIPELINE_COMPLETE >>>"
# The marker that identifies each kind of line. The first match takes precedence.
MARKERS_BY_KIND = {
    "progress": "PROGRESS >>>",
    "batch": "BATCH >>>",
    "complete": COMPLETE_MARKER,
}
# Totals accumulate across batch lines; gauges are overwritten by progress lines.
TOTAL_PATTERNS = {"successes": "success: ([0-9]+)", "errors": "errors: ([0-9]+)"}
GAUGE_PATTERNS = {
    "batch_num": "Batch ([0-9]+)/[0-9]+",
    "total_batches": "Batch [0-9]+/([0-9]+)",
    "processed": "processed: ([0-9]+)",
    "remaining": "remaining: ([0-9]+)",
}


def parse_progress_counters(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each log line's ``kind`` and counters. ``kind`` is null for non-progress lines."""
    kind_exprs = (
        F.when(F.col("line").contains(marker), kind)
        for kind, marker in MARKERS_BY_KIND.items()
    )

    def extract_counter(kind: str, name: str, pattern: str) -> Column:
        value = extract_group("line", pattern).try_cast("long")
        return F.when(F.col("kind") == kind, value).alias(name)

    classified_df = lines_df.withColumn("kind", F.coalesce(*kind_exprs))
    total_cols = (
        extract_counter("batch", name, pattern)
        for name, pattern in TOTAL_PATTERNS.items()
    )
    gauge_cols = (
        extract_counter("progress", name, pattern)
        for name, pattern in GAUGE_PATTERNS.items()
    )
    return classified_df.select(
        "run_id", "line_no", "kind", *extra_cols, *total_cols, *gauge_cols
    )


def extract_progress_lines(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the deduplicated progress lines with their parsed counters."""
    return deduplicate(
        parse_progress_counters(lines_df, *extra_cols).filter("kind IS NOT NULL")
    )


def _with_percent(counters_df: DataFrame) -> DataFrame:
    """Add ``percent``, capped at 99 until a run is ``completed``, which also zeroes ``remaining``."""
    total_batches = F.col("total_batches")
    batch_percent = floor_percent(F.least("batch_num", total_batches), total_batches)
    completed = F.col("completed")
    return counters_df.withColumns(
        {
            "remaining": F.when(completed, 0).otherwise(F.col("remaining")),
            "percent": F.when(completed, 100).otherwise(
                F.least(F.zeroifnull(batch_percent), F.lit(99))
            ),
        }
    )


def build_progress_history(lines_df: DataFrame) -> DataFrame:
    """Return each run's counters as of every progress line, numbered by ``seq``."""
    totals = {name: F.col(name) for name in TOTAL_PATTERNS}
    totals |= {"ends": F.expr("int(kind = 'complete')"), "seq": F.lit(1)}
    gauges = {name: F.col(name) for name in GAUGE_PATTERNS}
    counters_df = running(
        extract_progress_lines(lines_df), ["run_id"], F.col("line_no"), totals, gauges
    )
    progress_df = _with_percent(counters_df.withColumn("completed", F.col("ends") > 0))
    return progress_df.select(
        "run_id", "line_no", "seq", "kind", *TOTAL_PATTERNS, *GAUGE_PATTERNS, "percent"
    )


def get_current_progress(lines_df: DataFrame) -> DataFrame:
    """Return the latest counters for each run."""
    progress_lines_df = extract_progress_lines(lines_df).fillna(0, list(TOTAL_PATTERNS))
    return get_latest_counters(
        progress_lines_df.withColumn("completed", F.col("kind") == "complete")
    )


def get_latest_counters(segments_df: DataFrame) -> DataFrame:
    """Merge partial counters per run. Each input row covers a log segment ending at ``line_no``."""
    counters_df = segments_df.groupBy("run_id").agg(
        F.max("line_no").alias("last_line_no"),
        *(F.sum(name).alias(name) for name in TOTAL_PATTERNS),
        *(
            F.expr(f"max_by({name}, nvl2({name}, line_no, NULL)) AS {name}")
            for name in GAUGE_PATTERNS
        ),
        F.max("completed").alias("completed"),
    )
    progress_df = _with_percent(counters_df)
    return progress_df.select(
        "run_id",
        "last_line_no",
        *TOTAL_PATTERNS,
        *GAUGE_PATTERNS,
        "percent",
        "completed",
    )
