"""Extract retries, errors, warnings and run metadata from run logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signyard.functions.counts import conditional_counts
from signyard.functions.text import SPACE, after, before, strip
from signyard.functions.times import utc_hour
from signyard.operators.copies import deduplicate
from signyard.operators.groups import top_n_per_group
from signyard.operators.ordered import running
from signyard.plans.runs.progress import COMPLETE_MARKER

# Keywords that identify each kind of issue, in order of precedence.
ISSUE_KEYWORDS = {
    "retry": ["Retrying"],
    "error": ["ERROR", "Exception"],
    "warning": ["WARNING"],
}
# Matches a message prefix: a log header (time, level, source), a bracketed timestamp, or both.
LOG_PREFIX_PATTERN = r"\A([0-9:.]{12} \|[^\n]*? - )?(\[[0-9:]{8}\] )?"
DASHBOARD_URL_PATTERN = rf"View at (https://[^{SPACE}]+)"


def filter_issue_lines(lines: DataFrame) -> DataFrame:
    """Return the lines containing an issue keyword, classified by ``kind``."""
    when_clauses = " ".join(
        f"WHEN contains(line, '{keyword}') THEN '{kind}'"
        for kind, keywords in ISSUE_KEYWORDS.items()
        for keyword in keywords
    )
    return lines.withColumn("kind", F.expr(f"CASE {when_clauses} END")).filter(
        "kind IS NOT NULL"
    )


def classified_issues(lines: DataFrame, recent_limit: int = 10) -> DataFrame:
    """Return issues with a running retry count, flagging each run's latest errors and warnings."""
    line_key = ["run_id", "line_no"]
    issues = (
        filter_issue_lines(lines)
        .select(*line_key, "kind", strip("line").alias("line"))
        .distinct()
    )
    retry_totals = {"retries_so_far": F.expr("int(kind = 'retry')")}
    issues_with_totals = running(
        issues, ["run_id"], F.col("line_no"), totals=retry_totals
    )
    non_retry_issues = issues.filter("kind <> 'retry'").select(*line_key)
    latest = top_n_per_group(
        non_retry_issues, ["run_id"], [F.desc("line_no")], recent_limit, "recency"
    )
    return issues_with_totals.join(latest, line_key, "left").selectExpr(
        *issues.columns, "retries_so_far", "recency IS NOT NULL AS recent"
    )


def group_issues_by_pattern(lines: DataFrame) -> DataFrame:
    """Count occurrences and affected runs per issue message, with numbers normalized to '#'."""
    message = F.regexp_replace(strip("line"), LOG_PREFIX_PATTERN, "")
    pattern = F.regexp_replace(message, "[0-9]+", "#").alias("pattern")
    issues = (
        filter_issue_lines(lines)
        .select("run_id", "line_no", "ts", "kind", pattern)
        .distinct()
    )
    return issues.groupBy("kind", "pattern").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("run_id").alias("runs"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def hourly_issue_counts(lines: DataFrame) -> DataFrame:
    """Count issues and affected runs per UTC hour. Supports batch and streaming input.

    Streaming does not support distinct counts, so each line also emits a marker for its run and
    hour. Lines and markers are then deduplicated in one pass, after which plain counts suffice.
    """
    issues_and_markers = filter_issue_lines(lines).select(
        utc_hour("ts").alias("window_start"),
        "run_id",
        F.expr("stack(2, kind, line_no, 'run', 0L) AS (kind, line_no)"),
    )
    counters = conditional_counts(
        retries="kind = 'retry'",
        errors="kind = 'error'",
        warnings="kind = 'warning'",
        runs="kind = 'run'",
    )
    return deduplicate(issues_and_markers).groupBy("window_start").agg(*counters)


def extract_run_metadata(lines: DataFrame) -> DataFrame:
    """Extract each run's first dashboard URL, last output file and flow id, and completion flag."""
    line = F.col("line")

    def line_no_if(condition: Column) -> Column:
        return F.when(condition, F.col("line_no"))

    metadata_lines = lines.groupBy("run_id").agg(
        F.min_by(
            line,
            line_no_if(line.contains("View at") & line.rlike(DASHBOARD_URL_PATTERN)),
        ).alias("viewing"),
        F.max_by(line, line_no_if(line.contains("Saving Output:"))).alias("saving"),
        F.max_by(line, line_no_if(line.contains("FLOW_RUN_ID >>>"))).alias("naming"),
        (F.count_if(line.contains(COMPLETE_MARKER)) > 0).alias("completed"),
    )
    return metadata_lines.select(
        "run_id",
        F.rtrim(
            F.regexp_extract("viewing", DASHBOARD_URL_PATTERN, 1), F.lit(".")
        ).alias("dashboard_url"),
        strip(before(after("saving", "Saving Output:"), "...")).alias("output_file"),
        strip(before(after("naming", ">>>"), ">>>")).alias("flow_run_id"),
        "completed",
    )
