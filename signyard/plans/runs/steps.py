"""Step timelines, logged metrics and duration statistics for cleaning runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signyard.functions.text import after, before, strip, title_case
from signyard.operators.groups import lookup_join
from signyard.operators.medians import exact_medians
from signyard.operators.ordered import running

STEP_MARKER = ">>> Step"
SAVE_STEP_NAME = "Saving Output"


def build_timeline(lines_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one row per step. A step ends when the next starts; the last ends with the run."""
    line = F.col("line")
    message = after("line", ">>> ")
    title = F.concat_ws(": ", strip(before(message, ":")), strip(after(message, ":")))
    is_step = line.contains(STEP_MARKER) & ~message.contains("|")
    step_starts_df = (
        lines_df.filter(line.contains(SAVE_STEP_NAME) | is_step)
        .select(
            "run_id",
            "line_no",
            F.when(line.contains(SAVE_STEP_NAME), SAVE_STEP_NAME)
            .otherwise(title)
            .alias("task"),
            F.col("ts").alias("start_time"),
        )
        .distinct()
    )
    next_step_cols = {"next_line": F.col("line_no"), "next_start": F.col("start_time")}
    reverse_order = F.bitwise_not("line_no")
    steps_df = running(
        step_starts_df,
        ["run_id"],
        reverse_order,
        latest=next_step_cols,
        inclusive=False,
    )

    # Only a run's last step has a null next_line, so adding it to the join key avoids run_id skew.
    run_ends_df = history_df.filter("exit_code IS NOT NULL").selectExpr(
        "run_id", "CAST(NULL AS BIGINT) AS next_line", "exit_code", "end_time"
    )
    return lookup_join(steps_df, run_ends_df, ["run_id", "next_line"]).selectExpr(
        *step_starts_df.columns,
        "nvl(next_start, end_time) AS end_time",
        "CASE WHEN next_line IS NOT NULL OR exit_code = 0 THEN 'Completed' "
        "WHEN exit_code <> 0 THEN 'Failed' ELSE 'Running' END AS status",
    )


def compute_duration_statistics(steps_df: DataFrame) -> DataFrame:
    """Aggregate ``build_timeline`` output by task into status counts and completed-step durations."""
    elapsed_sql = "(unix_micros(end_time) - unix_micros(start_time)) / 1e6D"
    durations_df = steps_df.withColumn(
        "seconds", F.expr(f"if(status = 'Completed', {elapsed_sql}, NULL)")
    )
    statuses = ("Completed", "Failed", "Running")
    stats_df = durations_df.groupBy("task").agg(
        F.count("*").alias("steps"),
        *(
            F.count_if(F.col("status") == status).alias(status.lower())
            for status in statuses
        ),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians_df = exact_medians(durations_df, ["task"], "seconds", "median_seconds")
    count_cols = ("steps", "completed", "failed", "running")
    return stats_df.join(medians_df, "task", "left").select(
        "task", *count_cols, "mean_seconds", "median_seconds", "max_seconds"
    )


def parse_logged_metrics(lines_df: DataFrame) -> DataFrame:
    """Return one row per 'name: value' metric in lines like '>>> Step 1 | input_rows: 85 | ...'."""
    reports_df = (
        lines_df.filter(F.col("line").contains(STEP_MARKER))
        .select("run_id", "line_no", after("line", ">>> ").alias("report"))
        .distinct()
    )
    metric_name = strip(before("piece", ":"))
    return (
        reports_df.select(
            "*", F.posexplode(F.split("report", r"\|")).alias("pos", "piece")
        )
        .filter("pos > 0 AND contains(piece, ':')")
        .select(
            "run_id",
            "line_no",
            "pos",
            strip(before("report", "|")).alias("step"),
            metric_name.alias("metric"),
            title_case(F.translate(metric_name, "_", " ")).alias("label"),
            strip(after("piece", ":")).alias("value"),
            F.col("report").contains("Progress").alias("is_progress"),
        )
    )
