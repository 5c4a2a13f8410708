"""Monitoring jobs over the ``log_lines`` and ``run_history`` tables."""

from pyspark.sql import DataFrame, SparkSession

from signyard.plans.runs import entries, forecast, issues, progress, steps, tasks
from signyard.sources.tables import read_table
from signyard.sources.workspace import materialize


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def fold_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's output into multiline log entries, including tracebacks.

    An entry starts at a logger line; the continuation lines that follow become its ``details``.
    """
    return entries.all_entries(_read_log_lines(spark, data_dir))


def last_log_entries(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return each run's latest log entries, excluding geocoding progress messages.

    This is the log tail that operators check first. ``recency`` 1 is the latest entry.
    """
    return entries.last_entries(_read_log_lines(spark, data_dir), count)


def step_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and status of each cleaning run's steps.

    A step ends when the next one is logged. The last step takes its end time and status from the
    run's exit, and is 'Running' until the run has an exit code.
    """
    return steps.build_timeline(
        _read_log_lines(spark, data_dir), read_table(spark, data_dir, "run_history")
    )


def step_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step durations and failure counts across all cleaning runs.

    Returns one row per step name. Duration statistics cover completed steps only.
    """
    return steps.compute_duration_statistics(
        materialize(step_timeline(spark, data_dir))
    )


def extract_step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the metrics logged by cleaning steps.

    Returns one row per metric per log line, with the raw string value and a display label.
    """
    return steps.parse_logged_metrics(_read_log_lines(spark, data_dir))


def running_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile run's running totals, latest batch and percentage per progress line.

    The percentage is capped at 99 until the run logs its completion.
    """
    return progress.build_progress_history(_read_log_lines(spark, data_dir)).drop("seq")


def forecast_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining time of each active profile run from its throughput so far.

    Runs that have not logged a batch yet are excluded.
    """
    return forecast.estimate_remaining_time(
        _read_log_lines(spark, data_dir), read_table(spark, data_dir, "run_history")
    )


def classify_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify each run's retries, errors and warnings.

    Each issue includes the run's cumulative retry count. A run's last ten errors and warnings are
    flagged as ``recent``.
    """
    return issues.classified_issues(_read_log_lines(spark, data_dir))


def group_issue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retries, errors and warnings from all runs by message to help prioritize fixes.

    Times, task names and numbers are masked so that issues with the same cause share one row.
    """
    return issues.group_issues_by_pattern(_read_log_lines(spark, data_dir))


def extract_run_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's dashboard URL, output file, flow run ID and completion status.

    Returns one row per run with any log output. Values that were never logged are null.
    """
    return issues.extract_run_metadata(_read_log_lines(spark, data_dir))


def task_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flow run's state and number of completed batch tasks.

    The percentage is relative to the batch tasks started so far, as the scheduler only tracks those.
    """
    return tasks.compute_flow_progress(read_table(spark, data_dir, "run_history"))


def recent_tasks(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the most recently started tasks of each flow run.

    ``recency`` 1 is the latest; tasks that have not started sort last.
    """
    return tasks.latest_tasks(read_table(spark, data_dir, "run_history"), count)
