"""Test run monitoring on short synthetic logs with hand-computed expected results."""

from signyard.plans.runs import entries, forecast, issues, progress, steps
from tests.support import make_df, minutes_after_start, values

LOG_PREFIX = "09:15:02.120 | ERROR   | Task run 'a-b' - "


def log(spark, *lines, run_id=1):
    """Build a log DataFrame for one run, with lines one minute apart and each row duplicated."""
    rows = [
        {
            "run_id": run_id,
            "line_no": line_no,
            "ts": minutes_after_start(line_no),
            "line": line,
        }
        for line_no, line in enumerate(lines)
    ]
    return make_df(spark, "log_lines", rows[::-1] * 2)


def test_tracebacks_are_merged_into_preceding_entry(spark):
    log_df = log(
        spark, "x", "y", f"{LOG_PREFIX}it broke - twice", "  at line 3", "", "KeyError "
    )
    assert values(
        entries.all_entries(log_df), "entry_no", "level", "message", "details"
    ) == {
        1: ("RAW", "x", ""),
        2: ("RAW", "y", ""),
        3: ("ERROR", "it broke - twice", "  at line 3\nKeyError"),
    }


def test_last_step_inherits_run_end_time_and_status(spark):
    log_df = log(
        spark, ">>> Step 1: Ids", "INFO >>> Step 1 | rows: 3", "Saving Output: a.csv..."
    )
    history_df = make_df(
        spark,
        "run_history",
        [{"run_id": 1, "exit_code": 2, "end_time": minutes_after_start(9)}],
    )
    assert values(
        steps.build_timeline(log_df, history_df), "task", "end_time", "status"
    ) == {
        "Step 1: Ids": (minutes_after_start(2), "Completed"),
        "Saving Output": (minutes_after_start(9), "Failed"),
    }


def test_progress_is_capped_at_99_percent_until_completion_is_logged(spark):
    log_df = log(
        spark,
        "PROGRESS >>> Batch 1/3 | processed: 0 | remaining: 25",
        "BATCH >>> Batch 1 complete | success: 9 | errors: 1",
        "PROGRESS >>> Batch 3/3 | processed: 20 | remaining: 5",
        "PIPELINE_COMPLETE >>> output_file: r.json",
    )
    history_df = progress.build_progress_history(log_df)
    assert values(history_df, "line_no", "successes", "remaining", "percent") == {
        0: (0, 25, 33),
        1: (9, 25, 33),
        2: (9, 5, 99),
        3: (9, 0, 100),
    }


def test_active_run_forecast_uses_measured_batch_duration_when_available(spark):
    def make_log_rows(run_id, *events):
        lines = (
            (minute, f"PROGRESS >>> Batch {n}/10 | status: {status}")
            for minute, n, status in events
        )
        return [
            {
                "run_id": run_id,
                "line_no": line_no,
                "ts": minutes_after_start(minute),
                "line": line,
            }
            for line_no, (minute, line) in enumerate(lines)
        ]

    started, done = "processing", "completed"
    two_batches = [(0, 1, started), (1, 1, done), (1, 2, started), (2, 2, done)]
    runs = [
        two_batches,
        two_batches[:1],
        [(0, 9, started), (3, 9, done), (4, 10, started)],
        two_batches,
    ]
    lines = [
        row
        for run_id, events in enumerate(runs)
        for row in make_log_rows(run_id, *events)
    ]
    states = enumerate(["Running", "Paused", "Running", "Crashed"])
    history_df = make_df(
        spark, "run_history", [{"run_id": n, "state_name": s} for n, s in states]
    )
    forecast_df = forecast.estimate_remaining_time(
        make_df(spark, "log_lines", lines * 2), history_df
    )
    assert values(
        forecast_df, "run_id", "measured", "seconds_per_batch", "seconds_left"
    ) == {
        0: (True, 60, 480),
        1: (False, 10, 100),
        2: (True, 180, 180),
    }


def test_large_multiline_entry_is_not_truncated(spark):
    line_expr = f'if(id = 0, "{LOG_PREFIX}it broke", string(id)) AS line'
    log_df = spark.range(200_000).selectExpr(
        "1L AS run_id", "7 * id AS line_no", line_expr
    )
    for parse_entries in (entries.all_entries, entries.last_entries):
        [entry] = parse_entries(log_df).collect()
        assert entry.details == "\n".join(map(str, range(1, 200_000)))


def test_issues_differing_only_in_numbers_share_a_pattern(spark):
    log_df = log(
        spark,
        f"{LOG_PREFIX}[09:15:02] ERROR >>> no road within 40 m",
        "fine",
        "Retrying 2",
    )
    log_df = log_df.union(
        log(spark, "[10:00:00] ERROR >>> no road within 125 m", run_id=2)
    )
    assert values(
        issues.group_issues_by_pattern(log_df), "pattern", "kind", "occurrences", "runs"
    ) == {
        "ERROR >>> no road within # m": ("error", 2, 2),
        "Retrying #": ("retry", 1, 1),
    }
