"""Check physical plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from signyard.jobs import discover_jobs
from tests.support import sample_dir

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    def explain_job(name):
        JOBS[name](spark, sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("resolve_coordinates", "row_id latitude longitude coordinates"),
        ("approx_price_quantiles", "row_id upload_id billboard_id minimal_price"),
        ("plan_profile_batches", "row_id sheet_id billboard_id"),
        ("sync_summary", "source_iid billboard_id"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = "".join(re.findall(r"ReadSchema: struct<.*>", plan_of(name)))
    assert set(re.findall(r"[<,](\w+):", schemas)) == set(columns.split())


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("map_points", "IsNotNull(lat)"),
        ("task_progress", "StringStartsWith(name,process_batch_task)"),
        ("extract_step_metrics", "StringContains(line,>>> Step)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["resolve_coordinates", "code_lighting", "profile_link_status"]
)
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["default_counts", "preview_sheets", "recent_tasks"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))
