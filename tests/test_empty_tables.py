"""Test that every job handles empty tables and has no unscalable operators in its query plans."""

import re

import pytest

from signyard.jobs import discover_jobs
from signyard.sources.tables import SCHEMAS
from tests.support import append_to_tables

GLOBAL_AGGREGATE_JOBS = {
    "sync_summary",
    "link_coverage",
    "city_rate_card",
    "approx_inventory_counts",
}
# Joins that compare every pair of rows, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
JOBS = discover_jobs()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture
def explain_every_write(spark, monkeypatch):
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )


@pytest.mark.usefixtures("explain_every_write")
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input_with_scalable_plan(spark, empty_dir, capsys, name):
    result_df = JOBS[name](spark, empty_dir)
    result_df.explain()
    assert re.findall(UNSCALABLE_OPERATOR_PATTERN, capsys.readouterr().out) == []
    rows = result_df.collect()
    assert len(rows) == (name in GLOBAL_AGGREGATE_JOBS)
    assert {value for row in rows for value in row} <= {0, None, "all"}
