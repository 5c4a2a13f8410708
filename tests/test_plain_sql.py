"""Test that each job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from signyard import plain_sql
from signyard.jobs import discover_jobs
from tests.support import assert_same_rows, run_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if name in plain_sql.names()}


@pytest.fixture(autouse=True)
def hot_keys_in_the_awkward_tables(request, data_dir, awkward_dir):
    """Lower the hot-key threshold for the edge-case tables, which are too small to be salted."""
    if data_dir == awkward_dir:
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), run_reference_sql(name, data_dir))
