"""Every job with a reference SQL query must match DuckDB's result for that query."""

from __future__ import annotations

import pytest

from tallyhouse.catalog import JOBS, load_expected_sql
from tests.support import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if load_expected_sql(job)]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_reference_sql(spark, request, name, dataset):
    job = JOBS[name]
    folder = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, folder), job, folder)
