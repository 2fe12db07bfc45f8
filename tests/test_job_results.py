"""Tests that every job with a reference SQL query returns the same result as that query."""

from importlib.resources import files

import pytest

from meterlake.cli import jobs
from meterlake.plans import get_reference_sql
from tests.compare import assert_tables_equal, run_sql

SQL_JOB_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in (files("meterlake.plans") / "sql").iterdir()
)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(jobs()[name](spark, data_dir), expected)
