"""Tests for dashboard queries filtered by meter or year, or served from the stored weekly rollup."""

import pytest

from meterlake.cli import jobs
from meterlake.operators.rollups import rollup
from meterlake.plans import get_reference_sql
from meterlake.plans.rollups import rollup_weekly
from tests import awkward
from tests.builders import at, read, write_tables
from tests.compare import assert_tables_equal, rows_of, run_sql


@pytest.fixture(scope="module")
def rollup_dir(spark, awkward_dir, tmp_path_factory) -> str:
    out_dir = tmp_path_factory.mktemp("rollups")
    rollup_weekly(spark, awkward_dir, str(out_dir))
    return str(out_dir / "weekly")


@pytest.fixture(scope="module")
def without_reads(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("without_reads"), **{**awkward.TABLES, "readings": []}
    )


@pytest.fixture(scope="module")
def one_year(tmp_path_factory) -> str:
    readings = [row for row in awkward.TABLES["readings"] if row[2].year == 2013]
    band_history = [
        row for row in awkward.TABLES["band_history"] if row[1].year == 2013
    ]
    tables = {**awkward.TABLES, "readings": readings, "band_history": band_history}
    return write_tables(tmp_path_factory.mktemp("one_year"), **tables)


def of_meter(job_name: str) -> str:
    return f"FROM ({get_reference_sql(job_name)}) WHERE meter_id = '1'"


@pytest.mark.parametrize(
    "name",
    ["daily_costs", "forecast_cost_change", "score_anomalies", "yoy_consumption_cost"],
)
def test_job_filters_by_meter_id(spark, awkward_dir, name):
    assert_tables_equal(
        jobs()[name](spark, awkward_dir, meter_id="1"),
        run_sql(awkward_dir, of_meter(name)),
    )
