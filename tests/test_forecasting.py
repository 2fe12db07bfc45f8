"""Tests for the forecasting jobs and for model accuracy on held-out hours."""

import json
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from meterlake.operators.series import get_hourly_history
from meterlake.plans import requests
from meterlake.plans.model_runs import model_run, weather_service_run
from meterlake.sources.inputs import load
from tests.builders import at, on, read, write_tables
from tests.compare import rows_of, run_sql

START, END = "2013-06-01", "2014-01-01"
KEY = ["meter_id", "forecast_time"]
HOURLY_SQL = """
    SELECT meter_id, date_trunc('hour', reading_date_time) AS forecast_time, sum(reading_value) AS used
    FROM readings WHERE reading_type = 'INT' AND reading_value IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module")
def used(fleet_dir) -> pd.DataFrame:
    return run_sql(fleet_dir, HOURLY_SQL).to_pandas()


def pinball_loss(actual: pd.Series, forecast: pd.Series) -> pd.Series:
    return np.maximum(0.9 * (actual - forecast), 0.1 * (forecast - actual))


def assert_quantile_accuracy(
    forecasts: pd.DataFrame, column: str, actuals: pd.DataFrame
) -> None:
    """Assert that the forecasts have roughly 90% coverage and beat a weekly seasonal naive baseline."""
    baseline = actuals.rename(columns={"used": "naive"}).assign(
        forecast_time=actuals.forecast_time + pd.Timedelta("7D")
    )
    joined = (
        forecasts.merge(actuals, on=KEY)
        .merge(baseline, on=KEY, how="left")
        .fillna({"naive": 0})
    )
    assert not forecasts.duplicated(KEY).any()
    assert np.isfinite(forecasts[column]).all() and (forecasts[column] >= 0).all()
    assert 0.8 < (joined.used <= joined[column]).mean() < 0.96
    assert (
        pinball_loss(joined.used, joined[column]).sum()
        < 0.75 * pinball_loss(joined.used, joined.naive).sum()
    )


def n_meters(actuals: pd.DataFrame, start: str, end: str) -> int:
    return actuals[
        actuals.forecast_time.between(start, end, inclusive="left")
    ].meter_id.nunique()


def test_model_run_trains_once_and_writes_no_duplicates(spark, tmp_path):
    readings = [
        read("steady", at("2013-12-01", days=n), 10.0 + n % 3) for n in range(40)
    ]
    readings += [
        read("old", "2013-02-01", 1.0),
        read("old", "2013-02-02", 2.0),
        read("new", "2013-12-28", 1.0),
    ]
    data_dir = write_tables(tmp_path / "data", readings=readings)
    model_run(spark, data_dir, str(tmp_path / "out"), ends=["2013-12-25"])
    summary_df = model_run(spark, data_dir, str(tmp_path / "out"))
    assert rows_of(
        summary_df.withColumn("forecast_kwh", col("forecast_kwh") > 0).drop(
            "flagged_days"
        )
    ) == [
        (on("2013-12-25"), "old", True, 0, 2, None),
        (on("2013-12-25"), "steady", True, 168, 25, True),
        (on("2014-01-01"), "new", False, 168, 0, True),
        (on("2014-01-01"), "steady", False, 168, 7, True),
    ]


def test_requested_forecasts_have_roughly_90_percent_coverage(spark, fleet_dir, used):
    forecasts = (
        requests.answer_forecast_requests(spark, fleet_dir)
        .toPandas()
        .merge(used, on=KEY)
    )
    assert 0.7 < (forecasts.used <= forecasts.consumption).mean() < 0.98
