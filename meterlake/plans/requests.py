"""Batch jobs that respond to client API requests.

Each job writes the ``answers`` and the ``invalid`` requests as JSON Lines under ``<out_dir>/requests/<route>``, and
returns the responses as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import requests
from meterlake.operators.requests import Responses
from meterlake.plans.defaults import DATA_END, DATA_START
from meterlake.plans.forecasting import shared_forecaster
from meterlake.sources.inputs import load, load_optional_weather
from meterlake.sources.results import write_responses
from meterlake.workspace import resolve_output_dir


def answer_consumption_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Respond to requests for a meter's daily, weekly or monthly consumption in a given year."""
    responses = requests.build_consumption_responses(
        load(spark, data_dir, "api_requests"), load(spark, data_dir, "readings")
    )
    return _publish_responses(
        responses, resolve_output_dir(spark, out_dir), "consumption"
    )


def answer_anomaly_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_weather: bool = False,
) -> DataFrame:
    """Respond to requests for a meter's scored days, or only its anomalous days, in a date range."""
    input_dfs = [
        load(spark, data_dir, name) for name in ("api_requests", "band_history")
    ]
    responses = requests.build_anomaly_responses(
        *input_dfs, weather=load_optional_weather(spark, data_dir, with_weather)
    )
    return _publish_responses(responses, resolve_output_dir(spark, out_dir), "anomaly")


def answer_outage_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Respond to requests for all error reads in a time range, including meter coordinates."""
    input_dfs = [
        load(spark, data_dir, name)
        for name in ("api_requests", "readings", "meter_geo")
    ]
    return _publish_responses(
        requests.build_outage_responses(*input_dfs),
        resolve_output_dir(spark, out_dir),
        "outage",
    )


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DATA_START,
    end: str = DATA_END,
    with_weather: bool = False,
) -> DataFrame:
    """Respond to requests for a meter's week-ahead forecast, training on ``[start, end)`` if no model is saved."""
    output_dir = resolve_output_dir(spark, out_dir)
    reads = load(spark, data_dir, "readings")
    weather = load_optional_weather(spark, data_dir, with_weather)
    model = shared_forecaster(reads, output_dir, start, end, weather)
    responses = requests.build_forecast_responses(
        load(spark, data_dir, "api_requests"), reads, model, weather
    )
    return _publish_responses(responses, output_dir, "forecast")


def _publish_responses(responses: Responses, output_dir: str, route: str) -> DataFrame:
    write_responses(responses, f"{output_dir}/requests/{route}")
    return responses.rows
