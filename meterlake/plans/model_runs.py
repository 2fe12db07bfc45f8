"""End-to-end model pipeline: train if needed, then store anomaly scores and forecasts for all meters."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from meterlake.functions.times import HOURS_PER_DAY, as_datetime, add_hours
from meterlake.models.forecaster import Forecaster
from meterlake.models.saved import load_or_train
from meterlake.operators.series import unpack_nonzero_hours
from meterlake.plans.anomalies import append_new_days
from meterlake.plans.defaults import (
    DATA_END,
    DATA_START,
    FORECAST_DAYS,
    PREVIOUS_DATA_END,
    TEST_WINDOWS,
)
from meterlake.plans.forecasting import WEATHER_MODEL, shared_forecaster, store_forecast
from meterlake.plans.requests import answer_anomaly_requests, answer_forecast_requests
from meterlake.plans.series import prepare_training_series
from meterlake.sources.inputs import load, load_optional_weather
from meterlake.sources.results import anomaly_store, forecast_store
from meterlake.workspace import resolve_output_dir


def run_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    start: str = DATA_START,
    end: str = DATA_END,
    days: int = FORECAST_DAYS,
    with_weather: bool = False,
    whole_days: bool = False,
) -> DataFrame:
    """Run the model pipeline on reads up to ``end`` and summarize the stored results per run and meter.

    The job is idempotent, so it is safe to rerun or resume: it trains the forecaster only if none is saved, scores
    only days not yet stored and overwrites its own forecast. ``whole_days`` skips scoring the day of ``end``, which is
    incomplete and would look like a drop in consumption.
    """
    reads = load(spark, data_dir, "readings")
    weather = load_optional_weather(spark, data_dir, with_weather)
    model = shared_forecaster(reads, out_dir, start, end, weather)
    append_new_days(reads, out_dir, end, whole_days=whole_days)
    store_forecast(model, reads, out_dir, start, end, days, weather)

    forecasts = (
        forecast_store(spark, out_dir, with_weather)
        .read()
        .select("run_date", "meter_id", "consumption")
    )
    scores = (
        anomaly_store(spark, out_dir).read().select("run_date", "meter_id", "anomaly")
    )
    is_training_run = col("run_date") == as_datetime(model.trained_until).date()
    return (
        forecasts.unionByName(scores, allowMissingColumns=True)
        .groupBy(
            col("run_date").alias("run_end"),
            "meter_id",
            is_training_run.alias("trained"),
        )
        .agg(
            count("consumption").alias("forecast_hours"),
            count("anomaly").alias("scored_days"),
            F.sum("consumption").alias("forecast_kwh"),
            count_if(col("anomaly") != 0).alias("flagged_days"),
        )
    )


def model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DATA_START,
    ends: Sequence[str] = (PREVIOUS_DATA_END, DATA_END),
    days: int = FORECAST_DAYS,
    with_weather: bool = False,
    whole_days: bool = False,
) -> DataFrame:
    """Backfill one model run for each of ``ends``, in order. Only the first run may need to train."""
    if not ends:
        raise ValueError("name the end of at least one run")
    output_dir = resolve_output_dir(spark, out_dir)
    for end in ends:
        summary = run_models(
            spark, data_dir, output_dir, start, end, days, with_weather, whole_days
        )
    return summary


def weather_service_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DATA_START,
    end: str = DATA_END,
) -> DataFrame:
    """Run the model service with weather features: write training data, train, forecast and answer requests.

    The model is trained on the written training set unless one is already saved. Returns the union of the forecast and
    anomaly responses, with nulls in the columns that belong to the other route.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    reads = load(spark, data_dir, "readings")
    weather = load(spark, data_dir, "weather_hourly")
    train_set = prepare_training_series(
        spark, data_dir, output_dir, start, end, with_weather=True
    ).filter("split = 'train'")
    train_end = add_hours(end, -TEST_WINDOWS * FORECAST_DAYS * HOURS_PER_DAY)
    train_fn = partial(
        Forecaster.fit, unpack_nonzero_hours(train_set), train_end, weather
    )
    model = load_or_train(
        spark, f"{output_dir}/models/{WEATHER_MODEL}", Forecaster, train_fn
    )
    store_forecast(model, reads, output_dir, start, end, FORECAST_DAYS, weather)

    def format_responses(
        responses: DataFrame, route: str, time_col: str, *columns: Column | str
    ) -> DataFrame:
        answer_time = col(time_col).cast("timestamp_ntz").alias("answer_time")
        return responses.select(
            "request_id", lit(route).alias("route"), "meter_id", answer_time, *columns
        )

    forecasts = answer_forecast_requests(
        spark, data_dir, output_dir, start, end, with_weather=True
    )
    anomalies = answer_anomaly_requests(spark, data_dir, output_dir, with_weather=True)
    return format_responses(
        forecasts, "forecast", "forecast_time", col("consumption").alias("forecast_kwh")
    ).unionByName(
        format_responses(
            anomalies,
            "anomaly",
            "ds",
            "consumption",
            "anomaly",
            "temperature",
            "apparenttemperature",
        ),
        allowMissingColumns=True,
    )
