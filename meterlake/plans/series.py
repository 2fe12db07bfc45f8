"""Jobs that prepare time series for model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import (
    HOURS_PER_DAY,
    as_datetime,
    add_hours,
    one_year_before,
)
from meterlake.models.holidays import uk_holidays
from meterlake.operators import series
from meterlake.operators.reads import (
    between,
    compute_hourly_totals,
    filter_interval_reads,
)
from meterlake.plans.defaults import DATA_END, DATA_START, FORECAST_DAYS, TEST_WINDOWS
from meterlake.sources.inputs import load
from meterlake.sources.series_files import read_series, write_series
from meterlake.workspace import resolve_output_dir


def meter_batches(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Split the sorted meter IDs into ranges, for systems that process meters in batches."""
    return series.meter_batches(load(spark, data_dir, "readings"), size)


def sample_training_meters(
    spark: SparkSession,
    data_dir: str,
    n_meters: int = 50,
    start: str = DATA_START,
    end: str = DATA_END,
) -> DataFrame:
    """Return hourly usage for the first ``n_meters`` meters by ID, a deterministic sample for quick training runs."""
    sample = series.sample_meters(load(spark, data_dir, "readings"), n_meters)
    return series.with_hour_start(
        compute_hourly_totals(between(filter_interval_reads(sample), start, end))
    ).drop("n_reads")


def hourly_consumption_filled(
    spark: SparkSession, data_dir: str, start: str = DATA_START, end: str = DATA_END
) -> DataFrame:
    """Resample each meter's reads to hourly frequency, filling gaps between its first and last hour."""
    hourly = series.get_hourly_history(load(spark, data_dir, "readings"), start, end)
    return series.with_hour_start(series.fill_missing_hours(hourly))


def prepare_training_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DATA_START,
    end: str = DATA_END,
    days: int = FORECAST_DAYS,
    windows: int = TEST_WINDOWS,
    with_weather: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write each meter's full series as the test set, and hold out the last ``windows`` horizons from the train set."""
    training_dir = f"{resolve_output_dir(spark, out_dir)}/training"
    packed_series = series.pack_series(
        series.get_hourly_history(load(spark, data_dir, "readings"), start, end)
    )
    splits = series.train_test_split(packed_series, end, days, windows)
    if with_weather:
        splits = series.with_aligned_weather(
            splits, load(spark, data_dir, "weather_hourly"), start, end
        )
    write_series(splits, training_dir, compression)
    stored_df = read_series(
        spark, training_dir, with_splits=True, with_weather=with_weather
    )
    metadata_cols = ["meter_id", "split", "series_start"]
    return stored_df.select(
        *metadata_cols,
        F.size("target").alias("n_hours"),
        *stored_df.drop(*metadata_cols).columns,
    )


def prepare_scoring_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DATA_START,
    end: str = DATA_END,
    days: int = FORECAST_DAYS,
    compression: str | None = None,
) -> DataFrame:
    """Write each meter's series with weather features that extend ``days`` days past ``end``."""
    scoring_dir = f"{resolve_output_dir(spark, out_dir)}/scoring"
    packed_series = series.pack_series(
        series.get_hourly_history(load(spark, data_dir, "readings"), start, end)
    )
    weather = load(spark, data_dir, "weather_hourly")
    scoring_df = series.with_weather_features(
        packed_series, weather, start, add_hours(end, days * HOURS_PER_DAY)
    )
    write_series(scoring_df, scoring_dir, compression)
    return read_series(spark, scoring_dir, with_weather=True)


def daily_series_features(
    spark: SparkSession,
    data_dir: str,
    end: str = DATA_END,
    holidays: Sequence[str] | None = None,
) -> DataFrame:
    """Return each meter's daily usage in the year up to ``end``, flagging weekends and holidays (UK by default)."""
    if holidays is None:
        holidays = uk_holidays(one_year_before(end).date(), as_datetime(end).date())
    daily = series.get_trailing_year_daily_totals(
        filter_interval_reads(load(spark, data_dir, "readings")), end
    )
    return series.with_day_features(daily, holidays)
