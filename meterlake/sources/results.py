"""Storage for model results and API responses. Results are CSV tables with headers, partitioned by run date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterlake.functions.times import day_of
from meterlake.operators.forecasts import upsert_runs
from meterlake.operators.requests import Responses
from meterlake.sources.table import (
    LOSSLESS_CSV_OPTIONS,
    PARALLEL_WRITERS,
    Table,
    collect_distinct_values,
)
from meterlake.workspace import cached

ANOMALY_FIELDS = (
    "meter_id string not null, ds date, new_meter boolean, consumption double, yhat_lower double, "
    "yhat_upper double, anomaly bigint, importance double"
)

# response_id identifies the model response that a row was parsed from, if any.
FORECAST_FIELDS = (
    "meter_id string not null, forecast_start timestamp_ntz, forecast_time timestamp_ntz, consumption double, "
    "response_id bigint"
)


def anomaly_store(spark: SparkSession, root: str) -> Table:
    """Return the table of daily anomaly scores for all runs."""
    return _declare_run_store(spark, f"{root}/anomaly", ANOMALY_FIELDS)


def forecast_store(spark: SparkSession, root: str, with_weather: bool = False) -> Table:
    """Return the table of hourly forecasts for all runs. Forecasts that use weather are stored in a separate table."""
    return _declare_run_store(
        spark,
        f"{root}/{'weather_forecast' if with_weather else 'forecast'}",
        FORECAST_FIELDS,
    )


def get_sample_path_store(spark: SparkSession, root: str) -> Table:
    """Return the Parquet table of hourly consumption samples for all runs. ``samples[k]`` belongs to sample path k."""
    columns = "meter_id string, forecast_time timestamp_ntz, samples array<double>, run_date date"
    return Table.declare(
        spark, f"{root}/sample_paths", columns, partition_by=("run_date",)
    )


def to_stored_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Add the columns required by the forecast store. ``run_date`` is the date of ``forecast_start``."""
    if "response_id" not in forecasts_df.columns:
        forecasts_df = forecasts_df.withColumn("response_id", lit(None).cast("long"))
    return forecasts_df.withColumn("run_date", day_of("forecast_start"))


def backfill_forecasts(store: Table, history_df: DataFrame) -> None:
    """Backfill the run dates in ``history_df`` that have no partition in the store."""
    forecasts_df = to_stored_forecasts(history_df)
    missing_dates = [
        day
        for day in collect_distinct_values(forecasts_df, "run_date")
        if not store.partition(day).exists()
    ]
    store.replace_partitions(forecasts_df.filter(col("run_date").isin(missing_dates)))


def upsert_forecasts(store: Table, forecasts_df: DataFrame) -> None:
    """Upsert each meter's runs, keeping any stored run from a later response. Other run dates are unaffected."""
    with cached(to_stored_forecasts(forecasts_df)) as updates_df:
        store.replace_partitions(
            upsert_runs(
                store.read(run_date=collect_distinct_values(updates_df, "run_date")),
                updates_df,
            )
        )


def write_responses(responses: Responses, folder: str) -> None:
    """Overwrite the ``answers`` and ``invalid`` directories in ``folder`` with responses and invalid requests as JSONL."""
    for name, df in (("answers", responses.documents), ("invalid", responses.invalid)):
        df.write.json(f"{folder}/{name}", mode="overwrite", ignoreNullFields=False)


def _declare_run_store(spark: SparkSession, path: str, fields: str) -> Table:
    options = {
        **LOSSLESS_CSV_OPTIONS,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }
    columns = f"{fields}, run_date date"
    return Table.declare(
        spark,
        path,
        columns,
        partition_by=("run_date",),
        writers=PARALLEL_WRITERS,
        format="csv",
        options=options,
    )
