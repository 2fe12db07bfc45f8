"""The tables of a data folder, which the jobs in ``meterlake.plans`` start from.

A table is either given, as the file or folder ``<name>.parquet``, or it is what earlier jobs stored in that folder.
So one folder can serve as the lake, as the output of model runs and as the input of every report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterlake.sources import folders
from meterlake.sources.lake import Lake, weather_table
from meterlake.sources.results import anomaly_store, forecast_store
from meterlake.sources.table import Table

SCHEMAS = {
    "readings": (
        "meter_id string, obis_code string, reading_date_time timestamp_ntz, reading_value double, "
        "error_value string, reading_type string, load_date date"
    ),
    "landing_reads": (
        "meter_id string, obis_code string, reading_time string, reading_value string, error_value string, "
        "reading_type string, file_name string, landed_at timestamp_ntz"
    ),
    "feed_lines": "file_id bigint, line_no bigint, feed string, line string",
    "headend_lines": "file_id bigint, line_no bigint, line string",
    "flow_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "weather_hourly": (
        "observed_at timestamp_ntz, temperature double, apparenttemperature double, humidity double, "
        "visibility double, windbearing bigint, dewpoint double, pressure double, windspeed double, "
        "preciptype string, icon string, summary string"
    ),
    "meter_geo": "meter_id string, lat double, lon double",
    "site_addresses": (
        "meter_id string, lat double, lon double, streetnumber string, streetname string, "
        "municipalitysubdivision string, municipality string, countrysecondarysubdivision string, "
        "countrysubdivision string, country string, countrycode string, countrycodeiso3 string, postalcode string, "
        "sort_order int, daily_outages int, weekly_outages int, monthly_outages int"
    ),
    "customer_lines": "file_name string, line_no bigint, line string",
    "band_history": "meter_id string, ds date, consumption double, yhat_lower double, yhat_upper double, run_date date",
    "forecast_history": (
        "meter_id string, forecast_start timestamp_ntz, forecast_time timestamp_ntz, consumption double"
    ),
    "model_responses": "response_id bigint, meter_id string, forecast_start timestamp_ntz, body string",
    "api_requests": (
        "request_id bigint, route string, meter_id string, grain string, request_year string, data_start string, "
        "data_end string, outlier_only string, error_code string"
    ),
}

STORED_TABLES = {
    "readings": lambda spark, root: Lake(spark, root).reads,
    "weather_hourly": weather_table,
    "meter_geo": lambda spark, root: Table.declare(
        spark, f"{root}/warehouse/geo", SCHEMAS["meter_geo"]
    ),
    "band_history": anomaly_store,
    "forecast_history": forecast_store,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema. Stored readings also keep ``date_str`` for partition pruning."""
    if stored_table := _find_stored_table(spark, data_dir, name):
        partition_ddl = (
            ", date_str string" if "date_str" in stored_table.partition_by else ""
        )
        return stored_table.read().to(StructType.fromDDL(SCHEMAS[name] + partition_ddl))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_optional_weather(
    spark: SparkSession, data_dir: str, enabled: bool
) -> DataFrame | None:
    """Load the weather table if ``enabled``, otherwise return None."""
    return load(spark, data_dir, "weather_hourly") if enabled else None


def list_input_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the files that ``load`` reads, in the format of ``folders.list_files``."""
    stored_table = _find_stored_table(spark, data_dir, name)
    return folders.list_files(
        spark, stored_table.path if stored_table else f"{data_dir}/{name}.parquet"
    )


def follow(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, using the schema of table ``name``."""
    return create_stream_reader(spark).schema(SCHEMAS[name]).parquet(folder)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that includes old files. By default Spark skips any a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def _find_stored_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return the table written by earlier jobs, or None if there is none or ``<name>.parquet`` takes precedence."""
    if name not in STORED_TABLES or folders.exists(spark, f"{data_dir}/{name}.parquet"):
        return None
    stored_table = STORED_TABLES[name](spark, data_dir)
    return stored_table if stored_table.exists() else None
