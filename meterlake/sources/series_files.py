"""Read and write hourly time series as JSON Lines, the input format of external forecasting models.

Each line has ``meter_id``, ``start``, ``target`` and, with weather, ``dynamic_feat``. Missing values are ``"NaN"``.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, lit, nanvl, transform

from meterlake.functions.parsing import CLOCK_TIME_FORMAT, format_time, parse_time
from meterlake.operators.weather import MEASURES
from meterlake.session import use_concurrent_writers

LINE_SCHEMA = "meter_id string, start string, target array<double>, dynamic_feat array<array<double>>"

# Every line repeats nearly the same weather data, about 80 kB for six months. That exceeds gzip's window but fits in
# Zstandard's. This codec ships with Spark and, unlike Hadoop's own, does not require the native Hadoop library.
ZSTD_CODEC = "org.apache.parquet.hadoop.codec.ZstandardCodec"
MAX_UNCOMPRESSED_LINES = 500


def write_series(
    series_df: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Overwrite ``folder`` with the series, partitioned by ``split`` if that column is present.

    Unless ``compression`` is set (e.g. ``none`` or ``gzip``), output with weather features and more than
    ``MAX_UNCOMPRESSED_LINES`` lines is written as ``.json.zstd``. All other output is uncompressed.
    """
    partition_cols = ["split"] if "split" in series_df.columns else []
    output_cols = [
        "meter_id",
        format_time(col("series_start"), CLOCK_TIME_FORMAT).alias("start"),
        "target",
    ]
    if set(MEASURES) <= set(series_df.columns):
        output_cols.append(
            array(*[transform(name, _nan_if_null) for name in MEASURES]).alias(
                "dynamic_feat"
            )
        )
        if (
            compression is None
            and series_df.select("meter_id").limit(MAX_UNCOMPRESSED_LINES + 1).count()
            > MAX_UNCOMPRESSED_LINES
        ):
            compression = ZSTD_CODEC
    writer = series_df.select(*partition_cols, *output_cols).write.option(
        "partitionOverwriteMode", "static"
    )
    with use_concurrent_writers(series_df.sparkSession):
        writer.partitionBy(*partition_cols).json(
            folder, mode="overwrite", compression=compression
        )


def read_series(
    spark: SparkSession,
    folder: str,
    with_splits: bool = False,
    with_weather: bool = False,
) -> DataFrame:
    """Read series written by ``write_series``."""
    partition_cols = ["split"] if with_splits else []
    raw_df = spark.read.json(
        folder,
        ", ".join([LINE_SCHEMA, *[f"{name} string" for name in partition_cols]]),
        mode="FAILFAST",
    )
    feature_cols = [
        transform(get("dynamic_feat", index), _null_if_nan).alias(name)
        for index, name in enumerate(MEASURES if with_weather else ())
    ]
    series_start = parse_time(col("start"), CLOCK_TIME_FORMAT).alias("series_start")
    return raw_df.select(
        "meter_id", *partition_cols, series_start, "target", *feature_cols
    )


def _nan_if_null(value: Column) -> Column:
    return coalesce(value, lit(math.nan))


def _null_if_nan(value: Column) -> Column:
    return nanvl(value, lit(None))
