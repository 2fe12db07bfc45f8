"""Meter selection and time series preparation for the models."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_add,
    when,
)

from meterlake.functions.arrays import collect_slots, fill_slots
from meterlake.functions.times import (
    HOURS_PER_DAY,
    DateTimeLike,
    as_epoch_hour,
    epoch_hour,
    is_weekend,
    one_year_before,
    epoch_hour_to_timestamp,
)
from meterlake.operators.numbering import with_row_numbers
from meterlake.operators.reads import (
    between,
    compute_daily_totals,
    filter_meter_range,
    compute_hourly_totals,
    filter_measured_reads,
)
from meterlake.operators.weather import MEASURES, compute_hourly_means

MAX_BATCH_SIZE = 100


def list_meters(
    reads: DataFrame, first_meter: str | None = None, last_meter: str | None = None
) -> DataFrame:
    """Return the distinct meter IDs in a range, sorted lexicographically."""
    return (
        filter_meter_range(reads, first_meter, last_meter)
        .select("meter_id")
        .distinct()
        .orderBy("meter_id")
    )


def sample_meters(reads: DataFrame, n_meters: int) -> DataFrame:
    """Return a deterministic sample: the reads of the first ``n_meters`` meters in lexicographic order."""
    return reads.join(list_meters(reads).limit(n_meters), "meter_id", "left_semi")


def meter_batches(
    reads: DataFrame, batch_size: int, first_row: int = 1, last_row: int | None = None
) -> DataFrame:
    """Split the sorted meters from ``first_row`` to ``last_row`` into ID ranges of at most ``MAX_BATCH_SIZE``."""
    if batch_size < 1 or first_row < 1:
        raise ValueError("batch sizes and places count from 1")
    row_num = col("place")
    meters = with_row_numbers(
        reads.select("meter_id").distinct(), ["meter_id"], "place"
    ).filter(row_num >= first_row)
    if last_row is not None:
        meters = meters.filter(row_num <= last_row)
    batch_no = floor((row_num - first_row) / min(batch_size, MAX_BATCH_SIZE)) + 1
    return meters.groupBy(batch_no.alias("batch_no")).agg(
        F.min("meter_id").alias("first_meter"),
        F.max("meter_id").alias("last_meter"),
        count("*").alias("n_meters"),
    )


def get_hourly_history(
    reads: DataFrame, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Return the hourly totals of the measured reads in ``[start, end)``."""
    return compute_hourly_totals(between(filter_measured_reads(reads), start, end))


def fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Add a zero-filled row for every missing hour between each meter's first and last hour."""
    is_observed = col("hour_no") == col("from_hour")
    next_hour = lead("from_hour").over(
        Window.partitionBy("meter_id").orderBy("from_hour")
    )
    return (
        hourly.withColumnRenamed("hour_no", "from_hour")
        .withColumn("until_hour", coalesce(next_hour - 1, "from_hour"))
        .withColumn("hour_no", explode(sequence("from_hour", "until_hour")))
        .select(
            "meter_id",
            "hour_no",
            when(is_observed, col("consumption")).otherwise(0.0).alias("consumption"),
            when(is_observed, col("n_reads")).otherwise(0).alias("n_reads"),
        )
    )


def with_hour_start(hourly: DataFrame) -> DataFrame:
    """Replace ``hour_no`` with the timestamp ``hour_start``, preserving column order."""
    return hourly.withColumn(
        "hour_no", epoch_hour_to_timestamp("hour_no")
    ).withColumnRenamed("hour_no", "hour_start")


def pack_series(hourly: DataFrame) -> DataFrame:
    """Collect each meter's hourly values into a zero-filled array, returning ``meter_id, series_start, target``.

    Gaps are filled after the shuffle, so a meter that reports once a day shuffles one row per day instead of 24.
    """
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    return (
        hourly.groupBy("meter_id")
        .agg(
            collect_slots(col("hour_no"), col("consumption")).alias("hours"),
            F.min("hour_no").alias("first_hour"),
            F.max("hour_no").alias("last_hour"),
        )
        .select(
            "meter_id",
            epoch_hour_to_timestamp(first_hour).alias("series_start"),
            fill_slots(col("hours"), first_hour, last_hour, lit(0.0)).alias("target"),
        )
    )


def unpack_series(
    series: DataFrame, start_col: str, values_col: str, time_col: str
) -> DataFrame:
    """Explode ``values_col`` into ``consumption`` rows, with ``time_col`` advancing hourly from ``start_col``."""
    return series.select(
        "*", posexplode(values_col).alias("step", "consumption")
    ).select(
        *series.drop(values_col).columns,
        timestamp_add("HOUR", "step", start_col).alias(time_col),
        "consumption"
    )


def train_test_split(
    series: DataFrame, end: DateTimeLike, horizon_days: int, n_windows: int
) -> DataFrame:
    """Return each series in full as ``test``, and as ``train`` up to ``n_windows`` horizons before ``end``."""
    n_train = (
        as_epoch_hour(end)
        - horizon_days * HOURS_PER_DAY * n_windows
        - epoch_hour("series_start")
    )
    train_target = F.slice("target", 1, greatest(n_train, lit(0)))
    return (
        series.withColumn("split", explode(lit(["train", "test"])))
        .withColumn(
            "target",
            when(col("split") == "train", train_target).otherwise(col("target")),
        )
        .filter((col("split") == "test") | (n_train > 0))
    )


def with_weather_features(
    series: DataFrame, weather: DataFrame, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Add one array per weather measure, from each series' start up to ``end``, with nulls for missing hours.

    The weather is collected once, with one element per hour of ``[start, end)``, and then sliced for each series.
    """
    start_hour = as_epoch_hour(start)
    end_hour = as_epoch_hour(end)
    hours = weather.sparkSession.range(start_hour, end_hour).select(
        col("id").cast("int").alias("hour_no")
    )
    weather_arrays = (
        hours.join(compute_hourly_means(weather, start, end), "hour_no", "left")
        .agg(sort_array(collect_list(struct("hour_no", *MEASURES))).alias("hours"))
        .select(struct(*[col("hours")[name].alias(name) for name in MEASURES]))
    )
    offset = epoch_hour("series_start") - start_hour + 1
    slices = {
        name: F.slice(col("weather")[name], offset, end_hour - start_hour)
        for name in MEASURES
    }
    return (
        series.withColumn("weather", weather_arrays.scalar())
        .withColumns(slices)
        .drop("weather")
    )


def with_aligned_weather(
    series: DataFrame, weather: DataFrame, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Add weather features for training, truncating each array to the length of ``target``."""
    features = with_weather_features(series, weather, start, end)
    return features.withColumns(
        {name: F.slice(name, 1, size("target")) for name in MEASURES}
    )


def unpack_nonzero_hours(series: DataFrame) -> DataFrame:
    """Explode packed series into ``meter_id, hour_no, consumption``. Zeros are treated as filled gaps and dropped."""
    hourly = unpack_series(
        series.select("meter_id", "series_start", "target"),
        "series_start",
        "target",
        "time",
    )
    return hourly.filter("consumption != 0").select(
        "meter_id", epoch_hour("time").alias("hour_no"), "consumption"
    )


def get_trailing_year_daily_totals(reads: DataFrame, end: DateTimeLike) -> DataFrame:
    """Return the daily totals for the year up to and including the timestamp ``end``. Gaps are not filled."""
    return compute_daily_totals(
        between(reads, one_year_before(end), end, closed="right")
    )


def with_day_features(daily: DataFrame, holidays: Collection[date | str]) -> DataFrame:
    """Add 0/1 ``weekend`` and ``holiday`` indicator columns."""
    is_holiday = col("ds").isin([lit(str(day)).cast("date") for day in holidays])
    return daily.withColumns(
        {"weekend": is_weekend("ds").cast("int"), "holiday": is_holiday.cast("int")}
    )
