"""Hourly, daily, weekly and yearly weather aggregates.

Observations may be missing, duplicated or not aligned to the hour. They are always aggregated to one row per period
before being joined to meter data, which prevents join fan-out. The daily and weekly tables stay at a few megabytes per
century regardless of the number of observations, so they carry a broadcast hint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count

from meterlake.functions.times import (
    DateTimeLike,
    day_of,
    epoch_hour,
    timestamp_ntz_lit,
    week_part_start,
    week_start,
)

# Weather measures used by the models, in feature array order.
MEASURES = ("temperature", "humidity", "apparenttemperature")


def filter_observations(
    weather: DataFrame, start: DateTimeLike, end: DateTimeLike | None = None
) -> DataFrame:
    """Return the observations in ``[start, end)``."""
    weather = weather.filter(col("observed_at") >= timestamp_ntz_lit(start))
    return (
        weather
        if end is None
        else weather.filter(col("observed_at") < timestamp_ntz_lit(end))
    )


def compute_hourly_means(
    weather: DataFrame, start: DateTimeLike, end: DateTimeLike | None = None
) -> DataFrame:
    """Return ``hour_no``, ``n_rows`` and the mean of each measure for each observed hour in ``[start, end)``."""
    return (
        filter_observations(weather, start, end)
        .groupBy(epoch_hour("observed_at").alias("hour_no"))
        .agg(count("*").alias("n_rows"), *_mean_aggregates())
    )


def compute_daily_means(weather: DataFrame) -> DataFrame:
    """Return ``ds`` and the mean of each measure for each date with observations."""
    return broadcast(
        weather.groupBy(day_of("observed_at").alias("ds")).agg(*_mean_aggregates())
    )


def get_observed_week_parts(weather: DataFrame) -> DataFrame:
    """Return the distinct ``part_start`` dates of the week parts that have observations."""
    return broadcast(
        weather.select(week_part_start("observed_at").alias("part_start")).distinct()
    )


def compute_weekly_apparent_temperature(weather: DataFrame) -> DataFrame:
    """Return ``week_start, mean_apparent_f`` for each Monday-to-Sunday week."""
    return broadcast(
        weather.groupBy(week_start("observed_at").alias("week_start")).agg(
            _mean_apparent_f()
        )
    )


def compute_yearly_apparent_temperature(weather: DataFrame, year: int) -> DataFrame:
    """The mean apparent temperature of a year and the one before; a value counts once in each week it occurs."""
    return (
        filter_observations(weather, f"{year - 1:04}-01-01", f"{year + 1:04}-01-01")
        .filter(col("apparenttemperature").isNotNull())
        .select(
            F.year("observed_at").alias("year"),
            week_start("observed_at"),
            "apparenttemperature",
        )
        .distinct()
        .groupBy("year")
        .agg(count("*").alias("n_pairs"), _mean_apparent_f())
    )


def _mean_aggregates() -> list[Column]:
    return [avg(name).alias(name) for name in MEASURES]


def _mean_apparent_f() -> Column:
    return avg(col("apparenttemperature") * 9 / 5 + 32).alias("mean_apparent_f")
