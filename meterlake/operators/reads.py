"""Filters and per-meter aggregations for meter reads.

Most jobs start with ``compute_daily_totals`` or ``compute_hourly_totals``. Both use map-side partial aggregation and
include the day or hour in the shuffle key, so even a meter with a third of all reads causes no task skew. The output
has at most one row per meter and day or hour, which keeps downstream per-meter windows and arrays bounded.
"""

import math
from collections.abc import Collection
from datetime import date, datetime, time
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, minute, month, weekofyear, year

from meterlake.functions.times import (
    DateTimeLike,
    as_datetime,
    format_compact_date,
    day_of,
    epoch_hour,
    timestamp_ntz_lit,
)

# Reading types: energy used in an interval, a cumulative register total, and an error reported instead of a value.
INTERVAL = "INT"
REGISTER = "AGG"
ERROR = "ERR"
READING_TYPES = (INTERVAL, REGISTER, ERROR)

# OBIS codes of the registers for active and reactive energy.
ACTIVE_ENERGY = "1.8.0"
REACTIVE_ENERGY = "3.8.0"

READ_TIME_COL = "reading_date_time"
READ_COLUMNS = {
    "meter_id": "string",
    "obis_code": "string",
    READ_TIME_COL: "timestamp_ntz",
    "reading_value": "double",
    "error_value": "string",
    "reading_type": "string",
}
CALENDAR_COLUMNS = {
    "date_str": "string",
    "week_of_year": "int",
    "day_of_month": "int",
    "month": "int",
    "year": "int",
    "hour": "int",
    "minute": "int",
}

READS_PER_TASK = 1_000_000


def estimate_num_partitions(reads: DataFrame) -> int:
    """Estimate a partition count from the number of reads, since Spark would size partitions by compressed bytes."""
    return max(
        reads.sparkSession.sparkContext.defaultParallelism,
        math.ceil(reads.count() / READS_PER_TASK),
    )


def filter_by_types(
    reads: DataFrame, reading_types: Collection[str] | None
) -> DataFrame:
    """Return the reads whose type exactly matches one of ``reading_types``, or all reads if it is None."""
    return (
        reads
        if reading_types is None
        else reads.filter(col("reading_type").isin(list(reading_types)))
    )


def filter_interval_reads(reads: DataFrame) -> DataFrame:
    """Return the interval (additive) reads, including those with a null value."""
    return filter_by_types(reads, [INTERVAL])


def filter_measured_reads(reads: DataFrame) -> DataFrame:
    """Return the interval reads with a non-null value."""
    return filter_interval_reads(reads).filter(col("reading_value").isNotNull())


def filter_error_reads(reads: DataFrame) -> DataFrame:
    """Return the reads that report an error."""
    return filter_by_types(reads, [ERROR])


def between(
    reads: DataFrame,
    start: DateTimeLike,
    end: DateTimeLike,
    closed: Literal["left", "right", "both"] = "left",
) -> DataFrame:
    """Return the reads from ``start`` to ``end``; ``closed`` specifies which bounds are inclusive.

    Spark cannot infer a ``date_str`` range from a time range, so an explicit predicate is added for partition pruning.
    """
    if closed not in ("left", "right", "both"):
        raise ValueError(f"closed must be 'left', 'right' or 'both', not {closed!r}")
    read_time = col(READ_TIME_COL)
    start_ts = timestamp_ntz_lit(start)
    end_ts = timestamp_ntz_lit(end)
    if "date_str" in reads.columns:
        reads = reads.filter(col("date_str").between(date_str(start), date_str(end)))
    start_condition = (
        read_time > start_ts if closed == "right" else read_time >= start_ts
    )
    end_condition = read_time < end_ts if closed == "left" else read_time <= end_ts
    return reads.filter(start_condition & end_condition)


def filter_year_range(reads: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the reads in an inclusive range of calendar years."""
    return between(
        reads,
        date(first_year, 1, 1),
        datetime.combine(date(last_year, 12, 31), time.max),
        closed="both",
    )


def on_days(reads: DataFrame, days: Collection[date] | None) -> DataFrame:
    """Return the reads on the given dates using predicate pushdown, or all reads if ``days`` is None."""
    if days is None:
        return reads
    if not days:
        return reads.limit(0)
    reads = between(
        reads, min(days), datetime.combine(max(days), time.max), closed="both"
    )
    if "date_str" in reads.columns:
        return reads.filter(col("date_str").isin([date_str(day) for day in days]))
    return reads.filter(day_of(READ_TIME_COL).isin([day.isoformat() for day in days]))


def filter_meter_range(
    df: DataFrame, first_id: str | None = None, last_id: str | None = None
) -> DataFrame:
    """Return the rows in an inclusive range of meter ids, compared as strings. A bound of None is not applied."""
    if first_id is not None:
        df = df.filter(col("meter_id") >= first_id)
    return df if last_id is None else df.filter(col("meter_id") <= last_id)


def date_str(timestamp: DateTimeLike) -> str:
    """Return the ``date_str`` partition value for a date or timestamp."""
    return as_datetime(timestamp).date().isoformat().replace("-", "")


def with_calendar(reads: DataFrame) -> DataFrame:
    """Add the calendar columns. The week is the ISO week, but the year is the calendar year."""
    day = day_of(READ_TIME_COL)
    calendar_exprs = (
        format_compact_date(day),
        weekofyear(day),
        F.day(day),
        month(day),
        year(day),
        hour(READ_TIME_COL),
        minute(READ_TIME_COL),
    )
    return reads.withColumns(dict(zip(CALENDAR_COLUMNS, calendar_exprs)))


def compute_daily_totals(reads: DataFrame) -> DataFrame:
    """``meter_id, ds, consumption`` for each day with reads."""
    return reads.groupBy("meter_id", day_of(READ_TIME_COL).alias("ds")).agg(
        F.sum("reading_value").alias("consumption")
    )


def compute_hourly_totals(reads: DataFrame) -> DataFrame:
    """Aggregate reads per meter and clock hour into ``meter_id, hour_no, consumption, n_reads``."""
    return reads.groupBy("meter_id", epoch_hour(READ_TIME_COL).alias("hour_no")).agg(
        F.sum("reading_value").alias("consumption"),
        count("reading_value").alias("n_reads"),
    )


def split_by_load_date(
    reads: DataFrame, cutoff_date: DateTimeLike
) -> tuple[DataFrame, DataFrame]:
    """Split reads into those loaded before ``cutoff_date`` and those loaded on or after it."""
    is_new = col("load_date") >= lit(as_datetime(cutoff_date).date())
    return reads.filter(~is_new), reads.filter(is_new)
