"""Daily, weekly and monthly consumption rollups per meter, and the periods to recompute after a load."""

from collections.abc import Callable, Collection, Hashable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    inline,
    last_day,
    lit,
    map_from_entries,
    month,
    struct,
    try_element_at,
    weekofyear,
    when,
)

from meterlake.functions.times import (
    date_key,
    format_compact_date,
    day_of,
    date_sequence,
    month_start,
    week_part_start,
    week_start,
)
from meterlake.operators.reads import (
    INTERVAL,
    READ_TIME_COL,
    compute_daily_totals,
    filter_year_range,
    filter_by_types,
    estimate_num_partitions,
)


@dataclass(frozen=True)
class Grain:
    """The time granularity and partitioning of a rollup.

    ``row_start`` maps a timestamp to the first day of its period, ``columns`` builds the period's output columns, and
    ``partition_of`` maps a date to its partition key. A partition must not extend beyond the calendar years adjacent
    to any date it contains.
    """

    name: str
    row_start: Callable[[Column | str], Column]
    columns: Callable[[Column], dict[str, Column]]
    partition_by: tuple[str, ...]
    partition_of: Callable[[date], Hashable]

    def days_to_redo(self, affected_days: Collection[date]) -> list[date]:
        """Return every date in the partitions that contain any of ``affected_days``."""
        stale_partitions = {self.partition_of(day) for day in affected_days}
        years = {day.year + offset for day in affected_days for offset in (-1, 0, 1)}
        candidate_days = (
            date.fromordinal(ordinal)
            for year in sorted(years & set(range(date.min.year, date.max.year + 1)))
            for ordinal in range(
                date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1
            )
        )
        return [
            day for day in candidate_days if self.partition_of(day) in stale_partitions
        ]


DAILY = Grain(
    "daily",
    day_of,
    lambda day: {"date_str": format_compact_date(day)},
    ("date_str",),
    lambda day: day,
)

# Partitioned by calendar year and ISO week, so late December can share a partition with early January.
WEEKLY = Grain(
    "weekly",
    week_part_start,
    lambda day: {
        "year": F.year(day),
        "month": month(day),
        "week_of_year": weekofyear(day),
    },
    ("year", "week_of_year"),
    lambda day: (day.year, day.isocalendar().week),
)

# Full Monday-to-Sunday weeks. The ISO year is the year of the week's Thursday.
ISO_WEEKLY = Grain(
    "iso_weekly",
    week_start,
    lambda day: {
        "iso_year": F.year(date_add(week_start(day), 3)),
        "week_of_year": weekofyear(day),
    },
    ("iso_year", "week_of_year"),
    lambda day: day.isocalendar()[:2],
)

MONTHLY = Grain(
    "monthly",
    month_start,
    lambda day: {"year": F.year(day), "month": month(day)},
    ("year", "month"),
    lambda day: (day.year, day.month),
)


def rollup(
    reads: DataFrame, grain: Grain, types: Collection[str] | None = (INTERVAL,)
) -> DataFrame:
    """Sum the reads of the given types per meter and period. A period whose values are all null sums to null."""
    totals = (
        filter_by_types(reads, types)
        .groupBy("meter_id", grain.row_start(READ_TIME_COL).alias("row_start"))
        .agg(F.sum("reading_value").alias("aggregated_consumption"))
    )
    period_cols = [
        column.alias(name) for name, column in grain.columns(col("row_start")).items()
    ]
    return totals.select("meter_id", *period_cols, "aggregated_consumption")


def aggregate_consumption_by_period(daily: DataFrame) -> DataFrame:
    """Aggregate daily totals into ``meter_id, year, grain, period, consumption`` at daily, weekly and monthly grain.

    ``period`` is the numeric date key, the ISO week or the month. Weeks are split by year but not by month.
    """
    periods = _explode_by_grain(
        daily=date_key("ds"), weekly=weekofyear("ds"), monthly=month("ds")
    )
    return (
        daily.select(
            "meter_id",
            F.year("ds").alias("year"),
            "consumption",
            periods.alias("grain", "period"),
        )
        .groupBy("meter_id", "year", "grain", "period")
        .agg(F.sum("consumption").alias("consumption"))
    )


def aggregate_consumption_for_year(
    reads: DataFrame, year: int, types: Collection[str] | None = (INTERVAL,)
) -> DataFrame:
    """Compute a calendar year's daily, weekly and monthly consumption per meter, aggregating the reads only once."""
    year_reads = filter_year_range(filter_by_types(reads, types), year, year)
    return aggregate_consumption_by_period(
        compute_daily_totals(year_reads).repartition(
            estimate_num_partitions(year_reads), "meter_id"
        )
    ).drop("year")


def explode_period_starts(day: Column | str) -> Column:
    """Return a generator expression that emits one ``grain, period_start`` row per grain."""
    return _explode_by_grain(
        daily=day_of(day), weekly=week_start(day), monthly=month_start(day)
    ).alias("grain", "period_start")


def find_affected_periods(reads: DataFrame) -> DataFrame:
    """Return every date in the affected periods, with its count of new reads, per load and grain."""
    period_start = col("period_start")
    period_end = (
        when(col("grain") == "weekly", date_add(period_start, 6))
        .when(col("grain") == "monthly", last_day(period_start))
        .otherwise(period_start)
    )
    return (
        reads.groupBy("load_date", day_of(READ_TIME_COL).alias("ds"))
        .count()
        .select("*", explode_period_starts("ds"))
        .groupBy("load_date", "grain", "period_start")
        .agg(map_from_entries(collect_list(struct("ds", "count"))).alias("counts"))
        .withColumn("ds", explode(date_sequence(period_start, period_end)))
        .select(
            "load_date",
            "grain",
            format_compact_date("ds").alias("date_str"),
            coalesce(try_element_at("counts", "ds"), lit(0)).alias("n_new_reads"),
        )
    )


def _explode_by_grain(**values: Column) -> Column:
    return inline(
        array(
            *[
                struct(lit(name).alias("grain"), value.alias("value"))
                for name, value in values.items()
            ]
        )
    )
