"""Daily, weekly and monthly consumption rollups: reports, full builds and incremental refreshes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.times import day_of
from meterlake.operators import rollups
from meterlake.operators.reads import (
    INTERVAL,
    READ_TIME_COL,
    filter_meter_range,
    on_days,
    split_by_load_date,
)
from meterlake.operators.rollups import DAILY, ISO_WEEKLY, MONTHLY, WEEKLY, Grain
from meterlake.plans.defaults import FIRST_NEW_LOAD, REPORT_YEAR
from meterlake.sources.inputs import load
from meterlake.sources.rollup_table import RollupTable
from meterlake.sources.table import collect_distinct_values
from meterlake.workspace import resolve_output_dir


def consumption_by_grain(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    meter_id: str | None = None,
) -> DataFrame:
    """Aggregate a year's consumption by day, week and month, for all meters or a single meter."""
    return rollups.aggregate_consumption_for_year(
        filter_meter_range(load(spark, data_dir, "readings"), meter_id, meter_id), year
    )


def touched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that must be reaggregated for each load and rollup."""
    return rollups.find_affected_periods(load(spark, data_dir, "readings"))


def rollup_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Sequence[str] = (INTERVAL,),
) -> DataFrame:
    """Write each meter's consumption per day, partitioned by date."""
    return _build_rollup(spark, data_dir, out_dir, DAILY, types)


def rollup_weekly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Sequence[str] = (INTERVAL,),
) -> DataFrame:
    """Write each meter's consumption per week, with two rows for a week that spans two months."""
    return _build_rollup(spark, data_dir, out_dir, WEEKLY, types)


def rollup_iso_weekly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Sequence[str] = (INTERVAL,),
) -> DataFrame:
    """Write each meter's consumption per ISO week, without splitting weeks at month or year boundaries."""
    return _build_rollup(spark, data_dir, out_dir, ISO_WEEKLY, types)


def rollup_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Sequence[str] = (INTERVAL,),
) -> DataFrame:
    """Write each meter's consumption per month, partitioned by year and month."""
    return _build_rollup(spark, data_dir, out_dir, MONTHLY, types)


def refresh_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_new_load: str = FIRST_NEW_LOAD,
) -> DataFrame:
    """Incrementally refresh the daily rollup, rewriting only the days affected by new loads."""
    return _refresh_rollup(spark, data_dir, out_dir, DAILY, first_new_load)


def refresh_weekly_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_new_load: str = FIRST_NEW_LOAD,
) -> DataFrame:
    """Incrementally refresh the weekly rollup, rewriting only the weeks affected by new loads."""
    return _refresh_rollup(spark, data_dir, out_dir, WEEKLY, first_new_load)


def refresh_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_new_load: str = FIRST_NEW_LOAD,
) -> DataFrame:
    """Incrementally refresh the monthly rollup, rewriting only the months affected by new loads."""
    return _refresh_rollup(spark, data_dir, out_dir, MONTHLY, first_new_load)


def _build_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    grain: Grain,
    types: Sequence[str],
) -> DataFrame:
    rollup_table = RollupTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/{grain.name}", grain, types
    )
    rollup_table.build(load(spark, data_dir, "readings"))
    return rollup_table.read()


def _refresh_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    grain: Grain,
    first_new_load: str,
) -> DataFrame:
    """Refresh a rollup, first building it from earlier loads if needed. ``refreshed`` flags rows rewritten since."""
    rollup_table = RollupTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/{grain.name}", grain
    )
    reads = load(spark, data_dir, "readings")
    earlier_reads, new_reads = split_by_load_date(reads, first_new_load)
    if not rollup_table.table.is_built():
        rollup_table.build(earlier_reads)
    rollup_table.refresh(
        partial(on_days, reads),
        collect_distinct_values(new_reads, day_of(READ_TIME_COL)),
    )
    return rollup_table.table.read()
