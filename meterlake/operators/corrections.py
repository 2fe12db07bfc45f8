"""Deduplicate reads to their latest version, dropping resends and applying corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from meterlake.functions.times import day_of
from meterlake.operators.reads import (
    READ_TIME_COL,
    filter_interval_reads,
    filter_measured_reads,
    estimate_num_partitions,
)

READ_KEY = ["meter_id", "obis_code", "reading_type", READ_TIME_COL]

# The latest version is the maximum over these columns, compared in order with nulls lowest.
VERSION_COLUMNS = ["load_date", "reading_value", "error_value"]


def deduplicate_reads(reads: DataFrame) -> DataFrame:
    """Return the latest version of each read, with its number of input rows as ``n_versions``.

    The result is partitioned by meter and day, so aggregating per meter and day needs no further shuffle.
    """
    return _select_latest_versions(
        _partition_by_meter_day(reads.fillna("", ["obis_code"])), READ_KEY, count("*")
    )


def once_per_load(winners: DataFrame) -> DataFrame:
    """Keep one row per read and ``load_id`` of ``deduplicate_reads`` output, so that a duplicated load counts once."""
    return _select_latest_versions(winners, [*READ_KEY, "load_id"], F.max("n_versions"))


def across_loads(winners: DataFrame) -> DataFrame:
    """Return the latest version of each read across all loads, with its total number of input rows."""
    return _select_latest_versions(
        once_per_load(_partition_by_meter_day(winners)), READ_KEY, F.sum("n_versions")
    )


def billable_reads(reads: DataFrame) -> DataFrame:
    """Return the interval reads that have a value after dropping resends and applying corrections."""
    return filter_measured_reads(deduplicate_reads(filter_interval_reads(reads)))


def _partition_by_meter_day(reads: DataFrame) -> DataFrame:
    """Repartition by meter and day.

    Few reads have a second version, so map-side aggregation is skipped. A meter's day compresses well when colocated.
    """
    return reads.repartition(
        estimate_num_partitions(reads), "meter_id", day_of(READ_TIME_COL)
    )


def _select_latest_versions(
    versions: DataFrame, key_cols: list[str], n_versions: Column
) -> DataFrame:
    latest_version = F.max(struct(*VERSION_COLUMNS)).alias("winner")
    latest_reads = versions.groupBy(*key_cols, day_of(READ_TIME_COL).alias("ds")).agg(
        latest_version, n_versions.alias("n_versions")
    )
    return latest_reads.select(*key_cols, "winner.*", "n_versions")
