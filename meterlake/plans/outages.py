"""Reports on the location and frequency of power outages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from meterlake.functions.times import timestamp_ntz_lit
from meterlake.operators import outages, sites
from meterlake.operators.outages import (
    CLUSTER_RADIUS_M,
    OUTAGE_WINDOW_DAYS,
    MAX_MAP_MARKERS,
)
from meterlake.operators.reads import READ_TIME_COL
from meterlake.plans.defaults import DATA_END, DATA_START
from meterlake.sources.inputs import load
from meterlake.sources.merged_table import MergedTable
from meterlake.sources.text_files import CsvOptions, read_site_addresses
from meterlake.workspace import resolve_output_dir


def outages_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str = DATA_START,
    end: str = DATA_END,
    error_code: str | None = None,
) -> DataFrame:
    """Return the error reads in a time range with their meter coordinates, optionally filtered by error code."""
    reads = load(spark, data_dir, "readings")
    geo = load(spark, data_dir, "meter_geo")
    error_reads = outages.get_errors_with_location(reads, geo, start, end, error_code)
    return error_reads.select("meter_id", READ_TIME_COL, "error_value", "lat", "lon")


def outage_map_meters(
    spark: SparkSession,
    data_dir: str,
    start: str = DATA_START,
    end: str = DATA_END,
    markers: int = MAX_MAP_MARKERS,
) -> DataFrame:
    """Return the distinct meters, error codes and coordinates in a period, flagging those within the marker limit."""
    reads = load(spark, data_dir, "readings")
    geo = load(spark, data_dir, "meter_geo")
    return outages.get_outage_map_meters(reads, geo, start, end, markers)


def outage_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = CLUSTER_RADIUS_M
) -> DataFrame:
    """Group meters with an outage on the same day into geographic clusters, which suggest a common cause."""
    return outages.cluster_outages(
        load(spark, data_dir, "readings"), load(spark, data_dir, "meter_geo"), radius_m
    )


def outage_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = DATA_END,
) -> DataFrame:
    """Count each meter's outages in the last day, week and month from its error reads, and upsert them per site.

    New sites are seeded with the counts from their address record. ``action`` shows whether this run inserted, updated
    or kept each row.
    """
    count_columns_ddl = ", ".join(f"{name} int" for name in OUTAGE_WINDOW_DAYS)
    schema = f"meter_id string, {count_columns_ddl}, inserted_at timestamp_ntz, counted_at timestamp_ntz"
    table = MergedTable.by_meter(
        spark, f"{resolve_output_dir(spark, out_dir)}/site_outages", schema
    )
    table.merge(
        outages.get_reported_outage_counts(load(spark, data_dir, "site_addresses")),
        outages.add_new_sites,
    )
    recent_counts = outages.count_recent_outages(
        load(spark, data_dir, "readings"), as_of
    )
    table.merge(recent_counts, partial(outages.upsert_counts, as_of=as_of))
    as_of_ts = timestamp_ntz_lit(as_of)
    action = when(col("inserted_at") == as_of_ts, "inserted").when(
        col("counted_at") == as_of_ts, "updated"
    )
    return table.read().select(
        "meter_id", *OUTAGE_WINDOW_DAYS, action.otherwise("kept").alias("action")
    )


def outage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's monthly outage frequency and duration indices for regulatory reporting."""
    return outages.compute_reliability_indices(
        load(spark, data_dir, "readings"), load(spark, data_dir, "site_addresses")
    )


def outage_totals(
    spark: SparkSession, data_dir: str, threshold: int = sites.OUTAGE_THRESHOLD
) -> DataFrame:
    """Count the sites whose monthly outage count exceeds the threshold, and total their momentary outages."""
    return sites.compute_outage_totals(
        load(spark, data_dir, "site_addresses"), threshold
    )


def outage_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's formatted address with its monthly outage count."""
    return sites.get_outage_locations(load(spark, data_dir, "site_addresses"))


def outage_points_from_files(
    spark: SparkSession, address_dir: str, csv_options: CsvOptions = None
) -> DataFrame:
    """Build the outage map points from a directory of site address files."""
    return sites.get_outage_points(read_site_addresses(spark, address_dir, csv_options))
