"""Streaming jobs that maintain the live tables.

Each job resumes from its checkpoint, processes the available data and returns the stored result. If ``every`` is set
to a trigger interval such as ``"5 minutes"``, the job keeps running instead. ``reads_dir`` is a directory that
receives Parquet files of readings.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.layouts import LANDING, Layout
from meterlake.sources.inputs import follow, load, create_stream_reader
from meterlake.sources.lake import Lake
from meterlake.sources.text_files import read_flow_files
from meterlake.streaming.consumption import LiveDailyRollup, LiveForecastBreaches
from meterlake.streaming.flow_reads import LiveFlowReads
from meterlake.streaming.landing import LiveReads
from meterlake.streaming.outages import LiveOutageEpisodes, LiveOutageMap
from meterlake.streaming.status import LiveMeterStatus


def follow_landing_files(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    every: str | None = None,
    layout: Layout = LANDING,
) -> DataFrame:
    """Stream landing files into the lake's reads table exactly once, without dropping late-arriving reads."""
    job = LiveReads(spark, Lake(spark, lake_dir), layout)
    return job.run(job.watch(landing_dir), every).read()


def follow_flow_files(
    spark: SparkSession, flow_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Decode half-hourly flow files as they arrive, skipping invalid lines, and keep the latest value of each read."""
    files = read_flow_files(create_stream_reader(spark), flow_dir)
    return LiveFlowReads(spark, f"{out_dir}/flow_reads").run(files, every).read()


def follow_daily_rollup(
    spark: SparkSession, reads_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain daily consumption totals, deduplicating resent reads and accepting arbitrarily late data."""
    return (
        LiveDailyRollup(spark, f"{out_dir}/daily_rollup")
        .run(follow(spark, reads_dir, "readings"), every)
        .read()
    )


def follow_forecast_breaches(
    spark: SparkSession,
    reads_dir: str,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Alert on hours in which a meter's consumption exceeds its forecast, using the history in ``data_dir``."""
    job = LiveForecastBreaches(
        spark, f"{out_dir}/breaches", lambda: load(spark, data_dir, "forecast_history")
    )
    return job.run(follow(spark, reads_dir, "readings"), every).read()


def follow_outage_map(
    spark: SparkSession,
    reads_dir: str,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain an hourly map of error reads and affected meters, using the meter positions in ``data_dir``."""
    job = LiveOutageMap(
        spark, f"{out_dir}/outage_map", load(spark, data_dir, "meter_geo")
    )
    return job.run(follow(spark, reads_dir, "readings"), every).read()


def follow_outage_episodes(
    spark: SparkSession, reads_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Sessionize each meter's error reads into outage episodes with start and end times."""
    return (
        LiveOutageEpisodes(spark, f"{out_dir}/episodes")
        .run(follow(spark, reads_dir, "readings"), every)
        .read()
    )


def follow_meter_status(
    spark: SparkSession, reads_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Track each meter's latest delivery, latest error and current outage status."""
    return (
        LiveMeterStatus(spark, f"{out_dir}/meter_status")
        .run(follow(spark, reads_dir, "readings"), every)
        .read()
    )
