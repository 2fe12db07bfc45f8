"""Batch jobs that ingest delivered files into the lake."""

import uuid
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lpad,
    when,
)

from meterlake.functions.parsing import LANDING_TIME_FORMAT
from meterlake.functions.times import epoch_hour_to_timestamp
from meterlake.operators.flows import (
    FLOWS,
    FlowSpec,
    decode_lines,
    reject_invalid_files,
)
from meterlake.operators.layouts import (
    LANDING,
    METER_EXPORT,
    Layout,
    normalize_household,
    normalize_lines,
)
from meterlake.operators.quality import summarize_partitions
from meterlake.operators.reads import split_by_load_date
from meterlake.operators.rejects import accepted, filter_rejected
from meterlake.operators.weather import compute_hourly_means
from meterlake.plans.defaults import DATA_START, FIRST_NEW_LOAD
from meterlake.session import small_tasks
from meterlake.sources import folders, text_files
from meterlake.sources.current_reads import CurrentReads
from meterlake.sources.inputs import load
from meterlake.sources.lake import Lake, weather_table
from meterlake.sources.table import Table
from meterlake.sources.text_files import CsvOptions
from meterlake.sources.tiered_reads import TieredReads
from meterlake.streaming.landing import LandingIngestor
from meterlake.workspace import resolve_output_dir


def run_daily_ingest(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    data_dir: str | None = None,
    layout: Layout = LANDING,
    load_date: str | None = None,
) -> DataFrame:
    """Ingest new landing files into the reads table and update all three rollups.

    If ``data_dir`` is given, its ``readings`` are used as the lake's historical data. The job is safe to interrupt and
    rerun at any point. For a backfill, pass the ``load_date`` to assign to the reads instead of today's date.
    Returns the stored rollups as ``grain, meter_id, period, aggregated_consumption``.
    """
    lake = Lake(
        spark,
        lake_dir,
        load(spark, data_dir, "readings") if data_dir else None,
        load_date,
    )
    ingestor = LandingIngestor(spark, lake, layout)
    ingestor.run(ingestor.watch(landing_dir))
    lake.publish()
    year_month = lpad((col("year") * 100 + col("month")).cast("string"), 6, "0")
    periods = {
        "daily": col("date_str"),
        "weekly": concat(
            year_month, lit("W"), lpad(col("week_of_year").cast("string"), 2, "0")
        ),
        "monthly": year_month,
    }
    rollup_dfs = [
        lake.rollups[grain]
        .read()
        .select(
            lit(grain).alias("grain"),
            "meter_id",
            period.alias("period"),
            "aggregated_consumption",
        )
        for grain, period in periods.items()
    ]
    return reduce(DataFrame.unionByName, rollup_dfs)


def load_landing_files(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    load_id: str,
    layout: Layout = LANDING,
    load_date: str | None = None,
) -> DataFrame:
    """Ingest a directory of delimited files in the given layout as one load, and return its clean reads."""
    lines = text_files.read_lines(spark, landing_dir, layout.line_separator)
    return _ingest_load(
        Lake(spark, lake_dir, load_date=load_date),
        normalize_lines(lines, layout),
        load_id,
    )


def load_household_files(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    load_id: str,
    line_separator: str | None = None,
    load_date: str | None = None,
) -> DataFrame:
    """Ingest a directory of household files in either supported layout as one load, and return its clean reads."""
    lines = text_files.read_lines(spark, landing_dir, line_separator)
    return _ingest_load(
        Lake(spark, lake_dir, load_date=load_date), normalize_household(lines), load_id
    )


def load_export_files(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    load_id: str,
    layout: Layout = METER_EXPORT,
    load_date: str | None = None,
) -> DataFrame:
    """Ingest a directory of register exports from a metering system as one load, and return its clean reads."""
    return load_landing_files(spark, landing_dir, lake_dir, load_id, layout, load_date)


def convert_flow_files(
    spark: SparkSession,
    flow_dir: str,
    out_dir: str,
    load_id: str,
    time_format: str = LANDING_TIME_FORMAT,
    flows: Mapping[str, FlowSpec] = FLOWS,
) -> DataFrame:
    """Flatten flow files into ``<out_dir>/landing/<load_id>``, unless it already exists, and return the readings.

    An invalid or empty file yields no readings and is recorded in ``<out_dir>/rejected_flows`` with its first invalid
    line. The files are decoded once into ``<out_dir>/decoded_flows``, which records the lineage of each reading.
    """
    schema = "file_id string, flow string, line_no bigint, reject_reason string, load_id string"
    rejects = Table.declare(
        spark, f"{out_dir}/rejected_flows", schema, partition_by=("load_id",)
    ).partition(load_id)
    with folders.lower_file_open_cost(spark), small_tasks(spark):
        empty_file_ids = pa.array(
            folders.list_empty_files(spark, flow_dir), pa.string()
        )
        empty_files = spark.createDataFrame(
            pa.table({"file_id": empty_file_ids})
        ).withColumn("content", lit(""))
        files = text_files.read_flow_files(spark.read, flow_dir).drop("received_at")
        lines = decode_lines(files.unionByName(empty_files), flows).withColumn(
            "load_id", lit(load_id)
        )
        partition = Table(
            spark, f"{out_dir}/decoded_flows", lines.schema.toNullable(), ("load_id",)
        ).partition(load_id)
        partition.overwrite(lines)
    decoded = reject_invalid_files(partition.read())
    rejects.overwrite(filter_rejected(decoded))
    # The daily ingest picks up every file in the landing directory, so publish each load atomically and only once.
    landing_dir = f"{out_dir}/landing/{load_id}"
    staging_dir = f"{out_dir}/drafts/{uuid.uuid4().hex}"
    if not folders.exists(spark, landing_dir):
        text_files.write_landing(accepted(decoded), staging_dir, time_format)
        folders.publish(spark, staging_dir, landing_dir)
    return accepted(decoded)


def load_weather_files(
    spark: SparkSession,
    weather_dir: str,
    out_dir: str,
    start: str = DATA_START,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Overwrite the weather table in ``out_dir`` with the hourly means of the weather files, from ``start`` onward."""
    table = weather_table(spark, out_dir)
    hourly_means = compute_hourly_means(
        text_files.read_weather(spark, weather_dir, csv_options), start
    )
    table.overwrite(
        hourly_means.withColumn("observed_at", epoch_hour_to_timestamp("hour_no"))
    )
    return table.read().withColumnRenamed("observed_at", "hour_start")


def clean_to_business(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_new_load: str = FIRST_NEW_LOAD,
) -> DataFrame:
    """Write the historical loads and then the new ones to the reads table, and return a summary of each partition.

    Reads are partitioned by reading date, so a late-arriving load appends to old partitions. The job is idempotent.
    """
    lake = Lake(spark, resolve_output_dir(spark, out_dir))
    reads = load(spark, data_dir, "readings").withColumn(
        "load_id", col("load_date").cast("string")
    )
    for batch in split_by_load_date(reads, first_new_load):
        lake.file(batch)
    return summarize_partitions(lake.reads.read())


def merge_corrected_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_new_load: str = FIRST_NEW_LOAD,
) -> DataFrame:
    """Upsert the historical loads and then the new ones into a table holding the current version of each read."""
    current_reads = CurrentReads(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_reads"
    )
    historical_reads, new_reads = split_by_load_date(
        load(spark, data_dir, "readings"), first_new_load
    )
    current_reads.merge(historical_reads, f"before-{first_new_load}")
    current_reads.merge(new_reads, f"from-{first_new_load}")
    return current_reads.read()


def archive_and_compact_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2013-01-01",
    first_new_load: str = "2013-01-08",
) -> DataFrame:
    """Append the historical loads and then the new ones, archiving old days and compacting small files after each.

    Days before ``cutoff`` are archived. Returns a summary per ``store`` and partition, where ``n_moved`` counts the
    rows from the new loads that the second maintenance run archived. The job is idempotent.
    """
    tiered_reads = TieredReads(
        spark, f"{resolve_output_dir(spark, out_dir)}/tiered_reads"
    )
    historical_reads, new_reads = split_by_load_date(
        load(spark, data_dir, "readings"), first_new_load
    )
    new_load_id = f"from-{first_new_load}"
    for reads, load_id in (
        (historical_reads, f"before-{first_new_load}"),
        (new_reads, new_load_id),
    ):
        tiered_reads.add_load(reads, load_id)
        last_move_id = tiered_reads.upkeep(cutoff)
    store_col = when(isnull("move"), "live").otherwise("archive").alias("store")
    return (
        tiered_reads.read_live()
        .unionByName(tiered_reads.read_archive())
        .groupBy(store_col, "reading_type", "date_str")
        .agg(
            count("*").alias("n_reads"),
            count_distinct("meter_id").alias("n_meters"),
            F.sum("reading_value").alias("total_value"),
            count_if(
                (col("move") == last_move_id) & (col("load_id") == new_load_id)
            ).alias("n_moved"),
        )
    )


def _ingest_load(lake: Lake, normalized: DataFrame, load_id: str) -> DataFrame:
    lake.accept(normalized, load_id)
    return lake.clean.partition(load_id).read()
