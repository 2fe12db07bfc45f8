"""Jobs that load reads, customers and meter locations into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterlake.operators.reads import READ_TIME_COL
from meterlake.sources.inputs import list_input_files, load
from meterlake.sources.text_files import read_geo, read_lines
from meterlake.sources.warehouse import Warehouse
from meterlake.workspace import resolve_output_dir


def warehouse_export_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Export new loads to the warehouse and summarize its contents by meter, year and reading type."""
    # List the files before reading, so a file that arrives in between is picked up now or next run, never skipped.
    files = list_input_files(spark, data_dir, "readings")
    reads = load(spark, data_dir, "readings")
    warehouse_reads = Warehouse(
        spark, resolve_output_dir(spark, out_dir), jdbc_url
    ).export_new_files(reads, files)
    return warehouse_reads.groupBy("meter_id", "year", "reading_type").agg(
        count("*").alias("n_reads"),
        count("error_value").alias("n_error_values"),
        F.sum("reading_value").alias("total_value"),
        F.max(READ_TIME_COL).alias("last_time"),
    )


def import_customer_files(
    spark: SparkSession,
    customer_dir: str,
    out_dir: str,
    load_id: str,
    jdbc_url: str | None = None,
    line_separator: str | None = None,
) -> DataFrame:
    """Load a directory of headerless customer files into the warehouse, and return the stored customers."""
    lines = read_lines(spark, customer_dir, line_separator)
    return Warehouse(spark, out_dir, jdbc_url).import_customers(lines, load_id)


def import_geo_files(
    spark: SparkSession,
    geo_dir: str,
    out_dir: str,
    load_id: str,
    jdbc_url: str | None = None,
    line_separator: str | None = None,
) -> DataFrame:
    """Load a directory of headerless meter location files into the warehouse, and return the stored locations."""
    return Warehouse(spark, out_dir, jdbc_url).import_geo(
        read_geo(spark, geo_dir, line_separator), load_id
    )
