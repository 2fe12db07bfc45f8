"""Data quality reports for delivered files and meter reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from meterlake.operators import discovery, flows, quality, registers
from meterlake.operators.corrections import billable_reads
from meterlake.operators.layouts import LANDING, normalize
from meterlake.operators.reads import compute_daily_totals
from meterlake.sources.inputs import load


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by landing file and reason, so that senders can be notified."""
    raw_df = load(spark, data_dir, "landing_reads")
    fields = array(*raw_df.drop("file_name", "landed_at").columns)
    return quality.summarize_landing_quality(
        normalize(raw_df.select("file_name", fields.alias("fields")), LANDING)
    )


def landing_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each feed's file headers into one schema, and detect columns that mix numeric and text values."""
    return discovery.discover_schema(load(spark, data_dir, "feed_lines"))


def merged_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union files with different layouts by column name, keeping numeric and text values separate."""
    return discovery.merge_layouts(load(spark, data_dir, "feed_lines"))


def flow_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flow file's type, records, unknown codes, missing trailer and resends."""
    return flows.audit_files(load(spark, data_dir, "flow_files"))


def late_arrival_report(
    spark: SparkSession, data_dir: str, grace_days: int = 1
) -> DataFrame:
    """Report the volume and age of late-arriving data in each load."""
    return quality.summarize_late_arrivals(
        load(spark, data_dir, "readings"), grace_days
    )


def read_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's gaps (consecutive days without consumption data) and count the errors within them."""
    return quality.read_gaps(load(spark, data_dir, "readings"))


def estimate_missing_days(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Interpolate consumption for missing days from the surrounding days, so bills and totals are not understated.

    Resent reads are deduplicated, and corrections replace the original reads.
    """
    return quality.interpolate_gaps(
        compute_daily_totals(billable_reads(load(spark, data_dir, "readings"))),
        window_days,
    )


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile summed interval reads against the register advance to detect missing and duplicate reads."""
    return registers.reconcile_registers(load(spark, data_dir, "readings"))


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct meters reporting each reading type per day, week and month."""
    return quality.estimate_distinct_meters(load(spark, data_dir, "readings"))
