"""Data quality metrics for completeness, timeliness and validity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from meterlake.functions.times import day_of
from meterlake.operators.reads import ERROR, INTERVAL, READ_TIME_COL, filter_by_types
from meterlake.operators.rollups import explode_period_starts

DELAY_PERCENTILE = 99

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def summarize_landing_quality(normalized: DataFrame) -> DataFrame:
    """Count each file's rows by reject reason, plus the missing values and duplicates among its accepted rows."""
    is_accepted = isnull("reject_reason")
    dedup_key = [
        when(is_accepted, col(name)).alias(name)
        for name in ("meter_id", "obis_code", READ_TIME_COL, "reading_type")
    ]
    is_missing_value = (
        is_accepted & (col("reading_type") != ERROR) & isnull("reading_value")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        normalized.groupBy("file_name", "reject_reason", *dedup_key)
        .agg(count("*").alias("n"), count_if(is_missing_value).alias("n_no_value"))
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("n_rows"),
            *[
                count_rows_where(col("reject_reason") == reason).alias(f"n_{reason}")
                for reason in ("no_meter", "bad_time", "bad_type")
            ],
            count_rows_where(is_accepted).alias("n_accepted"),
            F.sum("n_no_value").alias("n_no_value"),
            (count_rows_where(is_accepted) - count_if(is_accepted)).alias("n_repeats"),
        )
    )


def summarize_partitions(reads: DataFrame) -> DataFrame:
    """Return summary statistics for each ``reading_type, date_str`` partition of the reads table."""
    return reads.groupBy("reading_type", "date_str").agg(
        count("*").alias("n_reads"),
        count_distinct("meter_id").alias("n_meters"),
        F.sum("reading_value").alias("total_value"),
        F.min(READ_TIME_COL).alias("first_time"),
        F.max(READ_TIME_COL).alias("last_time"),
    )


def summarize_late_arrivals(reads: DataFrame, grace_days: int = 1) -> DataFrame:
    """Return delay statistics per load date, including counts of reads that arrived more than ``grace_days`` late.

    The exact percentile is computed from a histogram with one row per day of delay rather than one per read.
    """
    reads_with_delay = reads.withColumn(
        "delay", datediff("load_date", day_of(READ_TIME_COL))
    )
    is_late = col("delay") > grace_days
    load_window = Window.partitionBy("load_date")
    histogram = (
        reads_with_delay.groupBy("load_date", "delay")
        .count()
        .withColumns(
            {
                "up_to_here": F.sum("count").over(load_window.orderBy("delay")),
                "total": F.sum("count").over(load_window),
            }
        )
    )
    reaches_percentile = col("up_to_here") * 100 >= col("total") * DELAY_PERCENTILE
    load_stats = histogram.groupBy("load_date").agg(
        F.sum("count").alias("n_reads"),
        F.sum(when(is_late, col("count")).otherwise(0)).alias("n_late"),
        count_if(is_late).alias("n_reopened_dates"),
        F.max("delay").alias("max_delay"),
        F.min(when(reaches_percentile, col("delay"))).alias("p99_delay"),
    )
    late_meter_counts = (
        reads_with_delay.filter(is_late)
        .groupBy("load_date")
        .agg(count_distinct("meter_id").alias("n_late_meters"))
    )
    return (
        load_stats.join(late_meter_counts, "load_date", "left")
        .fillna(0, ["n_late_meters"])
        .select(
            "load_date",
            "n_reads",
            "n_late",
            "n_late_meters",
            "n_reopened_dates",
            "max_delay",
            "p99_delay",
        )
    )


def read_gaps(reads: DataFrame) -> DataFrame:
    """Find each meter's gaps between days with consumption data, and count the error reads in each gap."""
    is_measured = (col("reading_type") == INTERVAL) & col("reading_value").isNotNull()
    meter_window = Window.partitionBy("meter_id").orderBy("ds")
    covered_days = (
        filter_by_types(reads, [INTERVAL, ERROR])
        .groupBy("meter_id", day_of(READ_TIME_COL).alias("ds"))
        .agg(
            bool_or(is_measured).alias("covered"),
            count_if(col("reading_type") == ERROR).alias("errors"),
        )
        .withColumn("errors_so_far", F.sum("errors").over(meter_window))
        .filter("covered")
    )
    previous_day = lag("ds").over(meter_window)
    return covered_days.select(
        "meter_id",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("ds", 1).alias("gap_end"),
        (datediff("ds", previous_day) - 1).alias("n_days"),
        (
            col("errors_so_far")
            - col("errors")
            - lag("errors_so_far").over(meter_window)
        ).alias("n_error_reads"),
    ).filter(col("n_days") > 0)


def interpolate_gaps(daily_totals: DataFrame, window_days: int) -> DataFrame:
    """Estimate consumption for each missing day between two observed days of a meter.

    Values are linearly interpolated between the daily means of the ``window_days`` before and after the gap.
    """
    if window_days < 1:
        raise ValueError("an estimate needs at least one day on each side")
    meter_window = Window.partitionBy("meter_id").orderBy("day_no")
    mean_before = col("before")
    mean_after = col("after")
    days_to_next = col("distance")
    return (
        daily_totals.withColumn("day_no", unix_date("ds"))
        .withColumns(
            {
                "before": avg("consumption").over(
                    meter_window.rangeBetween(1 - window_days, 0)
                ),
                "onward": avg("consumption").over(
                    meter_window.rangeBetween(0, window_days - 1)
                ),
                "distance": lead("day_no").over(meter_window) - col("day_no"),
            }
        )
        .withColumn("after", lead("onward").over(meter_window))
        .filter(days_to_next > 1)
        .withColumn("step", explode(sequence(lit(1), days_to_next - 1)))
        .select(
            "meter_id",
            date_add("ds", "step").alias("ds"),
            (days_to_next - 1).alias("gap_days"),
            (
                mean_before + (mean_after - mean_before) * col("step") / days_to_next
            ).alias("estimated_kwh"),
        )
    )


def estimate_distinct_meters(reads: DataFrame) -> DataFrame:
    """Estimate the number of distinct meters per reading type at daily, weekly and monthly grain.

    HyperLogLog sketches are built once per day and merged for weeks and months, so meter ids are never shuffled.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("meter_id"), SKETCH_BITS)
    return (
        reads.groupBy(day_of(READ_TIME_COL).alias("ds"), "reading_type")
        .agg(count("*").alias("n_reads"), sketch.alias("sketch"))
        .select("*", explode_period_starts("ds"))
        .groupBy("grain", "period_start", "reading_type")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_meters"),
        )
    )
