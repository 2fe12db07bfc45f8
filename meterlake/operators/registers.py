"""Reconciliation of interval reads against each meter's cumulative register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    first,
    isnull,
    last,
    least,
    lit,
    struct,
    when,
)

from meterlake.functions.times import day_of
from meterlake.operators.lookups import fits_broadcast
from meterlake.operators.reads import (
    ACTIVE_ENERGY,
    REACTIVE_ENERGY,
    REGISTER,
    READ_TIME_COL,
    filter_measured_reads,
    filter_by_types,
)
from meterlake.workspace import materialize

COMPARISON_DECIMALS = 3


def reconcile_registers(reads: DataFrame) -> DataFrame:
    """Compare the delta between a meter's consecutive register reads with the sum of the interval reads between them."""
    registers = (
        filter_by_types(reads, [REGISTER])
        .filter((col("obis_code") == ACTIVE_ENERGY) & col("reading_value").isNotNull())
        .groupBy("meter_id", col(READ_TIME_COL).alias("at"))
        .agg(F.max("reading_value").alias("total"))
    )
    # Each register read closes a span. A null event after it opens the next span even if there is no usage that day.
    closing = explode(array(struct("at", "total"), lit(None)))
    boundary_events = registers.select("meter_id", "at", closing.alias("closing"))
    events = boundary_events.unionByName(
        _preaggregate_usage(reads, registers), allowMissingColumns=True
    )
    register_kwh = col("register_kwh")
    interval_kwh = col("interval_kwh")
    status = (
        when(register_kwh < 0, "reset")
        .when(interval_kwh == register_kwh, "match")
        .when(interval_kwh < register_kwh, "short")
        .otherwise("over")
    )
    return (
        _aggregate_register_spans(events)
        .select(
            "meter_id",
            col("opening.at").alias("from_time"),
            col("closing.at").alias("to_time"),
            F.round(
                col("closing.total") - col("opening.total"), COMPARISON_DECIMALS
            ).alias("register_kwh"),
            F.round(coalesce("kwh", lit(0.0)), COMPARISON_DECIMALS).alias(
                "interval_kwh"
            ),
        )
        .withColumn("status", status)
    )


def _preaggregate_usage(reads: DataFrame, registers: DataFrame) -> DataFrame:
    """Return active energy as ``meter_id, at, kwh``, pre-aggregated where possible.

    Reads before a day's first register read are summed into one row, as are reads from its last register read onward.
    This requires broadcasting the days that are split by a register read. If there are too many, the reads are left
    unaggregated, because a shuffle join would be no cheaper than shuffling them directly into their spans.
    """
    split_days = materialize(
        registers.groupBy("meter_id", day_of("at").alias("ds"))
        .agg(F.min("at").alias("first_register"), F.max("at").alias("last_register"))
        .filter(col("last_register") > col("ds").cast("timestamp_ntz"))
    )
    bucket_time = when(
        col(READ_TIME_COL) >= col("first_register"),
        least(READ_TIME_COL, "last_register"),
    ).otherwise(col("ds").cast("timestamp_ntz"))
    active_energy_reads = filter_measured_reads(reads).filter(
        ~col("obis_code").eqNullSafe(REACTIVE_ENERGY)
    )
    if not fits_broadcast(split_days):
        return active_energy_reads.select(
            "meter_id",
            col(READ_TIME_COL).alias("at"),
            col("reading_value").alias("kwh"),
        )
    return (
        active_energy_reads.withColumn("ds", day_of(READ_TIME_COL))
        .join(broadcast(split_days), ["meter_id", "ds"], "left")
        .groupBy("meter_id", bucket_time.alias("at"))
        .agg(F.sum("reading_value").alias("kwh"))
    )


def _aggregate_register_spans(events: DataFrame) -> DataFrame:
    """Aggregate events by the register read that opens their span.

    To avoid sorting a meter's full history in one task, events are first aggregated within each day. Only the
    incomplete segments, at most two per day, are then merged across days for each meter.
    """
    agg_exprs = F.sum("kwh").alias("kwh"), first("closing", ignorenulls=True).alias(
        "closing"
    )
    intraday_window = (
        Window.partitionBy("meter_id", "ds")
        .orderBy("at", isnull("closing"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_segments = (
        events.withColumn("ds", day_of("at"))
        .withColumn("opening", last("closing", ignorenulls=True).over(intraday_window))
        .groupBy("meter_id", "ds", "opening")
        .agg(*agg_exprs)
        .withColumn("finished_at", when(col("opening").isNotNull(), col("closing.at")))
    )
    forward_fill_window = (
        Window.partitionBy("meter_id", "finished_at")
        .orderBy("ds", "opening.at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_segments.withColumn(
            "opening", last("opening", ignorenulls=True).over(forward_fill_window)
        )
        .groupBy("meter_id", "finished_at", "opening")
        .agg(*agg_exprs)
        .dropna(subset=["opening", "closing"])
    )
