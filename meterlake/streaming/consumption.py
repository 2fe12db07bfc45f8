"""Streaming consumption tables: daily totals and hourly forecast breaches."""

from collections.abc import Callable
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, isnotnull, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.energy import round_kwh
from meterlake.functions.times import format_compact_date, day_of, month_start
from meterlake.operators.forecasts import get_hourly_limits
from meterlake.operators.narrowing import split_by_overlap
from meterlake.operators.reads import (
    READ_COLUMNS,
    READ_TIME_COL,
    compute_hourly_totals,
    filter_measured_reads,
    on_days,
)
from meterlake.operators.series import with_hour_start
from meterlake.session import small_tasks
from meterlake.sources.batch_table import BatchTable
from meterlake.sources.loads import LoadLedger
from meterlake.sources.table import PARALLEL_WRITERS, Table, collect_distinct_values
from meterlake.streaming.live import LiveTable
from meterlake.workspace import cached, get_observed_metrics

READ_DEDUP_KEY = ["meter_id", "obis_code", READ_TIME_COL, "reading_value"]
HOUR_KEY = ["meter_id", "hour_start"]


class LiveDailyRollup(LiveTable):
    """Daily totals over deduplicated reads, regardless of how late a duplicate arrives.

    This requires storing every distinct read. Each batch is compared only with stored reads for its meters and days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        seen_schema = ", ".join(
            [
                *[f"{name} {READ_COLUMNS[name]}" for name in READ_DEDUP_KEY],
                "batch_id bigint",
                "month date",
            ]
        )
        self.seen = BatchTable(
            Table.declare(
                spark,
                f"{folder}/seen",
                seen_schema,
                partition_by=("month",),
                regroup=False,
            )
        )
        totals_table = Table.declare(
            spark,
            f"{folder}/daily",
            "meter_id string, ds date, n_reads bigint, kwh double",
        )
        self.totals = BatchTable(totals_table, _merge_daily_totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_measured_reads(stream).select(READ_DEDUP_KEY)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if not self.seen.has(batch_id):
            days = (
                collect_distinct_values(batch, day_of(READ_TIME_COL))
                if self.seen.n_batches()
                else []
            )
            existing_df = _read_days(self.seen, days)
            deduplicated_df = _unseen(
                batch, split_by_overlap(existing_df, batch)[0] if days else existing_df
            )
            output_df = deduplicated_df.withColumns(
                {
                    "batch_id": lit(batch_id).cast("long"),
                    "month": month_start(READ_TIME_COL),
                }
            )
            with small_tasks(batch.sparkSession):
                self.seen.add(output_df, batch_id)
        new_reads_df = self.seen.each_part()[0].filter(col("batch_id") == batch_id)
        by_meter_day = new_reads_df.groupBy(
            "meter_id", day_of(READ_TIME_COL).alias("ds")
        )
        self.totals.add(
            by_meter_day.agg(
                count("*").alias("n_reads"), F.sum("reading_value").alias("kwh")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "meter_id",
            format_compact_date("ds").alias("date_str"),
            "n_reads",
            col("kwh").alias("aggregated_consumption"),
        )


class LiveForecastBreaches(LiveTable):
    """Alerts for the hours whose consumption exceeds the stored forecast.

    A running total is kept per hour, so a late read can raise an alert and a negative read can retract it. Forecasts
    are reloaded on every start and batch, and an hour is re-evaluated when its reads or its forecast change, regardless
    of arrival order. A catch-up (``availableNow``) run skips the check on start and relies on its batches, or checks
    at the end if there were none.
    """

    def __init__(
        self, spark: SparkSession, folder: str, load_forecasts: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.load_forecasts = load_forecasts
        self.runs = LoadLedger(spark, f"{folder}/runs")
        self.hours = _declare_monthly_table(
            spark,
            f"{folder}/hours",
            f"meter_id string, {READ_TIME_COL} timestamp_ntz, reading_value double",
        )
        schema_ddl = "meter_id string, hour_start timestamp_ntz, version bigint, actual_kwh double, forecast_kwh double"
        self.verdicts = BatchTable(
            Table.declare(spark, f"{folder}/verdicts", schema_ddl),
            _get_latest_breach_status,
        )
        self._catching_up = False

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self._catching_up:
            self._judge_changed_runs()
        return super().start(stream, trigger_interval)

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> Self:
        n_batches_before = self.verdicts.n_batches()
        self._catching_up = not trigger_interval
        try:
            super().run(stream, trigger_interval)
        finally:
            self._catching_up = False
        if self.verdicts.n_batches() == n_batches_before:
            with small_tasks(self.spark):
                self._judge_changed_runs()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_measured_reads(stream).select(
            "meter_id", READ_TIME_COL, "reading_value"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with cached(with_hour_start(compute_hourly_totals(batch))) as hourly_totals_df:
            hourly_reads_df = hourly_totals_df.withColumnsRenamed(
                {"hour_start": READ_TIME_COL, "consumption": "reading_value"}
            )
            self.hours.add(
                hourly_reads_df.withColumn("month", month_start(READ_TIME_COL)),
                batch_id,
            )
            self._judge(hourly_totals_df)

    def read(self) -> DataFrame:
        return (
            self.verdicts.read()
            .filter(col("actual_kwh") > col("forecast_kwh"))
            .drop("version")
        )

    def _judge_changed_runs(self) -> None:
        if self.hours.n_batches():
            self._judge(self.verdicts.parts().limit(0))

    def _judge(self, touched: DataFrame) -> None:
        """Store actual and forecast consumption for the hours in ``touched`` and in new or changed forecast runs."""
        forecasts_df = self.load_forecasts()
        observation = Observation()
        # The ledger scans all forecasts anyway, so collect their time range in the same pass.
        time_range = (
            array(F.min("forecast_time"), F.max("forecast_time"))
            .cast("array<string>")
            .alias("ends")
        )
        with self.runs.taking(
            forecasts_df.observe(observation, time_range), "forecast_start"
        ) as delivery:
            limits_df = get_hourly_limits(forecasts_df).filter(
                isnotnull("meter_id") & isnotnull("hour_start")
            )
            # If every run is new or changed, so is every limit, and no filtering is needed.
            if delivery.done:
                changed_df = delivery.pending(forecasts_df).withColumnRenamed(
                    "forecast_time", "hour_start"
                )
                first_hour, last_hour = (
                    lit(bound).cast("timestamp_ntz")
                    for bound in get_observed_metrics(observation)["ends"]
                )
                in_range_df = touched.filter(
                    col("hour_start").between(first_hour, last_hour)
                )
                stale_keys_df = in_range_df.select(HOUR_KEY).unionByName(
                    changed_df.select(HOUR_KEY)
                )
                limits_df = limits_df.join(stale_keys_df, HOUR_KEY, "left_semi")
            with cached(limits_df):
                usage_df = compute_hourly_totals(
                    _read_days(
                        self.hours,
                        collect_distinct_values(limits_df, day_of("hour_start")),
                    )
                )
                version = lit(self.verdicts.n_batches()).cast("long")
                actuals_df = usage_df.withColumns(
                    {"actual_kwh": round_kwh(usage_df.consumption), "version": version}
                )
                self.verdicts.add(with_hour_start(actuals_df).join(limits_df, HOUR_KEY))


def _declare_monthly_table(spark: SparkSession, path: str, columns: str) -> BatchTable:
    layout = {
        "partition_by": ("month",),
        "sort_by": (READ_TIME_COL,),
        "writers": PARALLEL_WRITERS,
    }
    return BatchTable(Table.declare(spark, path, f"{columns}, month date", **layout))


def _read_days(table: BatchTable, days: list[date]) -> DataFrame:
    return on_days(table.parts(month={day.replace(day=1) for day in days}), days)


def _unseen(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the distinct reads in ``batch`` that are not in ``earlier``, using a single shuffle."""
    seen_df = earlier.select(READ_DEDUP_KEY).withColumn("seen", lit(True))
    flagged_df = batch.withColumn("seen", lit(False)).unionByName(seen_df)
    # Nearly all reads are distinct, so skip map-side aggregation. A meter's day compresses well when kept together.
    grouped = flagged_df.repartition("meter_id", day_of(READ_TIME_COL)).groupBy(
        *READ_DEDUP_KEY, day_of(READ_TIME_COL).alias("ds")
    )
    return (
        grouped.agg(bool_or("seen").alias("seen"))
        .filter(~col("seen"))
        .select(READ_DEDUP_KEY)
    )


def _merge_daily_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("meter_id", "ds").agg(
        *[F.sum(name).alias(name) for name in ("n_reads", "kwh")]
    )


def _get_latest_breach_status(verdicts: DataFrame) -> DataFrame:
    latest_values = [
        max_by(name, "version").alias(name)
        for name in ("version", "actual_kwh", "forecast_kwh")
    ]
    return verdicts.groupBy(HOUR_KEY).agg(*latest_values)
