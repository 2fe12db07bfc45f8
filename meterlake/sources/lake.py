"""Ingest loads into the data lake's partitioned readings table and maintain its rollups.

A load is first *accepted*: split into clean and quarantined rows, then committed by recording its dates. Accepted
loads are then *published*: appended to the readings table and aggregated into the rollups, then committed by recording
their IDs. Every step before a commit is idempotent, so an interrupted run is recovered by rerunning it. A lake
supports only one writer at a time.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, make_date, when

from meterlake.functions.times import (
    DateTimeLike,
    as_datetime,
    day_of,
    parse_compact_date,
)
from meterlake.operators.reads import (
    CALENDAR_COLUMNS,
    INTERVAL,
    READ_COLUMNS,
    READ_TIME_COL,
    date_str,
    on_days,
    with_calendar,
)
from meterlake.operators.rejects import accepted, filter_rejected
from meterlake.operators.rollups import DAILY, MONTHLY, WEEKLY
from meterlake.session import small_tasks
from meterlake.sources.loads import append_idempotent
from meterlake.sources.rollup_table import RollupTable
from meterlake.sources.table import Table
from meterlake.workspace import cached

ORIGIN_COLUMNS = {"file_name": "string", "line_no": "bigint"}
STORED_READ_COLUMNS = {
    **READ_COLUMNS,
    "reading_type": "string not null",
    "load_date": "date",
    **CALENDAR_COLUMNS,
    **ORIGIN_COLUMNS,
}
REJECTED_ROW_COLUMNS = ORIGIN_COLUMNS | {"line": "string", "reject_reason": "string"}


class Lake:
    """The lake tables under ``root``. ``history`` holds older readings that are rolled up but not copied into the lake.

    Accepted readings are tagged with ``load_date``, which defaults to the UTC date on which they are accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame | None = None,
        load_date: DateTimeLike | None = None,
    ):
        def declare_table(
            name: str, columns: dict[str, str], partition_by=("load_id",), sort_by=()
        ) -> Table:
            ddl = ", ".join(
                f"{column} {dtype}"
                for column, dtype in (columns | {"load_id": "string"}).items()
            )
            return Table.declare(
                spark, f"{root}/{name}", ddl, partition_by=partition_by, sort_by=sort_by
            )

        self.spark = spark
        self.root = root
        self.history = history
        self.load_date = load_date
        self.clean = declare_table("clean", STORED_READ_COLUMNS)
        self.quarantine = declare_table("quarantine/landing", REJECTED_ROW_COLUMNS)
        self.load_dates = declare_table("load_dates", {"ds": "date"})
        self.reads = declare_table(
            "reads",
            STORED_READ_COLUMNS,
            ("reading_type", "date_str"),
            sort_by=("meter_id", READ_TIME_COL),
        )
        self.rollups = {
            g.name: RollupTable(spark, f"{root}/rollups/{g.name}", g)
            for g in (DAILY, WEEKLY, MONTHLY)
        }
        self.published = declare_table("published", {}, partition_by=())

    def accept(self, normalized_df: DataFrame, load_id: str) -> None:
        """Stage a load of normalized rows. This is a no-op if ``load_id`` has already been accepted."""
        dates_partition = self.load_dates.partition(load_id)
        if dates_partition.is_built():
            return
        load_date_col = lit(
            (
                as_datetime(self.load_date) if self.load_date else datetime.now(UTC)
            ).date()
        )
        rejected_line = when(col("reject_reason").isNotNull(), col("line")).alias(
            "line"
        )
        load_df = _with_origin_columns(normalized_df).select(
            *READ_COLUMNS, *ORIGIN_COLUMNS, rejected_line, "reject_reason"
        )
        with cached(load_df) as df:
            self.quarantine.partition(load_id).overwrite(filter_rejected(df))
            self.clean.partition(load_id).overwrite(
                with_calendar(accepted(df)).withColumn("load_date", load_date_col)
            )
            dates_partition.overwrite(
                accepted(df).select(day_of(READ_TIME_COL).alias("ds")).distinct()
            )

    def file(self, clean_df: DataFrame, only_load: str | None = None) -> None:
        """Idempotently append clean readings, which must have ``load_id`` and ``load_date``, to the readings table.

        If all rows have the same ``load_id``, passing it as ``only_load`` avoids an extra scan.
        """
        # Use small tasks: file_name compresses to almost nothing in the shuffle, but takes more space in the sort
        # than the reading itself.
        with small_tasks(clean_df.sparkSession):
            append_idempotent(
                self.reads,
                with_calendar(_with_origin_columns(clean_df)),
                "load_id",
                "date_str",
                only_load,
            )

    def publish(self) -> None:
        """Append all accepted but unpublished loads to the readings table and refresh the rollups for their dates."""
        pending_df = self.load_dates.read().join(
            self.published.read(), "load_id", "left_anti"
        )
        load_ids, days = pending_df.agg(
            collect_set("load_id"), collect_set("ds")
        ).first()
        if load_ids:
            self.file(
                self.clean.read(load_id=load_ids),
                only_load=load_ids[0] if len(load_ids) == 1 else None,
            )
        # Aggregate only the affected days from readings. Their weeks and months come from the much smaller rollups.
        daily, weekly, monthly = (
            self.rollups[grain.name] for grain in (DAILY, WEEKLY, MONTHLY)
        )
        in_fresh_weeks = (
            set(WEEKLY.days_to_redo(days)) if weekly.table.is_built() else None
        )
        daily.refresh(self.reads_on, days)
        weekly.refresh(self.daily_sums_on, days)
        monthly.refresh(
            partial(self._month_parts_on, in_fresh_weeks=in_fresh_weeks), days
        )
        if load_ids:
            self.published.append(
                self.spark.createDataFrame(pa.table({"load_id": load_ids})).coalesce(1)
            )

    def reads_on(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the stored and historical readings for ``days``, or for all days if None."""
        stored_df = _read_date_partitions(self.reads, days).select(*READ_COLUMNS)
        return (
            stored_df
            if self.history is None
            else stored_df.unionByName(
                on_days(self.history, days).select(*READ_COLUMNS)
            )
        )

    def daily_sums_on(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the daily rollup as one interval reading per meter and day, a smaller input for whole-day reports."""
        return _rollup_to_reads(
            _read_date_partitions(self.rollups[DAILY.name].table, days),
            parse_compact_date("date_str"),
        )

    def _month_parts_on(
        self, days: Collection[date] | None, in_fresh_weeks: set[date] | None
    ) -> DataFrame:
        """Return partial aggregates for the months of ``days``. A weekly row never crosses a month boundary.

        Weekly rows are used for the days in ``in_fresh_weeks``, which were just recomputed; None means all days.
        Older weekly rows are not used, because a dashboard may have built them from different readings.
        """
        weekly_table = self.rollups[WEEKLY.name].table
        month_start = make_date("year", "month", lit(1))
        if days is None and in_fresh_weeks is None:
            return _rollup_to_reads(weekly_table.read(), month_start)
        if days is None or in_fresh_weeks is None:
            return self.daily_sums_on(days)
        week_keys = {
            (day.year, day.month, day.isocalendar().week)
            for day in in_fresh_weeks.intersection(days)
        }
        weekly_df = weekly_table.read(
            year={year for year, *_ in week_keys},
            week_of_year={week for *_, week in week_keys},
        )
        week_filter = concat_ws("-", "year", "month", "week_of_year").isin(
            ["-".join(map(str, key)) for key in week_keys]
        )
        weekly_sums_df = _rollup_to_reads(
            weekly_df.filter(col("refreshed") & week_filter), month_start
        )
        return weekly_sums_df.unionByName(
            self.daily_sums_on(set(days) - in_fresh_weeks)
        )


def weather_table(spark: SparkSession, root: str) -> Table:
    """Return the lake's weather table, which has one row per hour."""
    measures_ddl = "temperature double, apparenttemperature double, humidity double"
    return Table.declare(
        spark,
        f"{root}/weather",
        f"observed_at timestamp_ntz, n_rows bigint, {measures_ddl}",
    )


def _read_date_partitions(table: Table, days: Collection[date] | None) -> DataFrame:
    return (
        table.read()
        if days is None
        else table.read(date_str=[date_str(day) for day in days])
    )


def _rollup_to_reads(rollup_df: DataFrame, date_col: Column) -> DataFrame:
    return rollup_df.select(
        "meter_id",
        date_col.cast("timestamp_ntz").alias(READ_TIME_COL),
        col("aggregated_consumption").alias("reading_value"),
        lit(INTERVAL).alias("reading_type"),
    )


def _with_origin_columns(df: DataFrame) -> DataFrame:
    """Add missing origin columns as nulls, since not every source provides a file name and line number."""
    return df.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in ORIGIN_COLUMNS.items()
            if name not in df.columns
        }
    )
