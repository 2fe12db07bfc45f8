"""Tests that tasks stay small and that rows are not shuffled, sorted or stored unnecessarily."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from meterlake.operators import requests
from meterlake.operators.registers import reconcile_registers
from meterlake.plans import live, reports, rollups, series
from meterlake.sources import current_reads
from meterlake.sources.inputs import load
from meterlake.sources.lake import Lake
from meterlake.sources.table import Table
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming import consumption
from tests.builders import at, make_df, read_json_lines, read, write_tables
from tests.compare import rows_of


def write_readings_and_weather(directory, n_meters: int) -> str:
    weather = [
        (at("2013-12-15", hours=n), n * 37 % 997 / 7, n / 3, 0.5, *[None] * 8)
        for n in range(0, 600, 2)
    ]
    readings = [
        read(str(meter), day, meter / 8)
        for meter in range(n_meters)
        for day in ("2013-12-15", "2013-12-31")
    ]
    return write_tables(directory, readings=readings, weather_hourly=weather)


def get_stored_bytes(directory) -> int:
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


def test_large_training_set_compresses_repeated_weather_features(spark, tmp_path):
    data_dir = write_readings_and_weather(tmp_path, 260)
    compressed_df, uncompressed_df = (
        series.prepare_training_series(
            spark, data_dir, str(tmp_path / name), with_weather=True, compression=codec
        )
        for name, codec in (("packed", None), ("plain", "none"))
    )
    assert (
        get_stored_bytes(tmp_path / "packed")
        < get_stored_bytes(tmp_path / "plain") / 10
    )
    assert sorted(compressed_df.collect()) == sorted(uncompressed_df.collect())


def test_late_reading_is_deduplicated_only_against_same_meter_and_day(
    spark, tmp_path, monkeypatch
):
    compared_counts = []
    original_unseen = consumption._unseen

    def spy_unseen(batch_df, existing_df):
        compared_counts.append(existing_df.count())
        return original_unseen(batch_df, existing_df)

    monkeypatch.setattr(consumption, "_unseen", spy_unseen)
    monkeypatch.setattr("meterlake.sources.batch_table.FAN_IN", 2)
    table = consumption.LiveDailyRollup(spark, str(tmp_path))
    first_batch = [read(str(meter), "2013-12-01", 1.0) for meter in range(30)]
    for batch_id, readings in enumerate(
        [first_batch, [first_batch[7], read("7", "2013-12-01", 2.0)]]
    ):
        table.update(table.prepare(make_df(spark, "readings", readings)), batch_id)
    assert compared_counts == [0, 1]
    assert rows_of(table.read().filter("n_reads != 1")) == [("7", "20131201", 2, 3.0)]


def test_readings_backlog_is_split_into_more_tasks_than_cores(
    spark, tmp_path, monkeypatch
):
    task_counts = []
    monkeypatch.setattr(
        consumption.LiveForecastBreaches,
        "update",
        lambda _, df, __: task_counts.append(df.rdd.getNumPartitions()),
    )
    readings_df = make_df(
        spark, "readings", [read(str(meter), "2013-12-01", 1.0) for meter in range(32)]
    )
    readings_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "reads"))
    live.follow_forecast_breaches(
        spark, str(tmp_path / "reads"), str(tmp_path), str(tmp_path / "out")
    )
    assert task_counts[0] > spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.fixture
def busy_dir(tmp_path, monkeypatch) -> str:
    """Return a data directory with enough readings for twenty tasks and one API request per meter."""
    monkeypatch.setattr("meterlake.operators.reads.READS_PER_TASK", 20)
    readings = [
        read(str(meter), day, 1.0)
        for meter in range(200)
        for day in ("2013-03-01", "2013-03-02")
    ]
    api_requests = [
        (meter, "consumption", str(meter), "weekly", "2013", *[None] * 4)
        for meter in range(200)
    ]
    return write_tables(tmp_path / "busy", readings=readings, api_requests=api_requests)


def get_partition_row_counts(df) -> list[int]:
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


def test_rollup_parallelism_scales_with_reading_count(spark, busy_dir):
    row_counts = get_partition_row_counts(rollups.consumption_by_grain(spark, busy_dir))
    assert sum(row_counts) == 800 and max(row_counts) < 800 / 8


def test_cross_load_deduplication_is_limited_to_affected_readings(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    original_across_loads = current_reads.across_loads

    def spy_across_loads(candidates_df):
        input_counts.append(candidates_df.count())
        return original_across_loads(candidates_df)

    monkeypatch.setattr(current_reads, "across_loads", spy_across_loads)
    table = current_reads.CurrentReads(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            "readings",
            [read(str(meter), "2013-12-01", 1.0) for meter in range(30)],
        ),
        "first",
    )
    second_load = [
        read("7", "2013-12-01", 0.5, loaded="2014-01-02"),
        read("8", "2014-01-01", 1.0),
    ]
    table.merge(make_df(spark, "readings", second_load), "second")
    current_rows = rows_of(table.read())
    assert len(current_rows) == 31 and [
        (row[0], row[4]) for row in current_rows if row[-1] == 2
    ] == [("7", 0.5)]
    monkeypatch.setattr("meterlake.operators.lookups.BROADCAST_LIMIT_BYTES", -1)
    assert rows_of(table.read()) == current_rows
    assert input_counts == [3, 32]


def test_stored_dates_are_parsed_without_regex(spark, tmp_path, capsys):
    days = ["0987-01-09", "2012-02-29", "2013-12-31", "9999-12-31"]
    lake = Lake(spark, str(tmp_path))
    lake.rollups["daily"].build(
        make_df(
            spark,
            "readings",
            [read("7", day, 1.0, loaded="2014-01-01") for day in days],
        )
    )
    timestamps_df = lake.daily_sums_on().select(col("reading_date_time").cast("string"))
    timestamps_df.explain()
    assert "RLIKE" not in capsys.readouterr().out
    assert rows_of(timestamps_df) == [(f"{day} 00:00:00",) for day in days]


def test_peak_demand_shuffles_readings_once_then_only_monthly_aggregates(
    spark, busy_dir, capsys
):
    reports.monthly_peak_demand(spark, busy_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_export_uses_concurrent_writers_to_avoid_sorting_by_month(
    spark, tmp_path, monkeypatch
):
    writer_limits, original_append = [], Table.append

    def spy_append(table, df):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_append(table, df)

    monkeypatch.setattr(Table, "append", spy_append)
    readings = [
        read(str(meter), at("2010-01-15", days=30 * n), 1.0)
        for meter in range(3)
        for n in range(40)
    ]
    input_df = make_df(spark, "readings", readings).coalesce(1)
    assert rows_of(
        Warehouse(spark, str(tmp_path)).export_reads(input_df).select(input_df.columns)
    ) == rows_of(input_df)
    assert min(writer_limits) >= 24


def test_large_scoring_set_is_compressed_unless_compression_is_disabled(
    spark, tmp_path
):
    data_dir = write_readings_and_weather(tmp_path, 510)
    compressed_df = series.prepare_scoring_series(
        spark, data_dir, str(tmp_path / "packed")
    )
    uncompressed_df = series.prepare_scoring_series(
        spark, data_dir, str(tmp_path / "plain"), compression="none"
    )
    assert (
        get_stored_bytes(tmp_path / "packed")
        < get_stored_bytes(tmp_path / "plain") / 10
    )
    assert len(read_json_lines(tmp_path / "plain")) == 510
    assert sorted(compressed_df.collect()) == sorted(uncompressed_df.collect())


def test_consumption_response_parallelism_scales_with_reading_count(
    spark, busy_dir, monkeypatch
):
    row_counts, original_lookup = [], requests.lookup

    def spy_lookup(df, lookup_df, *args):
        row_counts.extend(get_partition_row_counts(lookup_df))
        return original_lookup(df, lookup_df, *args)

    monkeypatch.setattr(requests, "lookup", spy_lookup)
    requests.build_consumption_responses(
        *[load(spark, busy_dir, name) for name in ("api_requests", "readings")]
    )
    assert max(row_counts) < sum(row_counts) / 8


@pytest.mark.parametrize("hour", [0, 9])
def test_register_reconciliation_avoids_sort_merge_join(
    spark, monkeypatch, settings, capsys, hour
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("meterlake.operators.lookups.BROADCAST_LIMIT_BYTES", 0)
    readings = [read("7", at("2013-03-01", hours=n), 1.0) for n in range(72)]
    readings += [
        read("7", at("2013-03-01", days=n, hours=hour), 24.0 * n, "AGG")
        for n in range(3)
    ]
    reconciled_df = reconcile_registers(make_df(spark, "readings", readings))
    reconciled_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert (
        rows_of(reconciled_df.select("interval_kwh", "status")) == [(24.0, "match")] * 2
    )


def test_partitioned_write_temporarily_lowers_advisory_partition_size(
    spark, tmp_path, monkeypatch
):
    advisory_sizes = []
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setattr(
        Table,
        "append",
        lambda *_: advisory_sizes.append(spark.conf.get(conf_key, None)),
    )
    readings_df = make_df(spark, "readings", [read("7", "2013-03-01", 1.0)])
    Lake(spark, str(tmp_path)).file(readings_df.withColumn("load_id", lit("first")))
    assert advisory_sizes == ["16m"] and spark.conf.get(conf_key, None) is None
