"""Tests for meter selection, row numbering, and time series packing and export."""

import pytest
from pyspark.sql.functions import col, format_string, spark_partition_id, when

from meterlake.operators import series
from meterlake.operators.numbering import with_row_numbers
from meterlake.plans.series import prepare_scoring_series, prepare_training_series
from meterlake.sources.inputs import load
from tests.builders import at, make_df, read_json_lines, read, write_tables
from tests.compare import assert_tables_equal, rows_of


def test_meter_ranges_use_lexicographic_order(spark):
    reads_df = make_df(
        spark,
        "readings",
        [read(meter, "2013-01-01", 1.0) for meter in ["2", "10", "1", "3", "2"]],
    )
    assert [
        row.meter_id for row in series.list_meters(reads_df, "10", "2").collect()
    ] == ["10", "2"]
    assert rows_of(series.sample_meters(reads_df, 3).select("meter_id")) == [
        ("1",),
        ("10",),
        ("2",),
        ("2",),
    ]


def test_batches_respect_max_size_and_include_last_meter(spark):
    meters_df = spark.range(1, 251).select(
        format_string("%03d", "id").alias("meter_id")
    )
    assert rows_of(series.meter_batches(meters_df, 500)) == [
        (1, "001", "100", 100),
        (2, "101", "200", 100),
        (3, "201", "250", 50),
    ]
    assert rows_of(series.meter_batches(meters_df, 25, 11, 36)) == [
        (1, "011", "035", 25),
        (2, "036", "036", 1),
    ]
    with pytest.raises(ValueError):
        series.meter_batches(meters_df, 0)


def test_duplicate_rows_are_numbered_across_partitions(spark):
    skewed_value = when(col("id") % 3 == 0, col("id")).otherwise(9)
    values_df = spark.range(6000, numPartitions=12).select(skewed_value.alias("v"))
    numbered_df = with_row_numbers(values_df, ["v"], "n").withColumn(
        "task", spark_partition_id()
    )
    rows = rows_of(numbered_df.select("n", "v", "task"))
    assert [(n, v) for n, v, _ in rows] == list(
        enumerate(sorted(n if n % 3 == 0 else 9 for n in range(6000)), start=1)
    )
    assert len({partition_id for _, v, partition_id in rows if v == 9}) > 3


def test_pack_unpack_round_trip_returns_gap_filled_series(spark, sample_dir):
    hourly_df = series.get_hourly_history(
        load(spark, sample_dir, "readings"), "2013-10-20", "2013-11-20"
    )
    unpacked_df = series.unpack_series(
        series.pack_series(hourly_df), "series_start", "target", "hour_start"
    )
    assert_tables_equal(
        unpacked_df.drop("series_start"),
        series.with_hour_start(series.fill_missing_hours(hourly_df)).drop("n_reads"),
    )


def test_training_output_is_partitioned_by_train_test_split(spark, tmp_path):
    reads = [
        read("7", "2013-12-17 22:10", 1.0),
        read("7", "2013-12-18 01:00", 2.0),
        read("8", "2013-12-18", 3.0),
    ]
    prepare_training_series(
        spark, write_tables(tmp_path, readings=reads), str(tmp_path)
    )
    assert read_json_lines(tmp_path / "training" / "split=train") == [
        {"meter_id": "7", "start": "2013-12-17 22:00:00", "target": [1.0, 0.0]}
    ]
    test_records = read_json_lines(tmp_path / "training" / "split=test")
    assert sorted(record["target"] for record in test_records) == [
        [1.0, 0.0, 0.0, 2.0],
        [3.0],
    ]


def test_scoring_output_encodes_missing_weather_as_nan(spark, tmp_path):
    weather = [(at("2014-01-01 00:30"), 5.0, 3.0, 0.5, *[None] * 8)]
    data_dir = write_tables(
        tmp_path, readings=[read("7", "2013-12-31 23:00", 1.0)], weather_hourly=weather
    )
    prepare_scoring_series(spark, data_dir, str(tmp_path), days=1)
    (record,) = read_json_lines(tmp_path / "scoring")
    assert list(record) == ["meter_id", "start", "target", "dynamic_feat"]
    assert record["dynamic_feat"] == [
        ["NaN", value, *["NaN"] * 23] for value in (5.0, 0.5, 3.0)
    ]
