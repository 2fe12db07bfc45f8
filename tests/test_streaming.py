"""Tests for streaming tables: late and duplicate reads, restarts, and micro-batch replay."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from meterlake.plans import live
from meterlake.sources.inputs import follow
from meterlake.sources.lake import Lake
from meterlake.streaming.consumption import LiveDailyRollup, LiveForecastBreaches
from meterlake.streaming.flow_reads import LiveFlowReads
from meterlake.streaming.landing import LiveReads
from meterlake.streaming.outages import LiveOutageEpisodes, LiveOutageMap
from meterlake.streaming.status import LiveMeterStatus
from tests.builders import (
    at,
    track_row_reads,
    make_error_read,
    make_df,
    read,
    write_files,
    write_tables,
)
from tests.compare import rows_of


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Run a job, inject a failure after a batch is written but before it is checkpointed, then restart the job."""

    def run(table_cls, job):
        original_update = table_cls.update

        def update_then_fail(*args):
            original_update(*args)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(table_cls, "update", update_then_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job()
        return job()

    return run


@pytest.fixture
def feed(spark, tmp_path, run_with_a_stop):
    """Run a job on two batches of reads, failing and restarting on the second, and return the result after each."""

    def run(table_cls, job, first_batch, second_batch, **kwargs):
        job = partial(
            job,
            spark,
            reads_dir=str(tmp_path / "reads"),
            out_dir=str(tmp_path / "out"),
            **kwargs,
        )
        make_df(spark, "readings", first_batch).write.parquet(str(tmp_path / "reads"))
        first_result = rows_of(job())
        make_df(spark, "readings", second_batch).write.parquet(
            str(tmp_path / "reads"), mode="append"
        )
        return first_result, rows_of(run_with_a_stop(table_cls, job))

    return run


def test_daily_rollup_deduplicates_reads_and_includes_late_data(feed):
    first_batch = [read("7", "2013-12-05", 1.0, obis=None)] * 2 + [
        read("7", "2013-11-05", 8.0)
    ]
    second_batch = [
        read("7", "2013-12-05", 1.0, obis=None, loaded="2014-06-01"),
        read("7", "2013-12-05", 1.0, obis=""),
        read("7", "2013-12-05", 2.0, obis=None),
        read("7", "2011-01-01", 4.0, loaded="2014-06-01"),
        read("7", "2013-12-06", None),
    ]
    before, after = feed(
        LiveDailyRollup, live.follow_daily_rollup, first_batch, second_batch
    )
    assert before == [("7", "20131105", 1, 8.0), ("7", "20131205", 1, 1.0)]
    assert after == [
        ("7", "20110101", 1, 4.0),
        ("7", "20131105", 1, 8.0),
        ("7", "20131205", 3, 4.0),
    ]


def test_late_error_merges_outage_episodes_across_month_boundary(feed):
    first_batch = [
        make_error_read("7", "2013-11-30 23:15"),
        make_error_read("7", "2013-12-01 00:15", "e1"),
        make_error_read("7", "2013-12-01 00:45:01"),
    ]
    second_batch = [
        make_error_read("7", "2013-11-30 23:45", None),
        make_error_read("7", "2013-12-01 00:15"),
        read("7", "2013-12-01", 1.0),
    ]
    before, after = feed(
        LiveOutageEpisodes, live.follow_outage_episodes, first_batch, second_batch
    )
    assert len(before) == 3
    assert after == [
        ("7", at("2013-11-30 23:15"), at("2013-12-01 00:15"), 4, 2),
        ("7", at("2013-12-01 00:45:01"), at("2013-12-01 00:45:01"), 1, 1),
    ]


def test_outage_map_counts_distinct_meters_across_batches(feed, tmp_path):
    locations = [
        ("7", 50.001, -0.001),
        ("7", 60.0, 1.0),
        ("8", 50.009, -0.009),
        ("9", 999.0, 0.0),
    ]
    first_batch = [
        make_error_read("7", "2013-12-01 10:00"),
        make_error_read("9", "2013-12-01 10:00"),
    ]
    second_batch = [
        make_error_read("7", "2013-12-01 10:30"),
        make_error_read("8", "2013-12-01 10:59"),
    ]
    data_dir = write_tables(tmp_path / "data", meter_geo=locations)
    before, after = feed(
        LiveOutageMap,
        live.follow_outage_map,
        first_batch,
        second_batch,
        data_dir=data_dir,
    )
    assert before == [(at("2013-12-01 10:00"), 5000, -1, 1, 1)]
    assert after == [(at("2013-12-01 10:00"), 5000, -1, 3, 2)]


def test_late_reads_raise_and_retract_alerts(feed, tmp_path):
    june_hour = at("2013-06-30 10:00")
    july_hour = at("2013-07-01 10:00")
    forecast_runs = [("2013-06-20", 9.0), ("2013-06-27", 1.0), ("2013-06-29", None)]
    forecasts = [
        ("7", at(start), hour, kwh)
        for start, kwh in forecast_runs
        for hour in (june_hour, july_hour)
    ]
    first_batch = [read("7", june_hour, 1.5), read("7", july_hour, 1.0)]
    second_batch = [
        read("7", "2013-06-30 10:30", -0.5),
        read("7", "2013-07-01 10:30", 0.25),
    ]
    data_dir = write_tables(tmp_path / "data", forecast_history=forecasts)
    before, after = feed(
        LiveForecastBreaches,
        live.follow_forecast_breaches,
        first_batch,
        second_batch,
        data_dir=data_dir,
    )
    assert before == [("7", june_hour, 1.5, 1.0)]
    assert after == [("7", july_hour, 1.25, 1.0)]


def test_late_forecast_raises_alert_and_newer_forecast_retracts_it(spark, tmp_path):
    hour, forecasts = at("2013-07-01 10:00"), []
    make_df(spark, "readings", [read("7", hour, 1.5)]).write.parquet(
        str(tmp_path / "reads")
    )

    def compute_alerts() -> list[tuple]:
        data_dir = write_tables(tmp_path / "data", forecast_history=forecasts)
        return rows_of(
            live.follow_forecast_breaches(
                spark, str(tmp_path / "reads"), data_dir, str(tmp_path / "out")
            )
        )

    assert compute_alerts() == []
    forecasts.append(("7", at("2013-06-30"), hour, 1.0))
    assert compute_alerts() == [("7", hour, 1.5, 1.0)]
    forecasts.append(("7", at("2013-07-01"), hour, 2.0))
    assert compute_alerts() == []


def test_each_run_scans_forecasts_once_for_changes_and_once_for_thresholds(
    spark, tmp_path
):
    hour = at("2013-07-01 10:00")
    n_scans = spark.sparkContext.accumulator(0)
    forecasts_df = track_row_reads(
        make_df(spark, "forecast_history", [("7", at("2013-06-30"), hour, 1.0)]),
        n_scans,
    )
    for n_runs in (1, 2):
        make_df(spark, "readings", [read("7", hour, 1.5)]).write.parquet(
            str(tmp_path / "reads"), mode="append"
        )
        table = LiveForecastBreaches(spark, str(tmp_path / "out"), lambda: forecasts_df)
        table.run(follow(spark, str(tmp_path / "reads"), "readings"))
        assert rows_of(table.read()) == [("7", hour, 1.5 * n_runs, 1.0)]
        assert n_scans.value == 2 * n_runs


def test_restart_without_new_reads_evaluates_updated_forecast(spark, tmp_path):
    hour, forecasts = at("2013-07-01 10:00"), []
    make_df(spark, "readings", [read("7", hour, 1.5)]).write.parquet(
        str(tmp_path / "reads")
    )
    stream_df = follow(spark, str(tmp_path / "reads"), "readings")
    table = LiveForecastBreaches(
        spark,
        str(tmp_path / "out"),
        lambda: make_df(spark, "forecast_history", forecasts),
    )
    table.run(stream_df)
    forecasts.append(("7", at("2013-06-30"), hour, 1.0))
    table.start(stream_df).awaitTermination()
    assert rows_of(table.read()) == [("7", hour, 1.5, 1.0)]


def test_null_keys_never_alert_and_duplicate_forecasts_alert_once(feed, tmp_path):
    # The first hour falls in the daylight saving time (DST) gap of the session time zone.
    start = at("2013-03-30")
    dst_gap_hour = at("2013-03-31 01:00")
    later_hour = at("2013-03-31 05:00")
    forecasts = [
        (meter, start, hour, 1.0)
        for meter in ("7", "7", None)
        for hour in (dst_gap_hour, later_hour, None)
    ]
    forecasts += [
        ("8", start, at("2013-03-31 01:30"), 0.0),
        ("8", start, later_hour, None),
    ]
    reads = [
        read(meter, hour, 0.75)
        for meter in ("7", "8", None)
        for hour in (dst_gap_hour, later_hour)
    ]
    data_dir = write_tables(tmp_path / "data", forecast_history=forecasts)
    before, after = feed(
        LiveForecastBreaches,
        live.follow_forecast_breaches,
        reads,
        reads,
        data_dir=data_dir,
    )
    assert before == []
    assert after == [("7", dst_gap_hour, 1.5, 1.0), ("7", later_hour, 1.5, 1.0)]


def test_late_read_does_not_overwrite_newer_status(feed):
    noon = at("2013-12-01 12:00")
    later = at("2013-12-01 12:30")
    first_batch = [
        make_error_read("7", noon, "E1"),
        make_error_read("7", noon, "E2"),
        read("7", noon, 1.0),
        make_error_read("8", noon, None),
    ]
    second_batch = [
        make_error_read("7", "2013-01-01", "E9"),
        read("7", later, None),
        read("8", later, 0.0),
    ]
    before, after = feed(
        LiveMeterStatus,
        live.follow_meter_status,
        [*first_batch, read("9", noon, 5.0, "AGG")],
        second_batch,
    )
    assert [row[-1] for row in before] == [True, True, False]
    assert after == [
        ("7", later, noon, noon, "E2", True),
        ("8", later, later, noon, None, False),
        ("9", noon, None, None, None, False),
    ]


def test_latest_flow_file_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path, run_with_a_stop
):
    job = partial(
        live.follow_flow_files, spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    def write_flow_file(name: str, received_at: str, *values: str) -> None:
        lines = [
            "ZHV|1|D0275|",
            "25B|7|AI|",
            "26B|20130101|",
            *[f"27B|A|{value}|" for value in values],
            "ZPT|",
        ]
        write_files(tmp_path / "in", {name: "\n".join(lines)})
        os.utime(tmp_path / "in" / name, (at(received_at).timestamp(),) * 2)

    write_flow_file("newer", "2014-03-01", "1", "")
    job()
    write_flow_file("older", "2014-01-01", "8", "9")
    reads_df = run_with_a_stop(LiveFlowReads, job).select(
        "reading_date_time", "reading_value"
    )
    assert rows_of(reads_df) == [
        (at("2013-01-01 00:00"), 1.0),
        (at("2013-01-01 00:30"), 9.0),
    ]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, run_with_a_stop):
    job = partial(
        live.follow_landing_files, spark, str(tmp_path / "in"), str(tmp_path / "lake")
    )
    line = "7;1.8.0;2014010110240000;4;;INT\n"
    write_files(tmp_path / "in", {"a.csv": line})
    job()
    write_files(
        tmp_path / "in",
        {"b.csv": f"{line}7;1.8.0;2010010100240000;1;;INT\nnot a read\n"},
    )
    assert rows_of(run_with_a_stop(LiveReads, job).select("date_str")) == [
        ("20100101",),
        ("20140101",),
        ("20140101",),
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.publish()
    assert rows_of(lake.rollups["daily"].read()) == [
        ("7", "20100101", 1.0),
        ("7", "20140101", 8.0),
    ]
    assert lake.quarantine.read().count() == 1


@pytest.mark.parametrize("kind", [LiveOutageEpisodes, LiveDailyRollup])
def test_table_rejects_batches_from_different_checkpoint(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    batch_df = table.prepare(
        make_df(
            spark,
            "readings",
            [make_error_read("7", "2013-12-01"), read("7", "2013-12-01", 1.0)],
        )
    )
    table.update(batch_df, 5)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.update(batch_df, 0)
