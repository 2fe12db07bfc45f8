"""Tests for daily ingestion and incremental rollup maintenance."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from meterlake.operators.reads import on_days
from meterlake.operators.rollups import DAILY, ISO_WEEKLY, MONTHLY, WEEKLY, rollup
from meterlake.plans.ingest import run_daily_ingest
from meterlake.sources.lake import Lake
from meterlake.sources.rollup_table import RollupTable
from meterlake.sources.table import Table
from tests.builders import list_data_files, make_df, on, read, write_files, write_tables
from tests.compare import assert_tables_equal, rows_of

HISTORICAL_READS = [
    read("7", "2013-01-02", 1.0),
    read("7", "2013-06-05", 2.0),
    read("7", "2013-06-05", 50.0, "AGG"),
]
FIRST_FILE = {
    "a.csv": "7;1.8.0;2014010110240000;4;;INT\n7;1.8.0;2014010110240000;4;;INT\nnot a read\n"
}
SECOND_FILE = {
    "b.csv": "7;1.8.0;2013123000240000;16;;INT\n7;1.8.0;2014010111240000;;E1;ERR\n"
}
EXPECTED_ROLLUPS = {
    ("daily", "20130102"): 1.0,
    ("daily", "20130605"): 2.0,
    ("daily", "20131230"): 16.0,
    ("daily", "20140101"): 8.0,
    ("weekly", "201301W01"): 1.0,
    ("weekly", "201306W23"): 2.0,
    ("weekly", "201312W01"): 16.0,
    ("weekly", "201401W01"): 8.0,
    ("monthly", "201301"): 1.0,
    ("monthly", "201306"): 2.0,
    ("monthly", "201312"): 16.0,
    ("monthly", "201401"): 8.0,
}


@pytest.fixture
def daily_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", readings=HISTORICAL_READS)
    write_files(tmp_path / "landing", FIRST_FILE)
    return partial(
        run_daily_ingest,
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "lake"),
        data_dir,
    )


def assert_lake_is_complete(spark, tmp_path, rollups_df):
    assert rows_of(rollups_df.drop("meter_id")) == sorted(
        (*period, kwh) for period, kwh in EXPECTED_ROLLUPS.items()
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    assert [
        table.read().count() for table in (lake.clean, lake.reads, lake.quarantine)
    ] == [4, 4, 1]


def test_ingests_each_file_once_and_preserves_unaffected_partitions(
    spark, tmp_path, daily_run
):
    daily_run()
    june_files = {
        name
        for name in list_data_files(tmp_path / "lake")
        if "201306" in name or "=23/" in name or "month=6" in name
    }
    write_files(tmp_path / "landing", SECOND_FILE)
    daily_run()
    files = list_data_files(tmp_path / "lake")
    assert_lake_is_complete(spark, tmp_path, daily_run())
    assert len(june_files) == 3
    assert june_files < files == list_data_files(tmp_path / "lake")
    assert any(
        name.startswith("reads/reading_type=INT/date_str=20131230/") for name in files
    )


@pytest.mark.parametrize(
    "last_written", ["clean", "load_dates", "reads", "rollups/weekly"]
)
def test_ingest_recovers_from_interrupted_run(
    spark, tmp_path, monkeypatch, daily_run, last_written
):
    original_write = Table._write

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.path.startswith(f"{tmp_path}/lake/{last_written}"):
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", write_then_fail)
        with pytest.raises((InterruptedError, StreamingQueryException)):
            daily_run()
    write_files(tmp_path / "landing", SECOND_FILE)
    assert_lake_is_complete(spark, tmp_path, daily_run())


def accept(spark, lake: Lake, load_id: str, reads: list[tuple]) -> None:
    null_columns = dict.fromkeys(("line", "reject_reason"), lit(None).cast("string"))
    lake.accept(make_df(spark, "readings", reads).withColumns(null_columns), load_id)


def test_publish_scans_each_load_and_daily_total_once(spark, tmp_path, rows_read):
    june_reads = [read("7", f"2013-06-{day:02}", 1.0) for day in range(1, 31)]
    lake = Lake(spark, str(tmp_path), make_df(spark, "readings", june_reads))
    clean_rows_read = rows_read(tmp_path / "clean")
    daily_rows_read = rows_read(tmp_path / "rollups/daily")
    for n_loads in (1, 2):
        accept(spark, lake, f"load-{n_loads}", june_reads[:1])
        lake.publish()
        assert (clean_rows_read.value, daily_rows_read.value) == (n_loads, 30 * n_loads)
    assert rows_of(lake.rollups["monthly"].read()) == [("7", 2013, 6, 32.0)]
    assert rows_of(lake.published.read()) == [("load-1",), ("load-2",)]


def test_monthly_rollup_matches_rebuild_with_nulls_duplicates_and_cross_month_weeks(
    spark, tmp_path
):
    days = [
        "2013-01-02",
        "2013-07-31",
        "2013-08-01",
        "2013-08-20",
        "2013-12-02",
        "2013-12-30",
        "2014-01-03",
    ]
    reads = [
        read(meter, day, 2.0**n)
        for meter in ("7", "7", None)
        for n, day in enumerate(days)
    ]
    reads += [read("8", day, None) for day in days]
    lake = Lake(spark, str(tmp_path), make_df(spark, "readings", reads))
    for late_days in ([], ["2013-12-31", "2013-08-02"], ["2014-01-01"]):
        for day in late_days:
            accept(
                spark,
                lake,
                day,
                late_reads := [
                    read("7", day, 0.25),
                    read("7", day, 0.25),
                    read("8", day, None),
                ],
            )
            reads += late_reads
        lake.publish()
        assert_tables_equal(
            lake.rollups["monthly"].read(),
            rollup(make_df(spark, "readings", reads), MONTHLY),
        )


def test_monthly_rollup_ignores_weekly_rollup_built_from_different_reads(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path), make_df(spark, "readings", HISTORICAL_READS[1:]))
    lake.rollups["weekly"].build(
        make_df(
            spark, "readings", [read("7", f"2013-06-{day:02}", 99.0) for day in (5, 12)]
        )
    )
    for load_id, expected_total in (("first", 6.0), ("second", 10.0)):
        accept(
            spark,
            lake,
            load_id,
            [read("7", "2013-06-20", 4.0), read("7", "2013-06-12", 60.0, "AGG")],
        )
        lake.publish()
        assert rows_of(lake.rollups["monthly"].read()) == [
            ("7", 2013, 6, expected_total)
        ]


@pytest.mark.parametrize(
    ("grain", "touched", "ranges"),
    [
        (DAILY, "2020-08-27", [("2020-08-27", 1)]),
        (WEEKLY, "2020-08-27", [("2020-08-24", 7)]),
        (WEEKLY, "2013-12-30", [("2013-01-01", 6), ("2013-12-30", 2)]),
        (ISO_WEEKLY, "2013-12-30", [("2013-12-30", 7)]),
        (MONTHLY, "2020-12-15", [("2020-12-01", 31)]),
        (MONTHLY, "9999-12-31", [("9999-12-01", 31)]),
    ],
)
def test_changed_day_invalidates_its_entire_partition(grain, touched, ranges):
    assert grain.days_to_redo([on(touched)]) == [
        on(start, n) for start, n_days in ranges for n in range(n_days)
    ]


@pytest.mark.parametrize(
    "grain", [DAILY, WEEKLY, ISO_WEEKLY, MONTHLY], ids=lambda grain: grain.name
)
def test_refresh_matches_rebuild_and_preserves_unaffected_files(spark, tmp_path, grain):
    old_reads = [
        read("7", day, 1.0)
        for day in (
            "2013-01-02",
            "2013-06-05",
            "2013-12-02",
            "2013-12-30",
            "2014-01-03",
        )
    ]
    reads_df = make_df(spark, "readings", [*old_reads, read("8", "2013-12-30", 2.0)])
    table = RollupTable(spark, str(tmp_path / "rollup"), grain)
    table.build(make_df(spark, "readings", old_reads))
    files_before = list_data_files(tmp_path)
    table.refresh(partial(on_days, reads_df), [date(2013, 12, 30)])
    assert_tables_equal(table.read(), rollup(reads_df, grain))
    assert len(files_before - list_data_files(tmp_path)) == 1


def test_rollup_filters_by_reading_type(spark):
    reads_df = make_df(spark, "readings", HISTORICAL_READS[1:])
    totals = [
        rollup(reads_df, DAILY, types).first().aggregated_consumption
        for types in (["INT"], ["AGG"], None)
    ]
    assert totals == [2.0, 50.0, 52.0]
