"""Tests for archiving old partitions and compacting small files."""

import pytest

from meterlake.sources import folders
from meterlake.sources.table import Table
from meterlake.sources.tiered_reads import TieredReads
from tests.builders import track_row_reads, list_data_files, make_df, read
from tests.compare import rows_of

CUTOFF = "2013-01-01"
FIRST_BATCH = [
    read("7", "2012-12-31", 1.0, "a/b %"),
    read("7", "2013-01-01", 2.0),
    read("7", "2013-01-02", 3.0),
]
SECOND_BATCH = [*FIRST_BATCH[:2], FIRST_BATCH[0]]


@pytest.fixture
def tiers(spark, tmp_path) -> TieredReads:
    """Return a tiered store after an initial load, one maintenance run and a second load."""
    tiers = TieredReads(spark, str(tmp_path))
    tiers.add_load(make_df(spark, "readings", FIRST_BATCH), "first")
    tiers.upkeep(CUTOFF)
    tiers.add_load(make_df(spark, "readings", SECOND_BATCH), "second")
    return tiers


def values(tiers: TieredReads) -> list[list[float]]:
    return [
        sorted(row.reading_value for row in df.collect())
        for df in (tiers.read_archive(), tiers.read_live())
    ]


def test_maintenance_archives_late_readings_and_compacts_only_fragmented_partitions(
    spark, tiers, tmp_path
):
    unchanged_files = {
        name
        for name in list_data_files(tmp_path)
        if "20130102" in name or name.startswith("archive")
    }
    tiers.upkeep(CUTOFF)
    files = list_data_files(tmp_path)
    tiers.add_load(make_df(spark, "readings", FIRST_BATCH), "first")
    tiers.upkeep(CUTOFF)
    assert values(tiers) == [[1.0, 1.0, 1.0], [2.0, 2.0, 3.0]]
    assert len(unchanged_files) == 2 and unchanged_files < files == list_data_files(
        tmp_path
    )
    assert len(list_data_files(tmp_path / "live")) == 2 and not list_data_files(
        tmp_path / "staged"
    )


@pytest.mark.parametrize("dies_in", ["archive", "merge"])
def test_interrupted_maintenance_is_completed_on_retry(
    spark, tiers, tmp_path, monkeypatch, dies_in
):
    original_write_bytes = folders.write_bytes

    def fail_before_done_marker(session, path, content):
        if path.endswith("_DONE"):
            raise InterruptedError
        return original_write_bytes(session, path, content)

    def delete_partition_and_fail(*_):
        for file in tmp_path.glob("live/*/date_str=20130101/part-*"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if dies_in == "archive":
            patch.setattr(folders, "write_bytes", fail_before_done_marker)
        else:
            patch.setattr(Table, "replace_partitions", delete_partition_and_fail)
        tiers.upkeep(CUTOFF)
    restarted_tiers = TieredReads(spark, str(tmp_path))
    restarted_tiers.upkeep(CUTOFF)
    assert values(restarted_tiers) == [[1.0, 1.0, 1.0], [2.0, 2.0, 3.0]]
    assert restarted_tiers.spent_files()


def test_new_load_and_rows_to_archive_are_each_scanned_once(spark, tmp_path, rows_read):
    tiers = TieredReads(spark, str(tmp_path))
    input_rows_scanned = spark.sparkContext.accumulator(0)
    live_rows_scanned = rows_read(tmp_path / "live")
    tiers.add_load(
        track_row_reads(make_df(spark, "readings", SECOND_BATCH), input_rows_scanned),
        "first",
    )
    tiers.upkeep(CUTOFF)
    assert (input_rows_scanned.value, live_rows_scanned.value) == (3, 2)


def test_maintenance_lists_live_table_only_to_plan_and_find_compacted_files(
    tiers, monkeypatch
):
    listed_paths, original_files = [], Table.files

    def spy_files(table):
        listed_paths.append(table.path)
        return original_files(table)

    monkeypatch.setattr(Table, "files", spy_files)
    tiers.upkeep(CUTOFF)
    assert listed_paths.count(tiers.live.path) == 2


def test_replayed_load_with_nulls_and_duplicates_is_skipped_without_table_scan(
    spark, tmp_path, rows_read
):
    edge_case_rows = [read(None, "2013-01-02", None, obis=None)] * 2 + [
        read("", "2013-01-02", 1.0, "")
    ]
    readings_df = make_df(spark, "readings", edge_case_rows)
    tiers = TieredReads(spark, str(tmp_path))
    live_rows_scanned = rows_read(tmp_path / "live")
    for _ in range(2):
        tiers.add_load(readings_df, "odd")
    assert live_rows_scanned.value == 0
    assert rows_of(tiers.read().select(readings_df.columns)) == rows_of(readings_df)


def test_empty_load_can_be_retried_with_rows(spark, tmp_path):
    make_df(spark, "readings", SECOND_BATCH).write.parquet(str(tmp_path / "given"))
    readings_df = spark.read.parquet(str(tmp_path / "given"))
    tiers = TieredReads(spark, str(tmp_path))
    tiers.add_load(readings_df.filter("reading_value < 0"), "first")
    assert tiers.upkeep(CUTOFF) == 0 and values(tiers) == [[], []]
    tiers.add_load(readings_df, "first")
    assert values(tiers) == [[], [1.0, 1.0, 2.0]]


@pytest.mark.parametrize("dies_in", ["live", "archive"])
def test_partial_write_is_completed_on_retry(spark, tmp_path, monkeypatch, dies_in):
    readings_df = make_df(
        spark, "readings", [*SECOND_BATCH, read("8", "2012-12-30", 4.0)]
    )
    original_append = Table.append

    def append_partially_and_fail(table, df):
        if not table.path.endswith(dies_in):
            return original_append(table, df)
        original_append(table, df.filter("meter_id = '8'"))
        raise InterruptedError

    def load_and_run_maintenance() -> TieredReads:
        tiers = TieredReads(spark, str(tmp_path))
        tiers.add_load(readings_df, "first")
        tiers.upkeep(CUTOFF)
        return tiers

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_partially_and_fail)
        load_and_run_maintenance()
    assert values(load_and_run_maintenance()) == [[1.0, 1.0, 4.0], [2.0]]
