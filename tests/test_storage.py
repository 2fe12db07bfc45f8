"""Tests for tables, shared storage and warehouse exports."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from meterlake.functions.times import month_key
from meterlake.plans.warehouse import warehouse_export_reads
from meterlake.session import default_setting
from meterlake.sources import batch_table, folders
from meterlake.sources.batch_table import BatchTable
from meterlake.sources.current_reads import CurrentReads
from meterlake.sources.lake import Lake
from meterlake.sources.loads import append_idempotent
from meterlake.sources.merged_table import MergedTable
from meterlake.sources.table import LOSSLESS_CSV_OPTIONS, Table
from meterlake.sources.warehouse import Warehouse
from meterlake.workspace import (
    CHECKPOINT_DIR_KEY,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tests.awkward import EDGE_CASE_IDS
from tests.builders import list_data_files, make_error_read, make_df, on, read
from tests.compare import assert_tables_equal, rows_of

SCHEMA = "load string, part int, value double"
READS = [
    read("1", "2013-03-31 01:30", 1.0, loaded="2013-04-01"),
    read("1", "2013-03-31 01:30", 1.0, loaded="2013-04-01"),
    read("1", "2013-03-31 01:30", None, loaded="2013-05-02"),
    read("2", "2013-05-01", 2.0, obis=None),
    read("2", "2013-05-01", 3.0, obis=""),
    make_error_read("2", "2013-05-01", "E" * 17),
]


@pytest.fixture
def table(spark, tmp_path):
    return Table.declare(spark, str(tmp_path / "table"), SCHEMA, partition_by=("part",))


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [
        ("load", "string"),
        ("part", "int"),
        ("value", "double"),
    ]
    assert table.read(part=[1]).isEmpty()


def test_read_lists_only_requested_partitions(spark, table):
    table.append(make_df(spark, SCHEMA, [("a", part, 1.0) for part in (1, 2, 3, 12)]))
    assert len(table.read(part=[1, 3, 4]).inputFiles()) == 2
    assert table.read(part=[]).isEmpty()


def test_append_writes_sorted_files_and_splits_only_large_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    table = Table.declare(
        spark,
        str(tmp_path),
        "key bigint, size string",
        partition_by=("size",),
        sort_by=("key",),
    )
    for size, n_rows in (("small", 100), ("large", 100_000)):
        keys = spark.range(n_rows, numPartitions=10).select(xxhash64("id").alias("key"))
        table.append(keys.withColumn("size", lit(size)))
    assert (
        len(list_data_files(tmp_path / "size=small"))
        == 1
        < len(list_data_files(tmp_path / "size=large"))
    )
    for name in list_data_files(tmp_path):
        keys = pq.read_table(tmp_path / name)["key"].to_pylist()
        assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["", "a/b", "*", "{a,b}"])
def test_rejects_unsafe_partition_names(table, name):
    with pytest.raises(ValueError):
        table.partition(name)


def test_merge_recovers_from_partial_partition_swap_without_loss_or_duplicates(
    spark, tmp_path
):
    schema = "ds date, value double"
    table = MergedTable(spark, str(tmp_path / "table"), schema, month_key("ds"))
    first_batch = [
        (on("2013-01-05"), 1.0),
        (on("2013-02-05"), 2.0),
        (on("2013-03-05"), 3.0),
    ]
    second_batch = [(on("2013-02-06"), 4.0), (on("2013-03-06"), 5.0)]
    table.merge(make_df(spark, schema, first_batch), DataFrame.unionByName, version=0)
    files_before = list_data_files(tmp_path)
    table.merge(make_df(spark, schema, second_batch), DataFrame.unionByName, version=1)
    _, march_file = sorted(list_data_files(tmp_path) - files_before)
    # Simulate a crash after the new February partition is committed but before the March one is.
    (tmp_path / march_file).unlink()
    assert rows_of(table.read()) == sorted(first_batch + second_batch[:1])
    table.merge(make_df(spark, schema, second_batch), DataFrame.unionByName, version=1)
    assert rows_of(table.read()) == sorted(first_batch + second_batch)
    table.merge(make_df(spark, schema, second_batch), DataFrame.unionByName)
    assert rows_of(table.read()) == sorted(first_batch + second_batch + second_batch)
    assert len(list_data_files(tmp_path)) == 5


def test_append_completes_partial_load_and_is_idempotent(spark, table, tmp_path):
    rows = [("a", 1, 1.0), ("b", 1, None), ("b", 1, None), ("b", 2, 2.0), ("c", 2, 3.0)]
    table.append(make_df(spark, SCHEMA, rows[:2]))
    append_idempotent(table, make_df(spark, SCHEMA, rows), "load", narrow_by="part")
    files_before = list_data_files(tmp_path)
    append_idempotent(table, make_df(spark, SCHEMA, rows), "load")
    assert rows_of(table.read()) == rows
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("n_second", [2, 3, 4])
def test_reusing_load_id_with_different_rows_loses_no_data(spark, table, n_second):
    first_batch = [("a", 1, 1.0)] * 3
    second_batch = [("a", 1, 1.0), *[("a", 2, float(n)) for n in range(1, n_second)]]
    for rows in (first_batch, second_batch, first_batch, second_batch):
        append_idempotent(table, make_df(spark, SCHEMA, rows), "load", narrow_by="part")
    assert rows_of(table.read()) == first_batch + second_batch[1:]


def test_partial_load_is_completed_on_retry_and_not_rescanned(
    spark, table, monkeypatch
):
    rows = [("a", 1, 1.0), ("a", 2, 2.0)]
    original_append = Table.append

    def append_half_then_fail(self, df):
        original_append(self, df.filter("part = 1"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_half_then_fail)
        append_idempotent(table, make_df(spark, SCHEMA, rows), "load")
    append_idempotent(table, make_df(spark, SCHEMA, rows), "load")
    assert rows_of(table.read()) == rows
    # Corrupt the data files so that any scan of the existing rows fails.
    for file in Path(table.path).rglob("part-*"):
        file.write_bytes(b"unreadable")
    append_idempotent(table, make_df(spark, SCHEMA, [*rows, ("b", 3, 3.0)]), "load")
    assert rows_of(table.read(part=[3])) == [("b", 3, 3.0)]


def test_batches_are_compacted_and_failed_writes_leave_no_orphan_files(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    monkeypatch.setattr(batch_table, "FAN_IN", 2)
    base_table = Table.declare(spark, str(tmp_path), "key int, n bigint")
    table = BatchTable(
        base_table, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    for batch_id in range(7):
        batch_df = make_df(spark, "key int, n bigint", [(0, 10**batch_id)])
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(folders, "write_bytes", fail_write)
            table.add(batch_df, batch_id)
        for _ in range(2):
            table.add(batch_df, batch_id)
        assert rows_of(table.read()) == [(0, int("1" * (batch_id + 1)))]
    assert rows_of(table.parts()) == [(0, 1111), (0, 110_000), (0, 1_000_000)]
    assert len(list(tmp_path.iterdir())) == 3


def test_merging_late_read_does_not_rewrite_existing_files(spark, tmp_path):
    current_reads = CurrentReads(spark, str(tmp_path))
    current_reads.merge(make_df(spark, "readings", READS), "first")
    files_before = list_data_files(tmp_path)
    current_reads.merge(
        make_df(
            spark,
            "readings",
            [read("2", "2013-05-01", 9.0, obis="", loaded="2014-01-01")],
        ),
        "late",
    )
    assert files_before < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(tmp_path / name).num_rows
            for name in list_data_files(tmp_path) - files_before
        )
        == 1
    )
    assert rows_of(
        current_reads.read()
        .filter("reading_value > 0")
        .select("reading_value", "n_versions")
    ) == [(9.0, 3)]


def test_export_reads_only_loads_with_new_files(spark, tmp_path, monkeypatch):
    input_counts = []
    original_export_reads = Warehouse.export_reads

    def export_reads_spy(warehouse, reads_df):
        input_counts.append(reads_df.count())
        return original_export_reads(warehouse, reads_df)

    monkeypatch.setattr(Warehouse, "export_reads", export_reads_spy)
    lake_dir = str(tmp_path / "the lake")
    for load_id, reads in (
        ("first", READS[:3]),
        ("first", READS[:3]),
        ("second", READS[3:5]),
    ):
        Lake(spark, lake_dir).file(
            make_df(spark, "readings", reads).withColumn("load_id", lit(load_id))
        )
        report_df = warehouse_export_reads(spark, lake_dir, str(tmp_path / "out"))
    assert input_counts == [3, 0, 3]
    assert rows_of(report_df.select("meter_id", "n_reads")) == [("1", 3), ("2", 2)]


def test_csv_table_round_trips_edge_case_strings(spark, tmp_path):
    table = Table.declare(
        spark,
        str(tmp_path),
        "id string not null, kwh double",
        format="csv",
        options=LOSSLESS_CSV_OPTIONS,
    )
    df = make_df(
        spark,
        "id string, kwh double",
        [(text, 0.1 + 0.2) for text in [*EDGE_CASE_IDS, "a\r\nb", "\\"]],
    )
    table.append(df)
    assert_tables_equal(table.read(), df)


def test_corrections_are_independent_of_load_batching(spark, tmp_path):
    bulk_table = CurrentReads(spark, str(tmp_path / "whole"))
    incremental_table = CurrentReads(spark, str(tmp_path / "pieces"))
    bulk_table.merge(make_df(spark, "readings", READS), "all")
    for load_id, rows in [
        ("late", READS[1:4]),
        ("early", READS[:1] + READS[4:]),
        ("late", READS[1:4]),
    ]:
        incremental_table.merge(make_df(spark, "readings", rows), load_id)
    assert_tables_equal(incremental_table.read(), bulk_table.read())
    interval_df = bulk_table.read().filter(col("reading_type") == "INT")
    assert rows_of(interval_df.select("meter_id", "reading_value", "n_versions")) == [
        ("1", None, 3),
        ("2", 3.0, 2),
    ]


@pytest.mark.parametrize("in_database", [False, True])
def test_warehouse_exports_each_load_exactly_once(spark, tmp_path, in_database):
    # Derby runs embedded and in memory, so it does not open a port.
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name};create=true" if in_database else None
    warehouse = Warehouse(spark, str(tmp_path), jdbc_url)
    warehouse.export_reads(make_df(spark, "readings", READS[:1]))
    warehouse.export_reads(make_df(spark, "readings", READS))
    exported_df = warehouse.export_reads(make_df(spark, "readings", READS))
    expected_df = make_df(spark, "readings", READS[:-1])
    assert_tables_equal(exported_df.select(expected_df.columns), expected_df)
    assert exported_df.rdd.getNumPartitions() > 1
    calendar_df = exported_df.select("date_str", "week_of_year", "hour").distinct()
    assert rows_of(calendar_df) == [("20130331", 13, 1), ("20130501", 18, 0)]
    assert rows_of(
        warehouse.quarantined("reads").select("error_value", "reject_reason")
    ) == [("E" * 17, "long_error_value")]


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(fake_spark)


def test_default_setting_respects_session_config_and_is_unset_on_exit(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", "3"), default_setting(
        spark, "meterlake.test", "on"
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("meterlake.test"),
        ) == ("8", "on")
    assert spark.conf.get("meterlake.test", None) is None
