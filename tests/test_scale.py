"""Scalability tests for large and skewed data: scan pruning, query plan bottlenecks and hot key salting."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from meterlake.cli import jobs
from meterlake.operators import lookups, requests
from meterlake.operators.reads import (
    between,
    compute_daily_totals,
    filter_interval_reads,
    on_days,
)
from meterlake.plans import get_reference_sql
from meterlake.sources.inputs import load
from meterlake.sources.lake import Lake
from meterlake.sources.warehouse import Warehouse
from tests.builders import list_data_files, make_df, on, read
from tests.compare import assert_tables_equal, rows_of, run_sql

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|Exchange SinglePartition|EvalPython"
)


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 5)


@pytest.mark.parametrize(
    "name",
    [
        "clipped_usage_bands",
        "consumption_by_grain",
        "flow_file_audit",
        "hourly_consumption_filled",
        "late_arrival_report",
        "meter_batches",
        "read_gaps",
        "readings_in_range",
        "register_reconciliation",
        "weekly_cost_vs_temperature",
    ],
)
def test_plans_avoid_unscalable_operators(spark, sample_dir, plan_of, name):
    assert not re.search(
        UNSCALABLE_OPERATORS_PATTERN, plan_of(jobs()[name](spark, sample_dir))
    )


def test_single_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(jobs()["consumption_by_grain"](spark, sample_dir, meter_id="7"))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    for predicate in (
        "EqualTo(reading_type,INT)",
        "GreaterThanOrEqual(reading_date_time,",
        "LessThanOrEqual(meter_id,7)",
    ):
        assert predicate in scan
    assert "obis_code" not in scan and "load_date" not in scan


def test_date_filters_prune_reads_table_partitions(spark, tmp_path, plan_of):
    lake = Lake(spark, str(tmp_path))
    reads_df = make_df(
        spark,
        "readings",
        [read("7", day, 1.0) for day in ("2013-05-31", "2013-06-01", "2013-06-03")],
    )
    lake.file(reads_df.withColumn("load_id", lit("first")))
    stored_df = filter_interval_reads(load(spark, str(tmp_path), "readings"))
    days = [on("2013-06-01"), on("2013-06-02")]
    for filtered_df in (between(stored_df, *days), on_days(stored_df, days)):
        assert re.search(
            r"PartitionFilters: \[[^]]*= INT[^]]*>= 20130601[^]]*<= 20130602",
            plan_of(filtered_df),
        )
        assert rows_of(compute_daily_totals(filtered_df)) == [
            ("7", on("2013-06-01"), 1.0)
        ]


def test_export_writes_one_file_per_input_partition(spark, tmp_path):
    reads_df = make_df(
        spark, "readings", [read(str(meter), "2013-06-01", 1.0) for meter in range(240)]
    ).repartition(12)
    assert Warehouse(spark, str(tmp_path)).export_reads(reads_df).count() == 240
    assert len(list_data_files(tmp_path / "warehouse")) == 12


def test_request_year_and_date_filters_are_pushed_down(
    spark, sample_dir, plan_of, monkeypatch
):
    plans = []

    def lookup_spy(df, lookup_df, *args):
        plans.append(plan_of(lookup_df))
        return lookups.lookup(df, lookup_df, *args)

    monkeypatch.setattr(requests, "lookup", lookup_spy)
    parameters = ("7", "daily", "2012", "2013-03-01", "2013-04-01", "0", None)
    requests_df = make_df(
        spark,
        "api_requests",
        [(1, "consumption", *parameters), (2, "anomaly", *parameters)],
    )
    requests.build_consumption_responses(
        requests_df, load(spark, sample_dir, "readings")
    )
    requests.build_anomaly_responses(
        requests_df, load(spark, sample_dir, "band_history")
    )
    assert "GreaterThanOrEqual(reading_date_time,2012-01-01" in plans[0]
    assert "LessThanOrEqual(reading_date_time,2012-12-31" in plans[0]
    for plan in plans[1:]:
        assert (
            "GreaterThanOrEqual(ds,2013-03-01)" in plan
            and "LessThan(ds,2013-04-01)" in plan
            and "LeftSemi" in plan
        )
    assert " Exchange" not in plans[-1]


def test_hot_key_requests_are_distributed_across_partitions(
    spark, settings, monkeypatch, nothing_fits_a_broadcast
):
    partition_sizes = []
    original_with_pages = requests.with_pages

    def with_pages_spy(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_with_pages(df, *args)

    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    monkeypatch.setattr(requests, "with_pages", with_pages_spy)
    api_requests = [
        (n, "anomaly", "7", None, None, "2013-03-01", "2013-04-01", "0", None)
        for n in range(900)
    ]
    bands_df = make_df(
        spark,
        "band_history",
        [("7", on("2013-03-05"), 1.0, 0.0, 2.0, on("2014-01-01"))],
    )
    requests.build_anomaly_responses(
        make_df(spark, "api_requests", api_requests), bands_df
    )
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 900 / 4


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(jobs()["top_anomalies_per_month"](spark, sample_dir)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, nothing_fits_a_broadcast, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 40)
    skewed_df = spark.range(600, numPartitions=6).select(join_key.alias("key"), "id")
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (1, None), (99, "c"), (None, "d")],
    )
    assert_tables_equal(
        lookups.lookup(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, ["key"], how),
    )


@pytest.mark.parametrize("counted_in", [None, "n"])
def test_salting_distributes_duplicate_rows_across_partitions(
    spark, settings, nothing_fits_a_broadcast, counted_in
):
    settings({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = spark.range(4000, numPartitions=40).select(
        (col("id") * 0).alias("id")
    )
    joined_df = lookups.lookup(
        duplicates_df,
        spark.range(10).withColumn("n", lit(4000)),
        ["id"],
        counted_in=counted_in,
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


@pytest.mark.parametrize(
    "name",
    [
        "answer_anomaly_requests",
        "answer_consumption_requests",
        "answer_outage_requests",
        "flow_file_audit",
        "landing_schema_discovery",
        "register_reconciliation",
    ],
)
def test_results_match_reference_sql_above_broadcast_limit(
    spark, awkward_dir, nothing_fits_a_broadcast, name
):
    assert_tables_equal(
        jobs()[name](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "answer_outage_requests",
        "load_shape_clusters",
        "meter_batches",
        "refresh_daily_rollup",
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, name):
    assert jobs()[name](spark, empty_dir).isEmpty()
