"""Tests for usage patterns and approximate aggregates, checked against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit

from meterlake.models.segments import cluster_meters
from meterlake.operators.quality import estimate_distinct_meters
from meterlake.operators.usage import (
    compute_sigma_clipped_bands,
    estimate_monthly_quantiles,
)
from meterlake.plans import quality, reports
from tests.builders import at, make_df, on, read, write_tables
from tests.compare import assert_tables_equal, rows_of, run_sql


def compute_expected_clipped_stats(values: list[float]) -> tuple:
    inliers, n_passes = np.array(values), 0
    while (
        outlier_mask := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
    ).any():
        inliers = inliers[~outlier_mask]
        n_passes = n_passes + 1
    margin = 2.326 * inliers.std()
    return (
        len(values),
        len(inliers),
        n_passes,
        inliers.mean(),
        inliers.mean() - margin,
        inliers.mean() + margin,
    )


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    kwh_by_meter = {
        "constant": [0.1] * 50,
        "ladder": [1.0] * 200 + [30.0**n for n in range(1, 60)],
        "noisy": np.random.default_rng(0).standard_cauchy(365).tolist(),
        "single": [-4.0],
    }
    rows = [
        (meter, on("2013-01-01", n), kwh)
        for meter, values in kwh_by_meter.items()
        for n, kwh in enumerate(values)
    ]
    bands = rows_of(
        compute_sigma_clipped_bands(
            make_df(spark, "meter_id string, ds date, consumption double", rows)
        )
    )
    assert [row[2:] for row in bands] == [
        pytest.approx(compute_expected_clipped_stats(values))
        for values in kwh_by_meter.values()
    ]
    assert compute_expected_clipped_stats(kwh_by_meter["ladder"])[2] == 59


def make_daily_load_profile(
    meter: str, peak_hour: int, size: float, hours: int = 24, wobble: float = 0.0
) -> list[tuple]:
    return [
        read(
            meter,
            at("2013-12-02", hours=h),
            size * (5 + wobble if h == peak_hour else 1),
        )
        for h in range(hours)
    ]


def test_meters_are_clustered_by_load_shape_not_magnitude(spark, tmp_path):
    peak_hours = {
        f"{peak_hour:02}-{n}": peak_hour
        for peak_hour in (3, 8, 13, 19)
        for n in range(1, 6)
    }
    readings = (
        make_daily_load_profile("partial", 3, 1.0, hours=23)
        + make_daily_load_profile("negative", 3, -1.0)
        + make_daily_load_profile("zero", 3, 0.0)
    )
    for n, (meter, peak_hour) in enumerate(peak_hours.items()):
        readings += make_daily_load_profile(
            meter, peak_hour, size=3.0**n, wobble=n / 99
        )
    assignments = reports.load_shape_clusters(
        spark, write_tables(tmp_path, readings=readings)
    ).collect()
    expected_cluster_ids = {
        meter: f"{peak_hour:02}-1" for meter, peak_hour in peak_hours.items()
    }
    assert {row.meter_id: row.cluster_id for row in assignments} == expected_cluster_ids
    assert all(
        sum(row.shape) == pytest.approx(1)
        and np.argmax(row.shape) == peak_hours[row.meter_id]
        for row in assignments
    )


def test_cluster_count_is_limited_by_distinct_load_shapes(spark, tmp_path):
    readings = (
        make_daily_load_profile("a", 3, 0.1)
        + make_daily_load_profile("b", 3, 0.7)
        + make_daily_load_profile("c", 9, 1.0)
    )
    assignments_df = reports.load_shape_clusters(
        spark, write_tables(tmp_path, readings=readings)
    )
    assert rows_of(assignments_df.drop("shape")) == [("a", "a"), ("b", "a"), ("c", "c")]


def test_every_meter_is_assigned_to_nearest_centroid(spark, fleet_dir):
    assignments = reports.load_shape_clusters(spark, fleet_dir).toPandas()
    shapes, (cluster_ids, labels) = np.stack(assignments["shape"]), np.unique(
        assignments.cluster_id, return_inverse=True
    )
    centroids = np.stack(
        [shapes[labels == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    squared_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assert len(cluster_ids) == 4
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.2 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_noisy_imbalanced_clusters_are_recovered_regardless_of_partitioning(
    spark, n_partitions
):
    true_labels = np.repeat(range(4), [5, 12, 26, 6])
    shapes = np.eye(24)[true_labels] + np.random.default_rng(3).normal(
        0, 0.07, (len(true_labels), 24)
    )
    meters = [
        (f"{label}-{n:02}", shape.tolist())
        for n, (label, shape) in enumerate(zip(true_labels, shapes))
    ]
    shapes_df = spark.createDataFrame(
        meters, "meter_id string, shape array<double>"
    ).repartition(n_partitions)
    assert all(
        row.meter_id[0] == row.cluster_id[0]
        for row in cluster_meters(shapes_df, 4).collect()
    )


def test_clustering_raises_when_not_converged(spark):
    meters = [
        (str(n), shape)
        for n, shape in enumerate(np.random.default_rng(0).random((30, 2)).tolist())
    ]
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_meters(
            spark.createDataFrame(meters, "meter_id string, shape array<double>"),
            2,
            max_iterations=1,
        )


def test_peak_demand_includes_incomplete_days_and_ignores_resent_duplicates(
    spark, tmp_path
):
    complete_day = [read("7", at("2013-12-01", hours=n), 1.0) for n in range(24)]
    duplicates = [read("7", "2013-12-02 18:00", 5.0, loaded="2013-12-09")]
    readings = (
        complete_day
        + make_daily_load_profile("7", 18, 1.0, hours=23)
        + duplicates
        + [read("7", "2013-12-03", 24.0)]
    )
    peaks_df = reports.monthly_peak_demand(
        spark, write_tables(tmp_path, readings=readings)
    )
    assert rows_of(peaks_df) == [
        ("7", on("2013-12-01"), 2, 1, at("2013-12-02 18:00"), 5.0, 0.2)
    ]


def test_approx_meter_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    reference_sql = """
        SELECT grain, date_trunc(unit, reading_date_time)::DATE AS period_start, reading_type, count(*) AS n_reads,
               count(DISTINCT meter_id) AS approx_meters
        FROM (SELECT *, unnest(['daily', 'weekly', 'monthly']) AS grain, unnest(['day', 'week', 'month']) AS unit
              FROM readings)
        GROUP BY ALL
    """
    assert_tables_equal(
        quality.approx_reporting_meters(spark, awkward_dir),
        run_sql(awkward_dir, reference_sql),
    )


def test_approx_meter_counts_are_within_tolerance_at_high_cardinality(spark):
    readings_df = spark.range(300_000).select(
        (col("id") % 100_000).cast("string").alias("meter_id"),
        date_add(lit(on("2013-07-01")), (col("id") % 2).cast("int")).alias(
            "reading_date_time"
        ),
        lit("INT").alias("reading_type"),
    )
    estimates = [row[-1] for row in rows_of(estimate_distinct_meters(readings_df))]
    assert estimates == pytest.approx([50_000, 50_000, 100_000, 100_000], rel=0.03)


def test_approx_percentiles_are_exact_for_small_input(spark, awkward_dir):
    reference_sql = """
        WITH daily AS (
            SELECT meter_id, reading_date_time::DATE AS ds, round(sum(reading_value), 6) AS kwh
            FROM readings WHERE reading_type = 'INT' AND reading_value IS NOT NULL GROUP BY ALL
        )
        SELECT year(ds)::INT AS year, month(ds)::INT AS month, unnest([10, 50, 90, 99]) AS percent,
               count(*) AS n_meter_days, unnest(quantile_disc(kwh, [0.1, 0.5, 0.9, 0.99])) AS approx_kwh
        FROM daily GROUP BY 1, 2
    """
    assert_tables_equal(
        reports.approx_daily_usage_quantiles(spark, awkward_dir),
        run_sql(awkward_dir, reference_sql),
    )


def test_approx_percentiles_have_bounded_rank_error_for_large_input(spark):
    daily_df = spark.range(200_000, numPartitions=40).select(
        lit(on("2013-07-01")).alias("ds"),
        (col("id") * 7919 % 200_000).cast("double").alias("consumption"),
    )
    estimates = [
        row[-1] for row in rows_of(estimate_monthly_quantiles(daily_df, [10, 50, 99]))
    ]
    assert estimates == pytest.approx([20_000, 100_000, 198_000], abs=400)
