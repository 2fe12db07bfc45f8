"""Tests for fitting prediction intervals and writing daily anomaly scores."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterlake.models.bands import detect
from meterlake.models.holidays import uk_holidays
from meterlake.plans.anomalies import detect_anomalies, detect_anomalies_incremental
from tests.builders import (
    at,
    list_data_files,
    make_df,
    on,
    read,
    read_text_lines,
    write_tables,
)
from tests.compare import assert_tables_equal, rows_of

END = "2014-01-01"
SPIKE_DAY = on("2013-07-10")
DIP_DAY = on("2013-12-11")


def generate_year_of_reads(meter_id: str) -> list[tuple]:
    """Generate daily readings with an upward trend, winter and weekend peaks, one spike and one dip."""
    noise = np.random.default_rng(0).normal(1, 0.02, 364)
    readings = []
    for n in range(364):
        day = on("2013-01-02", n)
        baseline = (
            (10 + n / 100)
            * (1 + 0.4 * np.cos(2 * np.pi * n / 365))
            * (1.3 if day.weekday() > 4 else 1)
        )
        readings.append(
            read(
                meter_id,
                str(day),
                float(baseline * noise[n] * {SPIKE_DAY: 1.5, DIP_DAY: 0.6}.get(day, 1)),
            )
        )
    return readings


def test_detects_injected_anomalies_within_annual_range(spark):
    scored = (
        detect(make_df(spark, "readings", generate_year_of_reads("7")), END)
        .toPandas()
        .set_index("ds")
    )
    assert (
        scored.consumption.min()
        < scored.consumption[SPIKE_DAY]
        < scored.consumption.median()
    )
    assert scored.nlargest(2, "importance").anomaly.to_dict() == {
        SPIKE_DAY: 1,
        DIP_DAY: -1,
    }
    assert 0.97 < (scored.anomaly == 0).mean() < 0.995
    assert (scored.yhat_upper - scored.yhat_lower).mean() < scored.consumption.std()


def test_detects_spikes_regardless_of_count_and_history_length(spark):
    recurring_spikes = dict.fromkeys(range(7, 364, 18), 2)
    scenarios = {
        "many": (364, recurring_spikes),
        "beside-a-huge-one": (364, recurring_spikes | {100: 1000}),
        "two-weeks": (14, {5: 10}),
        "one-week": (7, {6: 10}),
    }
    baseline = np.random.default_rng(1).normal(10, 0.1, 364).tolist()
    readings = [
        read(meter_id, at("2013-01-02", days=n), baseline[n] * factors.get(n, 1))
        for meter_id, (n_days, factors) in scenarios.items()
        for n in range(n_days)
    ]
    spikes_df = detect(make_df(spark, "readings", readings), END).where(
        "anomaly = 1 AND importance > 0.1"
    )
    expected = [
        (meter_id, on("2013-01-02", n))
        for meter_id, (_, factors) in scenarios.items()
        for n in factors
    ]
    assert rows_of(spikes_df.select("meter_id", "ds")) == sorted(expected)


def test_most_new_fleet_days_are_within_prediction_intervals(spark, fleet_dir):
    assert (
        0.93
        < (
            detect_anomalies_incremental(spark, fleet_dir).toPandas().anomaly == 0
        ).mean()
        < 0.999
    )


def test_edge_case_meters_get_finite_intervals_without_affecting_other_meters(spark):
    edge_cases = [
        read("single", timestamp, 1.0)
        for timestamp in ("2013-01-01", "2013-05-01", "2014-01-01 00:01")
    ]
    edge_cases += [
        read("two", "2013-05-01", 1.0),
        read("two", END, 900.0),
        read("two", "2013-05-03", None),
    ]
    constants = {"zero": 0.0, "constant": 4.2, "negative": -3.0, "huge": 1e12}
    for meter_id, kwh in constants.items():
        edge_cases += [read(meter_id, at("2013-03-01", days=n), kwh) for n in range(90)]
    scored_df = detect(
        make_df(spark, "readings", edge_cases + generate_year_of_reads("7")), END
    )
    assert_tables_equal(
        scored_df.where(col("meter_id") == "7"),
        detect(make_df(spark, "readings", generate_year_of_reads("7")), END),
    )
    edge_case_scores = scored_df.where(col("meter_id") != "7").toPandas()
    assert edge_case_scores.groupby("meter_id").size().to_dict() == {
        "two": 2,
        **dict.fromkeys(constants, 90),
    }
    assert np.isfinite(edge_case_scores[["yhat_lower", "yhat_upper"]]).all(axis=None)
    assert (edge_case_scores.anomaly == 0).all()


def test_fleet_fits_narrow_intervals_and_rerun_overwrites_only_its_partition(
    spark, fleet_dir, tmp_path
):
    detect_anomalies(spark, fleet_dir, str(tmp_path), "2013-12-25")
    previous_run_files = list_data_files(tmp_path)
    detect_anomalies(spark, fleet_dir, str(tmp_path))
    scored = detect_anomalies(spark, fleet_dir, str(tmp_path)).toPandas()
    assert previous_run_files < list_data_files(tmp_path)
    assert read_text_lines(tmp_path / "anomaly" / f"run_date={END}")[0].startswith(
        "meter_id,ds,"
    )
    assert not scored.duplicated(["meter_id", "ds"]).any()
    assert 0.97 < (scored.anomaly == 0).mean() < 0.99
    by_meter = scored.assign(width=scored.yhat_upper - scored.yhat_lower).groupby(
        "meter_id"
    )
    assert (by_meter.width.mean() <= 4 * by_meter.consumption.std(ddof=0)).mean() > 0.8


def test_incremental_run_adds_only_days_after_watermark(spark, tmp_path):
    readings = [
        row
        for meter_id in ("new", "known", "done")
        for row in generate_year_of_reads(meter_id)
    ]
    watermarks = {"known": on("2013-12-29"), "done": on("2013-12-31")}
    history = [
        (meter_id, day, 1.0, 0.0, 2.0, on(END)) for meter_id, day in watermarks.items()
    ]
    data_dir = write_tables(tmp_path / "data", readings=readings, band_history=history)
    detect_anomalies_incremental(spark, data_dir, str(tmp_path / "out"))
    incremental_df = detect_anomalies_incremental(
        spark, data_dir, str(tmp_path / "out")
    )
    assert rows_of(incremental_df.groupBy("meter_id", "new_meter").count()) == [
        ("known", False, 2),
        ("new", True, 364),
    ]
    expected_df = detect_anomalies(spark, data_dir).join(
        incremental_df, ["meter_id", "ds"], "left_semi"
    )
    assert_tables_equal(incremental_df.drop("new_meter"), expected_df)


@pytest.mark.parametrize(
    ("year", "days"),
    [
        (2012, "01-01 01-02 04-06 04-09 05-07 06-04 06-05 08-27 12-25 12-26"),
        (2013, "01-01 03-29 04-01 05-06 05-27 08-26 12-25 12-26"),
        (2021, "01-01 04-02 04-05 05-03 05-31 08-30 12-25 12-26 12-27 12-28"),
    ],
)
def test_bank_holidays(year, days):
    assert [
        f"{day:%m-%d}" for day in uk_holidays(date(year, 1, 1), date(year, 12, 31))
    ] == days.split()
