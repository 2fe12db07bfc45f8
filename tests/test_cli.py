"""Tests for the command-line interface."""

import pytest

from meterlake import cli
from meterlake.operators.layouts import MIXED_VALUE
from tests.builders import on, write_files, write_tables
from tests.compare import rows_of


def test_runs_job_with_options_and_saves_result(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_tables(
        tmp_path,
        band_history=[("7", on("2013-01-07"), 10.0, 3.0, 8.0, on("2014-01-01"))],
    )
    cli.main(
        [
            "anomaly_summary",
            "--data-dir",
            data_dir,
            "--price",
            '{"rate": 0.5}',
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == [
        ("7", 2013, 1, 1, 10.0, 5.0)
    ]


def test_pipeline_runs_end_to_end_in_one_lake_directory(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    daily_kwh = {on("2013-10-03", n): 60 if n == 50 else 10 + n % 3 for n in range(90)}
    readings_csv = "".join(
        f"7;1.8.0;{day:%Y%m%d}00240000;{kwh};;INT\n" for day, kwh in daily_kwh.items()
    )
    weather_csv = (
        "time,temperature,apparenttemperature,humidity\n2013-11-22 10:00:00,-4,-9,0.5\n"
    )
    write_files(tmp_path, {"landing/a.csv": readings_csv, "weather/a.csv": weather_csv})
    for command in (
        "run_daily_ingest --landing-dir {0}/landing --lake-dir {0}/lake",
        "load_weather_files --weather-dir {0}/weather --out-dir {0}/lake",
        "run_models --data-dir {0}/lake --out-dir {0}/lake",
        "anomalies_with_weather --data-dir {0}/lake --save {0}/days",
        "forecast_cost_change --data-dir {0}/lake --save {0}/change",
    ):
        cli.main([arg.format(tmp_path) for arg in command.split()])
    anomalies_df = spark.read.parquet(str(tmp_path / "days")).select(
        "ds", "anomaly", "temperature"
    )
    assert rows_of(anomalies_df) == [(on("2013-11-22"), 1, -4.0)]
    assert 0 < spark.read.parquet(str(tmp_path / "change")).first().cost_change < 0.5


def test_layout_option_is_resolved_by_name():
    command = "load_landing_files --landing-dir in --lake-dir lake --load-id 1 --layout".split()
    assert (
        cli.build_parser().parse_args([*command, "mixed_value"]).layout is MIXED_VALUE
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*command, "unheard_of"])


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "-dir" in capsys.readouterr().out
