"""Tests for the JSON responses to API requests."""

import json

import pytest

from meterlake.operators import requests as answering
from meterlake.plans import requests
from meterlake.sources.results import write_responses
from tests.builders import (
    at,
    make_error_read,
    make_df,
    read_json_lines,
    on,
    read,
    write_tables,
)


def make_request(
    request_id,
    route,
    meter="7",
    grain=None,
    year=None,
    start=None,
    end=None,
    outliers=None,
    code=None,
):
    return request_id, route, meter, grain, year, start, end, outliers, code


def read_response_bodies(response_dir) -> dict:
    return {
        record["request_id"]: record["body"]
        for record in read_json_lines(response_dir / "answers")
    }


def read_reject_reasons(response_dir) -> dict:
    return {
        record["request_id"]: record["reject_reason"]
        for record in read_json_lines(response_dir / "invalid")
    }


def test_consumption_response_is_sorted_array_of_rows(spark, tmp_path):
    reads = [
        read("7", "2013-12-30", 1.0),
        read("7", "2013-10-02", None),
        read("7", "2013-01-02", 2.0),
    ]
    api_requests = [
        *[
            make_request(n, "consumption", "7", grain, "2013")
            for n, grain in enumerate(["hourly", "weekly", "monthly"])
        ],
        make_request(3, "consumption", "7' OR '1'='1", "daily", "2013"),
        make_request(4, "consumption", "7", "daily", "last"),
    ]
    data_dir = write_tables(tmp_path, readings=reads, api_requests=api_requests)
    requests.answer_consumption_requests(spark, data_dir, str(tmp_path))
    assert read_response_bodies(tmp_path / "requests" / "consumption") == {
        0: [["7", "20130102", 2.0], ["7", "20131002", None], ["7", "20131230", 1.0]],
        1: [["7", 2013, 1, 3.0], ["7", 2013, 40, None]],
        2: [["7", 2013, 1, 2.0], ["7", 2013, 10, None], ["7", 2013, 12, 1.0]],
        3: [],
    }
    assert read_reject_reasons(tmp_path / "requests" / "consumption") == {4: "bad_year"}


def test_anomaly_response_is_column_oriented(spark, tmp_path):
    run_date = on("2014-01-01")
    bands = [
        ("7", on("2013-01-07"), 10.0, 3.0, 8.0, run_date),
        ("7", on("2013-01-02"), None, 3.0, 9.0, run_date),
    ]
    api_requests = [
        make_request(0, "anomaly", start="2013-01-01", end="2013-12-31", outliers="0"),
        make_request(1, "anomaly", start="2013-01-01", end="2013-01-07", outliers="1"),
        make_request(2, "anomaly", start="2013-01-01", end="soon", outliers="1"),
    ]
    data_dir = write_tables(tmp_path, band_history=bands, api_requests=api_requests)
    requests.answer_anomaly_requests(spark, data_dir, str(tmp_path))
    responses = read_response_bodies(tmp_path / "requests" / "anomaly")
    assert responses[0] == {
        "meter_id": {"0": "7", "1": "7"},
        "ds": {"0": "2013-01-02", "1": "2013-01-07"},
        "consumption": {"0": None, "1": 10.0},
        "yhat_lower": {"0": 3.0, "1": 3.0},
        "yhat_upper": {"0": 9.0, "1": 8.0},
        "anomaly": {"0": 0, "1": 1},
        "importance": {"0": 0.0, "1": 0.2},
    }
    assert responses[1] == dict.fromkeys(responses[0], {})
    assert read_reject_reasons(tmp_path / "requests" / "anomaly") == {2: "bad_end"}


def test_large_outage_response_is_paginated_in_order(spark, tmp_path):
    reads = [
        make_error_read("7", "2013-01-03 10:00:00.25"),
        *[make_error_read("7", "2013-01-03 09:30")] * 6,
    ]
    period = {"start": "2013-01-03 09:30:00", "end": "2013-01-04 00:00:00"}
    api_requests = [
        make_request(0, "outage", **period),
        make_request(1, "outage", code="E2", **period),
    ]
    tables = [
        ("api_requests", api_requests),
        ("readings", reads),
        ("meter_geo", [("7", 40.5, None)]),
    ]
    write_responses(
        answering.build_outage_responses(
            *[make_df(spark, *table) for table in tables], page_rows=3
        ),
        str(tmp_path),
    )
    pages = sorted(
        read_json_lines(tmp_path / "answers"),
        key=lambda page: (page["request_id"], page["page"]),
    )
    assert [
        (page["request_id"], page["page"], page["pages"], len(page["body"]["Items"]))
        for page in pages
    ] == [
        (0, 1, 3, 3),
        (0, 2, 3, 3),
        (0, 3, 3, 1),
        (1, 1, 1, 0),
    ]
    assert pages[2]["body"]["Items"] == [
        {
            "meter_id": "7",
            "reading_date_time": "2013-01-03 10:00:00.250",
            "date_str": "20130103",
            "error_value": "E1",
            "lat": 40.5,
            "long": None,
        }
    ]


def test_forecast_uses_only_requested_history_and_starts_after_its_last_hour(
    spark, tmp_path
):
    def make_hourly_reads(
        meter: str, start: str, n_hours: int, scale: float = 1.0
    ) -> list[tuple]:
        return [
            read(meter, at(start, hours=n), scale * (1 + n % 24 + n % 5))
            for n in range(n_hours)
        ]

    # Meters 7 and 8 have identical reads only on 29 and 30 September.
    reads = [
        *make_hourly_reads("7", "2013-09-29", 48),
        *make_hourly_reads("8", "2013-09-29", 48),
    ]
    reads += [
        *make_hourly_reads("8", "2013-09-01", 28 * 24, 50.0),
        *make_hourly_reads("8", "2013-10-01", 48, 9.0),
    ]
    api_requests = [
        *[
            make_request(n, "forecast", meter, start="2013-09-29", end="2013-10-01")
            for n, meter in enumerate("778")
        ],
        make_request(3, "forecast", "7", start="0001-01-01", end="9999-12-31"),
        make_request(4, "forecast", "7", start="2013-10-01", end="2013-10-03"),
        make_request(5, "forecast", "7", start="2013-01-01", end="2013-09-29"),
        make_request(6, "forecast", None, start="2013-01-01", end="2013-10-01"),
    ]
    data_dir = write_tables(tmp_path, readings=reads, api_requests=api_requests)
    forecasts_df = requests.answer_forecast_requests(spark, data_dir, str(tmp_path))
    responses = {
        n: body["consumption"]
        for n, body in read_response_bodies(tmp_path / "requests" / "forecast").items()
    }
    assert list(responses[0]) == [
        str(1380585600000 + n * 3_600_000) for n in range(168)
    ]
    assert responses[0] == responses[1] == responses[2] == responses[3]
    assert responses[4] == responses[5] == {}
    assert read_reject_reasons(tmp_path / "requests" / "forecast") == {
        6: "bad_meter_id"
    }
    assert forecasts_df.count() == 4 * 168
    assert [
        row.consumption
        for row in forecasts_df.filter("request_id = 0").sort("forecast_time").collect()
    ] == pytest.approx(list(responses[0].values()))
