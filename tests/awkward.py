"""Small input tables covering boundary and edge cases. All IDs, names, addresses and malformed lines are synthetic."""

import json
import random

from tests.builders import at, make_error_read, on, read

EDGE_CASE_IDS = [
    "",
    " 7 ",
    "a'b",
    'q"x',
    "two\nlines",
    "semi;colon,comma",
    "é",
    "\U0001f600",
    "～",
]
METERS = ["1", "10", "2", *EDGE_CASE_IDS]

# Year and month boundaries, the bounds of the default ranges, and the hours skipped or repeated by DST transitions.
BOUNDARY_TIMESTAMPS = [
    "2011-12-31 23:59:59",
    "2012-01-01 00:00:00",
    "2012-02-29 12:00:00",
    "2012-12-31 08:00:00",
    "2013-01-01 00:00:00",
    "2013-01-01 00:00:00.000001",
    "2013-01-06 23:30:00",
    "2013-03-31 01:30:00",
    "2013-05-31 23:59:59",
    "2013-06-01 00:00:00",
    "2013-07-31 10:00:00",
    "2013-08-01 10:00:00",
    "2013-10-27 01:30:00",
    "2013-11-05 23:59:59",
    "2013-11-06 00:00:00",
    "2013-12-01 07:59:59",
    "2013-12-01 08:00:00",
    "2013-12-01 23:45:00",
    "2013-12-02 00:00:00",
    "2013-12-04 00:00:00",
    "2013-12-04 00:30:00",
    "2013-12-17 23:00:00",
    "2013-12-18 00:00:00",
    "2013-12-25 00:00:00",
    "2013-12-30 06:00:00",
    "2013-12-31 00:00:00",
    "2013-12-31 23:59:59.999999",
    "2014-01-01 00:00:00",
    "2014-01-01 00:00:01",
    "2014-01-11 07:59:59",
    "2014-01-11 08:00:00",
]


def _build_readings() -> list[tuple]:
    pick = random.Random(1).choice
    random_rows = [
        read(
            pick(METERS),
            pick(BOUNDARY_TIMESTAMPS),
            pick([None, 0.0, -0.5, 0.25, 1.0, 2.5, 7.125]),
            pick(
                ["INT"] * 6
                + ["ERR"] * 3
                + ["AGG"] * 2
                + ["int", "", "007", "a/b=c", "X" * 33]
            ),
            pick(["1.8.0"] * 4 + ["3.8.0", "", None, "9" * 33]),
            pick([None, None, "E1", "e1", "E2", "", "E" * 16, "E" * 17]),
            pick(["2013-06-02", "2013-12-31", "2013-12-31", "2014-01-01", None]),
        )
        for _ in range(900)
    ]
    return [
        *random_rows,
        *random_rows[:60],
        read("all-null", "2013-07-31 10:00", None),
        read("all-null", "2013-08-01 10:00", None),
        read("equal-halves", "2013-07-31 10:00", 0.1),
        read("equal-halves", "2013-07-31 11:00", 0.2),
        read("equal-halves", "2013-08-01 10:00", 0.3),
        read("zero", "2013-12-04", 0.0),
        read("late-start", "2013-12-20 05:00", 1.5),
        read("untouched", "2013-09-10", 4.0),
        *[read("hourly", at("2013-03-31", hours=n), float(n % 5)) for n in range(60)],
        *[read("idle", at("2013-04-02", hours=n), 0.0) for n in range(24)],
        read("ID", "2013-12-10", 4.0),
        *[
            read("dial", at("2013-12-05", hours=6 * n), total, "AGG")
            for n, total in enumerate([10.0, 12.0, 13.0, 1.0])
        ],
        read("dial", "2013-12-09 12:00", 9.0, "AGG"),
        *[read("dial", at("2013-12-04 21:00", hours=3 * n), 1.0) for n in range(12)],
        *[
            make_error_read(
                "chain",
                at("2013-11-30 23:00", minutes=30 * n),
                pick(["E1", "E2", None]),
            )
            for n in range(60)
        ],
        make_error_read("chain", "2013-12-25 00:00"),
        make_error_read("chain", "2013-12-25 00:30:00.000001"),
        make_error_read("chain", "2013-12-31 10:00"),
        make_error_read("chain", "2013-12-31 11:00"),
        make_error_read("chain", "2013-12-31 10:30", loaded="2013-11-01"),
        *[
            make_error_read("many-codes", "2013-07-31 10:00", f"C{n}")
            for n in range(260)
        ],
    ]


LANDING_TIMES = [
    "2013050616242424",
    "2013123000240000",
    "2013033101243000",
    " 2014010923245959 ",
    "2014010900240000",
    "2013022900240000",
    "2014010924240000",
    "2014010900240060",
    "2014010900250000",
    "20140109000000",
    "0000010100240000",
    "",
]
NUMERIC_STRINGS = [
    "1",
    "-0.5",
    " 2.25 ",
    "007",
    "",
    "Null",
    "NaN",
    "1e3",
    ".5",
    "5.",
    "+1",
    "E1",
    "\t1",
    "١",
]


def _build_landing_reads() -> list[tuple]:
    pick = random.Random(2).choice
    files = [
        ("a.csv", at("2014-01-09")),
        ("in box/b%20=.csv", at("2014-01-12")),
        ("", at("2014-01-15")),
    ]
    rows = [
        (
            pick([*METERS, None, "  "]),
            pick(["1.8.0", " 1.8.0", "", None]),
            pick([*LANDING_TIMES, *LANDING_TIMES[:5], None, "2014010900240000\n"]),
            pick([*NUMERIC_STRINGS, None, "0,5", "1\n"]),
            pick([None, "", " E2 "]),
            pick(["INT", "INT", "INT ", "AGG", "ERR", "int", None]),
            *pick(files),
        )
        for _ in range(400)
    ]
    header = (
        "meter_id",
        "obis_code",
        "reading_time",
        "reading_value",
        "error_code",
        "reading_type",
        *files[0],
    )
    return [header, *rows, *rows[:30], (None,) * 6 + files[1]]


def _build_feed_lines() -> list[tuple]:
    pick = random.Random(3).choice
    times = [
        "2013-12-30 00:30:00.0000000",
        " 2013-03-31 01:29:59",
        "2013-02-30 00:00:00",
        "2013-01-01",
    ]
    times += [
        "2013-1-1 0:0:0",
        "2013-01-01 24:00:00",
        "2013-01-01T10:00:00",
        "2013-01-01 23:59:59 and more",
    ]

    def make_long_line() -> str:
        fields = [
            pick(["H1", " H2", ""]),
            pick(["Std", "ToU ", "std", ""]),
            pick(times),
            pick(NUMERIC_STRINGS),
            "S",
            "G ",
        ]
        return ",".join(fields[: pick([1, 3, 4, 6, 6, 6])])

    def make_short_line() -> str:
        return ",".join(
            [pick(["H1", '"H3"', ""]), pick(times), pick(NUMERIC_STRINGS)][
                : pick([2, 3, 3])
            ]
        )

    def make_export_line() -> str:
        fields = [
            pick(["1", " 2 ", ""]),
            "P",
            "R",
            "Q",
            pick(LANDING_TIMES),
            pick(NUMERIC_STRINGS),
            pick(["1.8.0", ""]),
        ]
        return ";".join([*fields, *"abcdef"][: pick([4, 5, 6, 12, 12, 13])])

    files = [
        ("household", "Id, StdOrTou ,Time,KWh,Segment,Group", make_long_line),
        ("household", "id,time,kwh,,ID", make_short_line),
        ("household", "", make_short_line),
        ("household", None, make_short_line),
        (
            "export",
            "Meter;Point;Type;Quality;Time;Value;Obis;A;B;C;D;E",
            make_export_line,
        ),
        ("export", None, make_export_line),
        ("other", "count", lambda: pick(["1", "-2", ""])),
    ]
    rows = []
    for file_id, (feed, header, make_line) in enumerate(files, start=-1):
        if header is not None:
            rows += [(file_id, 1, feed, header), (file_id, 70, feed, header)]
        rows += [
            (file_id, line_no, feed, make_line())
            for line_no in [*range(2, 60), 65, 100_001, 100_002, 10**12]
        ]
        rows.append((file_id, 71, feed, ""))
    return rows


def _build_headend_lines() -> list[tuple]:
    pick = random.Random(9).choice

    def make_line() -> str:
        fields = [
            pick(["1", " 2 ", ""]),
            pick(["R1", ""]),
            pick(LANDING_TIMES),
            pick([*NUMERIC_STRINGS, '"12', '"1"']),
        ]
        return "|".join(
            [*fields, pick(["INT", "ERR ", "AGG", "int"]), *"abcdefg"][
                : pick([0, 4, 5, 12, 12, 12])
            ]
        )

    return [
        (file_id, line_no, make_line())
        for file_id in (-1, 2)
        for line_no in [*range(file_id + 2, 120), 125, 10**12]
    ]


def _build_flow_files() -> list[tuple]:
    day_records = "".join(f"27B|A|{n}.5|\n" for n in range(50))
    contents = [
        f"ZHV|1|D0275001|\n25B|1|AI|\n26B|20130331|\n{day_records}26B|20130401|\n27B|A|9|\n27B|M||\n27B|A|3|\nZPT|\n",
        "ZHV|d0275|2|\r\n25B|1|RI|\r\n26B|20130331|\r\n27B|A|1\r\n25B|1|ri|\r\n26B|20130331|\r\n27B|A|2|\r\nZPT",
        "ZHV|1|D0275|\n25B|2|AI|\n26B|20130101|\n27B|A|1|\n27B|A|2|",
        "ZHV|1|D0275|\n25B|2|AI|\n26B|20130101|\n27B|A|1|\n27B|A|2|",
        "ZHV|1|D0275|\n25B|2|AI|\n26B|20130101|\n27B|A|7|\n99X|note|\n27B|A|8|\nZPT|\n",
        "ZHV|1|D0275|\n25B|3|AI|\n26B|20130101|\n25B|4|AI|\n27B|A|1|\nZPT|\n",
        "ZHV|1|D0275|\n26B|20130101|\n27B|A|1|\nZPT|\n",
        "ZHV|1|D0275|\n26B|20130101|\n25B||AI|\n26B|20130102|\n27B|A| 1;x|\nZPT|\n",
        "ZHV|1|D0275|\n25B|5|AI|\n26B|20130101|\n27B|A|1|\n26B|20130230|\nZPT|\n",
        "ZHV|1|D0275|\n25B|6\n26B|20130101|\n27B|A\n27B|A|4|\nZPT|\n",
        "ZHV|1|D0275|\n25B|7|AI|\n26B|20130101|\n27B|A|1|\nZPT|\n\n",
        "ZHV|D0010|D0275|\n25B|8|AI|\n26B|20130101|\n27B|A|1|\nZPTX|\n",
        "ZHV|1|D0010002|\n026\n028|K|\n029|01|20130331013000|5.5|\n029|02|20130101242400||\nZPT|\n",
        "ZHV|1|D0010002|\n026\n028|K|\n029|01|20130331013000|5.5|\n029|02|20130101162424||\nZPT|\n",
        "ZHV|1|D0010002|\n026|1|\n028|K|\n026|2|\n029|01|20130101000000|1|\nZPT|\n",
        "ZHV|1|D0010002|\n026|1|\n028|K|\n029|01|20130101000000\nZPT|\n",
        "ZHV|1|D0010002|\n026|1|\n028|K|\n029|01|20130101000000|1|\n27B|A|1|\nZPT|\n",
        "ZHV|1|D9999|\n25B|1|AI|\nZPT|\n",
        "ZHV|1|D0275|\nZPT|\n",
        "ZPT|D0275",
        "\n",
        "\n\n\n",
        "",
        "",
    ]
    arrival_dates = ["2014-01-15", "2014-01-09", "2014-01-12", "2014-01-12"]
    return [
        (n, f"flow-{n % 9}.txt", at(arrival_dates[n % 4]), content)
        for n, content in enumerate(contents)
    ]


def _build_weather() -> list[tuple]:
    pick = random.Random(4).choice
    values = [None, -3.5, 0.0, 4.25, 4.25, 18.0]
    fixed_fields = (1.0, 90, None, 1000.5, 2.0, None, 'a "b"', "Wet, misty")
    rows = [
        (
            at(pick(BOUNDARY_TIMESTAMPS[:-4])),
            pick(values),
            pick(values),
            pick([None, 0.5, 0.75]),
            *fixed_fields,
        )
        for _ in range(50)
    ]
    rows += [
        (at("2013-09-10 03:20"), None, None, None, *fixed_fields),
        (at("2014-01-07 23:59"), 1, 2, 1, *fixed_fields),
    ]
    return [*rows, *rows[:5]]


def _build_bands() -> list[tuple]:
    pick = random.Random(5).choice
    values = [None, -1.0, 0.0, 2.0, 4.0, 8.0, 10.0]
    meters = [*METERS, "all-null", "equal-halves", "chain"]
    rows = [
        (
            pick(meters),
            at(pick(BOUNDARY_TIMESTAMPS)).date(),
            pick(values),
            pick(values),
            pick(values),
            on("2013-12-25", pick([0, 7])),
        )
        for _ in range(700)
    ]
    return [*rows, *rows[:40]]


def _build_forecasts() -> list[tuple]:
    pick = random.Random(6).choice
    start_times = [
        "2012-12-31",
        "2013-03-31 01:30",
        "2013-12-04",
        "2013-12-04 12:00:00.25",
    ]
    values = [None, 0.0, 1e-7, 1.0, 2.5]
    rows = [
        (
            pick([*METERS, "zero"]),
            at(pick(start_times)),
            at(pick(BOUNDARY_TIMESTAMPS)),
            pick(values),
        )
        for _ in range(500)
    ]
    return [*rows, *rows[:30], ("only-null", at("2013-11-20"), at("2013-11-20"), None)]


def _build_responses() -> list[tuple]:
    def make_body(values: list, quantile: str = "0.9") -> str:
        return json.dumps({"quantiles": {"0.5": [1], quantile: values}})

    week_values = [n / 4 for n in range(168)]
    valid_bodies = [
        make_body(week_values),
        make_body([None, 1e-7, *range(166)]),
        f" \n{make_body(week_values)}\n",
    ]
    invalid_bodies = [
        None,
        "",
        '{"error": "series too short"}',
        make_body(week_values)[:-1],
        make_body(week_values) + " x",
        make_body(week_values) + "]",
        make_body(week_values).replace('"', "'"),
        f"[{make_body(week_values)}]",
        make_body(week_values[1:]),
        make_body([*week_values, 1]),
        make_body(week_values, "0.90"),
        *[
            make_body([invalid_value, *week_values[1:]])
            for invalid_value in ("1", "NaN", True, [1])
        ],
    ]
    responses = [
        ("1", "2013-12-04", body) for body in valid_bodies[:2] + invalid_bodies
    ]
    responses += [(meter, "2013-03-31", valid_bodies[2]) for meter in EDGE_CASE_IDS]
    responses += [("2", "2013-12-04", body) for body in invalid_bodies]
    return [
        (n, meter, at(start), body) for n, (meter, start, body) in enumerate(responses)
    ]


def _build_requests() -> list[tuple]:
    pick = random.Random(7).choice
    meters = [*METERS, "all-null", "7", "1' OR '1'='1", None]
    days = ["0001-01-01", "2013-06-01", "2013-12-04", "2013-12-31", "9999-12-31"]
    days += ["2013-02-30", "2013-6-1", "soon", None]
    times = [
        "0001-01-01 00:00:00",
        "2013-12-04 00:00:00",
        "2013-12-04 00:30:00",
        "9999-12-31 23:59:59",
    ]
    times += ["2013-12-04", "2013-12-04 24:00:00", None]
    rows = []
    for route, count, range_bounds in (
        ("consumption", 120, days),
        ("anomaly", 200, days),
        ("outage", 60, times),
    ):
        rows += [
            (
                route,
                pick(meters),
                pick(["daily", "weekly", "monthly", "Weekly", "", None]),
                pick(["2013", "2013", "2012", "1999", "13", " 2013", "2013\n", None]),
                pick(range_bounds),
                pick(range_bounds),
                pick(["1", "0", " 1", "", None]),
                pick([None, "", "E1", "e1"]),
            )
            for _ in range(count)
        ]
    rows += [
        ("forecast", pick(meters), None, None, pick(days), pick(days), None, None)
        for _ in range(80)
    ]
    return [(n, *row) for n, row in enumerate(rows)]


def _build_addresses() -> list[tuple]:
    pick = random.Random(8).choice
    counts = [None, 0, 34, 35, 2**31 - 1]
    rows = [
        (
            pick([*METERS, "ID", "id", "unheard", None]),
            pick([None, 50.123456789012]),
            -1.5,
            pick(["1", None]),
            pick(["High St", 'The "Row", East', None]),
            pick(["North", None]),
            pick(["Aton", "aton", "Bton", "", None]),
            "Shire",
            pick(["QA", None]),
            "Land",
            "XV",
            "XVM",
            "00701",
            n,
            pick(counts),
            pick(counts),
            pick(counts),
        )
        for n in range(30)
    ]
    return [*rows, *rows[:4]]


def _build_customer_lines() -> list[tuple]:
    lines = [
        "c1;Zoë d'Arc;00701;Aton;QA;1 Row;555;1",
        "c1;Zoë d'Arc;00701;Aton;QA;1 Row;555;1",
        " c1 ;Zoë;00701;Aton;QA;2 Row;; 10 ;50.5;-1.25",
        'C1;"Bo";;Aton;QA;3 Row;555;1;north;1e1',
        ";Nobody;1;Aton;QA;4 Row;555;2",
        "c2;Al;1;Aton;QA;5 Row;555;",
        "c3;Al;1;Aton;QA;5 Row;555;2;50.5",
        "c4;Al;1;Aton;QA;5 Row;555",
        "c5;Al;1;Aton;QA;5 Row;555;all-null",
        "",
    ]
    return [
        (path, 2 * n + 1, line)
        for path in ("a/b/x.csv", "a/é.csv")
        for n, line in enumerate(lines)
    ]


def _build_geo() -> list[tuple]:
    coordinates = [
        (50.0, -1.0),
        (50.001, -1.0),
        (-0.001, 179.9999),
        (90.0, -180.0),
        (0.1 + 0.2, 1e-9),
    ]
    rows = [
        (meter, *coordinates[n % 5])
        for n, meter in enumerate([*METERS, "chain", "many-codes"])
    ]
    return [
        *rows,
        *rows[:3],
        ("1", 49.0, None),
        ("1", 999.0, 0.0),
        ("10", 50.001, -2.0),
        ("many-codes", None, None),
    ]


TABLES = {
    "readings": _build_readings(),
    "landing_reads": _build_landing_reads(),
    "feed_lines": _build_feed_lines(),
    "headend_lines": _build_headend_lines(),
    "flow_files": _build_flow_files(),
    "weather_hourly": _build_weather(),
    "meter_geo": _build_geo(),
    "site_addresses": _build_addresses(),
    "customer_lines": _build_customer_lines(),
    "band_history": _build_bands(),
    "forecast_history": _build_forecasts(),
    "model_responses": _build_responses(),
    "api_requests": _build_requests(),
}
