"""Tests for text file ingestion. All names, addresses and malformed lines are synthetic."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from meterlake.operators.discovery import merge_layouts
from meterlake.operators.layouts import MIXED_VALUE, Field, Layout, normalize_household
from meterlake.plans import ingest, outages, warehouse
from meterlake.sources.lake import Lake
from meterlake.sources.text_files import read_lines
from meterlake.sources.warehouse import Warehouse
from tests.builders import at, make_df, on, write_files
from tests.compare import rows_of

READ_COLUMNS = [
    "meter_id",
    "obis_code",
    "reading_date_time",
    "reading_value",
    "error_value",
    "reading_type",
]


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    files = {
        "long.txt": "\n".join(map(str, range(1, 2001))),
        "deep/er/short.txt": "1\r\n2\r\n",
        "tiny.txt": "1",
    }
    lines_df = read_lines(spark, write_files(tmp_path, files))
    # Simulate the split boundaries moving when fewer cores are available, e.g. after losing an executor.
    settings({"spark.sql.files.maxPartitionBytes": "1100"})
    assert lines_df.count() == 2003
    assert lines_df.filter(col("line") != col("line_no").cast("string")).isEmpty()


def test_landing_rows_are_either_clean_or_quarantined(spark, tmp_path):
    lines = [
        "meter_id;obis_code;reading_time;reading_value;error_code;reading_type",
        " 7 ;1.8.0;2013123016242424; 0.5 ;;INT",
        "7;;2014010100240000;E110;;ERR;surplus",
        ";1.8.0;2014010100240000;1;;INT",
        '7;1.8.0;2014010100240000;1;;int;surplus; "fields"',
        "7;1.8.0",
    ]
    landing_dir = write_files(tmp_path / "in", {"a.csv": "\n".join(lines)})
    lake_dir = str(tmp_path / "lake")
    ingest.load_landing_files(spark, landing_dir, lake_dir, "monday")
    clean_df = ingest.load_landing_files(spark, landing_dir, lake_dir, "monday")
    assert rows_of(clean_df.select(*READ_COLUMNS, "year", "week_of_year")) == [
        ("7", None, at("2014-01-01"), None, "E110", "ERR", 2014, 1),
        ("7", "1.8.0", at("2013-12-30 16:24:24"), 0.5, None, "INT", 2013, 1),
    ]
    lake = Lake(spark, lake_dir)
    assert rows_of(
        lake.quarantine.read().select("line_no", "line", "reject_reason")
    ) == [
        (1, lines[0], "bad_time"),
        (4, lines[3], "no_meter"),
        (5, lines[4], "bad_type"),
        (6, lines[5], "bad_time"),
    ]
    assert rows_of(lake.load_dates.read()) == [
        (on("2013-12-30"), "monday"),
        (on("2014-01-01"), "monday"),
    ]


def test_line_numbering_does_not_checkpoint_line_contents(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    text = "\n".join(sha256(bytes(n)).hexdigest() for n in range(2000))
    assert read_lines(spark, write_files(tmp_path, {"a.txt": text})).count() == 2000
    assert (
        sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < len(text) / 20
    )


def test_unmatched_quote_is_literal_and_backfill_uses_given_load_date(spark, tmp_path):
    lines = [
        'm1;1.8.0;2013050616242424;"12;;INT',
        '"m2";;2013050616242424;"a;""b""";;INT',
    ]
    landing_dir = write_files(tmp_path / "in", {"a.csv": "\n".join(lines)})
    clean_df = ingest.load_landing_files(
        spark, landing_dir, str(tmp_path / "lake"), "old", load_date="2013-05-07"
    )
    assert rows_of(clean_df.select("meter_id", "error_value", "load_date")) == [
        ('"m2"', 'a;"b"', on("2013-05-07")),
        ("m1", '"12', on("2013-05-07")),
    ]


def test_lines_without_header_are_rejected_rather_than_dropped(spark):
    lines_df = make_df(
        spark, "customer_lines", [("a.csv", 2, "H1,2013-01-01 00:30:00,0.25")]
    )
    assert rows_of(normalize_household(lines_df).select("reject_reason")) == [
        ("no_header",)
    ]


def test_mixed_field_is_split_into_value_and_error_code(spark, tmp_path):
    lines = "7|R1|2014010100241500|12.5|AGG|x|y\n7|R1|2014010100243000|E3|ERR|x|y"
    landing_dir = write_files(tmp_path / "in", {"a": lines})
    clean_df = ingest.load_landing_files(
        spark, landing_dir, str(tmp_path / "lake"), "first", MIXED_VALUE
    )
    assert rows_of(clean_df.select("minute", "reading_value", "error_value")) == [
        (15, 12.5, None),
        (30, None, "E3"),
    ]


def test_both_household_layouts_normalize_to_same_reading(spark, tmp_path):
    files = {
        "long.csv": "Id,STDorTOU,Time,KWh,Segment,Group\nH1,Std,2013-01-01 00:30:00.0000000, 0.25 ,A,B\nH1,Std,soon,1",
        "short.csv": "id,time,kwh\nH1,2013-01-01 00:30:00,0.25\n",
    }
    clean_df = ingest.load_household_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "lake"), "first"
    )
    assert (
        rows_of(clean_df.select(*READ_COLUMNS, "line_no"))
        == [("H1", "", at("2013-01-01 00:30"), 0.25, None, "INT", 2)] * 2
    )
    quarantine_df = Lake(spark, str(tmp_path / "lake")).quarantine.read()
    assert rows_of(quarantine_df.select("line_no", "line")) == [(3, "H1,Std,soon,1")]


def test_custom_layout_loads_new_file_format(spark, tmp_path):
    fields = (
        Field(3, "meter_id"),
        Field(1, "reading_date_time", "clock_time"),
        Field(2, "reading_value", "number"),
    )
    landing_dir = write_files(
        tmp_path / "in", {"a.tsv": "time\ttotal\tmeter\n2013-01-01 10:00:00\t8.5\tM1\n"}
    )
    layout = Layout("\t", fields, {"reading_type": "AGG"})
    clean_df = ingest.load_export_files(
        spark, landing_dir, str(tmp_path / "lake"), "first", layout
    )
    assert rows_of(clean_df.select(READ_COLUMNS)) == [
        ("M1", None, at("2013-01-01 10:00"), 8.5, None, "AGG")
    ]


@pytest.mark.parametrize(
    "arguments", [(0, "meter_id"), (1, "meter"), (1, "meter_id", "integer")]
)
def test_invalid_field_definition_raises(arguments):
    with pytest.raises(ValueError):
        Field(*arguments)


def test_files_with_different_layouts_are_merged_by_column_name(spark):
    files = {1: ["Id, KWh", "7,0.5", "Id, KWh", "H8,Null"], 2: ["kwh,note,id", "2,,9"]}
    lines = [
        (file_id, n, "household", line)
        for file_id, body in files.items()
        for n, line in enumerate(body, 1)
    ]
    merged_df = merge_layouts(make_df(spark, "feed_lines", lines)).orderBy(
        "file_id", "line_no"
    )
    assert [(row.numbers, row.texts) for row in merged_df.collect()] == [
        ({"id": 7.0, "kwh": 0.5}, {}),
        ({}, {"id": "H8", "kwh": "Null"}),
        ({"id": 9.0, "kwh": 2.0}, {}),
    ]


def test_weather_files_load_with_any_column_order(spark, tmp_path):
    files = {
        "a.csv": 'summary,time,temperature,apparentTemperature,humidity\n"Wet, misty",2013-06-01 10:20:00,10,8,0.5\n',
        "b.csv": "humidity,apparenttemperature,temperature,observed_at\n"
        ",9,20,2013-06-01 10:00:00\n1,1,1,2013-05-31 23:00:00",
    }
    hourly_df = ingest.load_weather_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path)
    )
    assert rows_of(hourly_df) == [(at("2013-06-01 10:00"), 2, 15.0, 8.5, 0.5)]


def test_weather_file_missing_required_column_raises(spark, tmp_path):
    files = {
        "good.csv": "time,temperature,apparenttemperature,humidity\n",
        "bad.csv": "time,temperature,humidity\n",
    }
    with pytest.raises(
        ValueError, match="bad.csv lacks the columns apparenttemperature"
    ):
        ingest.load_weather_files(
            spark, write_files(tmp_path / "in", files), str(tmp_path)
        )


def test_customer_import_is_idempotent_per_load_id(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"north/1/a.csv": "c1;Zoë;00701;Aton;QA;1 Row;;7;50.5;x\nc2;too;short\n"},
    )
    for load_id in ("first", "first", "second"):
        stored_df = warehouse.import_customer_files(
            spark, input_dir, str(tmp_path), load_id
        )
    assert rows_of(
        stored_df.select("load_id", "name", "zip", "phone", "lat", "lon")
    ) == [
        (load_id, "Zoë", "00701", None, 50.5, None) for load_id in ("first", "second")
    ]
    assert (
        rows_of(Warehouse(spark, str(tmp_path)).quarantined("customers").select("line"))
        == [("c2;too;short",)] * 2
    )


def test_geo_import_requires_meter_id_and_valid_coordinates(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": " 07,-90,180\n,1,1\n8,999,1\n9,north,1\n10,1\n11,NaN,1\n"},
    )
    stored_df = warehouse.import_geo_files(spark, input_dir, str(tmp_path), "first")
    assert rows_of(stored_df) == [(" 07", -90.0, 180.0, "first")]
    reason_counts_df = (
        Warehouse(spark, str(tmp_path))
        .quarantined("geo")
        .groupBy("reject_reason")
        .count()
    )
    assert rows_of(reason_counts_df) == [("bad_position", 4), ("no_meter", 1)]
    assert rows_of(
        Warehouse(spark, str(tmp_path)).quarantined("geo").select("line_no", "line")
    )[3] == (5, "10,1")


def test_repeated_address_headers_produce_no_outage_points(spark, tmp_path):
    header = ",".join(["ID", *"BCDEFGHIJKLMNOPQ"])
    address_line = '7,50.5,-1.5,1,"Row, East",N,Aton,S,QA,L,XV,XVM,00701,1,0,2,40'
    input_dir = write_files(
        tmp_path, {"a.csv": "\n".join([header, address_line, header, address_line])}
    )
    assert (
        rows_of(outages.outage_points_from_files(spark, input_dir))
        == [(50.5, -1.5, 40)] * 2
    )
