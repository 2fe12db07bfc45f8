"""Tests for decoding and converting flow files. All files, including the malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from meterlake.functions.parsing import CLOCK_TIME_FORMAT, COMPACT_TIME_FORMAT
from meterlake.operators.flows import (
    FlowSpec,
    RecordSpec,
    decode_leniently,
    decode_strictly,
)
from meterlake.plans import ingest
from tests.builders import at, make_df, read_text_lines, write_files
from tests.compare import rows_of

HALF_HOURLY_FLOW = "ZHV|0001|D0275001|\n25B|1200000000001|AI|\n26B|20130101|\n27B|A|0.5|\n27B|A|0.7|\nZPT|0001|\n"
REGISTER_FLOW = "ZHV|d0010002|2|\r\n026|9|\r\n028|K7|\r\n029|01|20130102162424|10.5|\r\n029|02|20130102162424||\r\nZPT|2|"
HEADER = "meter_id;obis_code;reading_time;reading_value;error_code;reading_type"


def make_flow_files_df(spark, *contents: str):
    return make_df(spark, "file_id bigint, content string", list(enumerate(contents)))


def make_half_hourly_flow(*body: str) -> str:
    return "\n".join(["ZHV|1|D0275|", *body, "ZPT|"])


def test_converts_flow_files_to_loadable_landing_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "a": HALF_HOURLY_FLOW,
            "sub/b": REGISTER_FLOW,
            "c": make_half_hourly_flow("99X|"),
        },
    )
    for _ in range(2):
        ingest.convert_flow_files(spark, input_dir, str(tmp_path), "monday")
    assert set(read_text_lines(tmp_path / "landing")) == {
        HEADER,
        "1200000000001;1.8.0;2013010100240000;0.5;;INT",
        "1200000000001;1.8.0;2013010100243000;0.7;;INT",
        "K701;;2013010216242424;10.5;;AGG",
        "K702;;2013010216242424;;;AGG",
    }
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_flows"))
    assert rows_of(rejected_df) == [
        (f"file:{input_dir}/c", "D0275", 2, "unknown_code", "monday")
    ]
    clean_df = ingest.load_landing_files(
        spark, str(tmp_path / "landing"), str(tmp_path / "lake"), "flows"
    )
    assert rows_of(clean_df.select("reading_value")) == [
        (None,),
        (0.5,),
        (0.7,),
        (10.5,),
    ]


def test_rejects_empty_files_and_rerun_is_idempotent_without_success_marker(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"a b": HALF_HOURLY_FLOW, "sub/empty": ""})
    ingest.convert_flow_files(spark, input_dir, str(tmp_path), "monday")
    (tmp_path / "landing" / "monday" / "_SUCCESS").unlink()
    ingest.convert_flow_files(spark, input_dir, str(tmp_path), "monday")
    assert (
        len([line for line in read_text_lines(tmp_path / "landing") if line != HEADER])
        == 2
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_flows"))
    assert rows_of(rejected_df) == [
        (f"file:{input_dir}/sub/empty", None, None, "unknown_flow", "monday")
    ]


def test_landing_files_support_clock_time_format(spark, tmp_path):
    ingest.convert_flow_files(
        spark,
        write_files(tmp_path / "in", {"a": REGISTER_FLOW}),
        str(tmp_path),
        "1",
        CLOCK_TIME_FORMAT,
    )
    assert "K701;;2013-01-02 16:24:24;10.5;;AGG" in read_text_lines(
        tmp_path / "landing"
    )


def test_malformed_file_reports_only_first_error(spark):
    valid_lines = ["25B|1|AI|", "26B|20130101|", "27B|A|1|"]
    expected_errors = {
        "ZHV|1|D9999|\nZPT|": (None, "unknown_flow"),
        make_half_hourly_flow(*valid_lines, "029|1|20130101000000|1|", "99X|"): (
            5,
            "unknown_code",
        ),
        make_half_hourly_flow(*valid_lines, "27B|A"): (5, "missing_field"),
        make_half_hourly_flow(*valid_lines, "26B|20130230|"): (5, "bad_time"),
        make_half_hourly_flow(*valid_lines, "25B|2|AI|", "27B|A|1|"): (6, "no_parent"),
        make_half_hourly_flow(*valid_lines[1:]): (3, "no_parent"),
    }
    decoded_df = decode_strictly(make_flow_files_df(spark, *expected_errors)).select(
        "file_id", "line_no", "reject_reason"
    )
    assert [row[1:] for row in rows_of(decoded_df)] == list(expected_errors.values())


def test_skipped_readings_do_not_shift_later_timestamps(spark):
    content = make_half_hourly_flow(
        "25B|1|RE|",
        "26B|20130101|",
        "27B|A|x|",
        "99X|",
        "27B|A",
        *["27B|A||"] * 46,
        "27B|A|2|",
    )
    readings_df = decode_leniently(make_flow_files_df(spark, content)).select(
        "obis_code", "reading_date_time", "reading_value"
    )
    assert rows_of(readings_df) == [("3.8.0", at("2013-01-02 00:00"), 2.0)]


def test_large_file_is_decoded_across_partitions_but_rejected_atomically(spark):
    body = [
        line
        for n in range(1500)
        for line in (f"25B|{n}|AI|", "26B|20130101|", *["27B|A|1|"] * (n % 4))
    ]
    decoded_df = decode_strictly(
        make_flow_files_df(
            spark, make_half_hourly_flow(*body), make_half_hourly_flow(*body, "99X|")
        )
    )
    valid_df = decoded_df.filter(col("file_id") == 0)
    assert rows_of(valid_df.select("meter_id", "reading_date_time")) == sorted(
        (str(n), at("2013-01-01", minutes=30 * k))
        for n in range(1500)
        for k in range(n % 4)
    )
    assert rows_of(valid_df.select("line_no")) == [
        (n,) for n, line in enumerate(body, 2) if line.startswith("27B")
    ]
    assert valid_df.select(spark_partition_id()).distinct().count() > 1
    assert rows_of(decoded_df.filter(col("file_id") == 1).select("line_no")) == [
        (len(body) + 2,)
    ]


@pytest.mark.parametrize("decode", [decode_strictly, decode_leniently])
def test_decodes_custom_flow_spec(spark, decode):
    flow_spec = FlowSpec(
        (
            RecordSpec("M", {"meter": 1}),
            RecordSpec("R", {"time": 1, "value": 2}, COMPACT_TIME_FORMAT),
        ),
        lambda fields: {
            "meter_id": fields["meter"],
            "obis_code": lit("2.8.0"),
            "reading_date_time": fields["time"],
            "reading_value": fields["value"],
            "reading_type": lit("AGG"),
        },
    )
    readings_df = decode(
        make_flow_files_df(spark, "H|X01|\nM|7|\nR|20130101100000|4|\nT"),
        {"X01": flow_spec},
    )
    (reading,) = readings_df.collect()
    assert (reading.meter_id, reading.obis_code, reading.reading_date_time) == (
        "7",
        "2.8.0",
        at("2013-01-01 10:00"),
    )


def test_converted_readings_are_not_recomputed_from_source(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": HALF_HOURLY_FLOW})
    readings_df = ingest.convert_flow_files(spark, input_dir, str(tmp_path), "monday")
    write_files(tmp_path / "in", {"a": HALF_HOURLY_FLOW.replace("0.5", "9.9")})
    assert rows_of(readings_df.select("reading_value")) == [("0.5",), ("0.7",)]
