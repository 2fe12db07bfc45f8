"""Tests for column expressions, checked against pure Python equivalents."""

import re
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from meterlake.functions import parsing, times
from meterlake.functions.energy import quantile_loss
from tests.builders import at, make_df

FEW_EXAMPLES = examples(max_examples=5, deadline=None, database=None, derandomize=True)
DATETIME_LISTS = st.lists(
    st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=30, max_size=60
)
DST_GAP_TIMESTAMP = at("2013-03-31 01:24:24")


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("x"))).collect()]


@FEW_EXAMPLES
@given(st.lists(st.text("0123456789.-+e \n", max_size=5), min_size=100, max_size=200))
def test_text_parses_as_either_number_or_code(spark, texts):
    parsed = evaluate_expression(
        spark,
        "string",
        texts,
        lambda x: struct(parsing.parse_number(x), parsing.non_number(x)),
    )
    expected = [
        (float(t), None) if re.fullmatch(r"-?\d+(\.\d+)?", t) else (None, t)
        for t in texts
    ]
    assert [tuple(pair) for pair in parsed] == expected


@FEW_EXAMPLES
@given(DATETIME_LISTS)
def test_landing_time_format_round_trips(spark, timestamps):
    timestamps = [ts.replace(microsecond=0) for ts in [*timestamps, DST_GAP_TIMESTAMP]]
    texts = evaluate_expression(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda x: parsing.format_time(x, parsing.LANDING_TIME_FORMAT),
    )
    assert texts == [ts.strftime("%Y%m%d%H24%M%S") for ts in timestamps]
    assert (
        evaluate_expression(
            spark,
            "string",
            texts,
            lambda x: parsing.parse_time(x, parsing.LANDING_TIME_FORMAT),
        )
        == timestamps
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        "2013022900240000",
        "2013010124240000",
        "2013010100246000",
        "2013010100230000",
        "0000010100240000",
        "",
    ]
    assert (
        evaluate_expression(
            spark,
            "string",
            texts,
            lambda x: parsing.parse_time(x, parsing.LANDING_TIME_FORMAT),
        )
        == [None] * 6
    )


@FEW_EXAMPLES
@given(DATETIME_LISTS)
def test_time_arithmetic_ignores_session_time_zone(spark, timestamps):
    timestamps = [*timestamps, DST_GAP_TIMESTAMP]

    def derive_time_fields(x):
        hour = times.epoch_hour(x)
        from_hour = times.epoch_hour_to_timestamp(hour), times.epoch_hour_to_date(hour)
        return struct(*from_hour, times.epoch_millis(x), times.weekday_name(x))

    assert [
        tuple(row)
        for row in evaluate_expression(
            spark, "timestamp_ntz", timestamps, derive_time_fields
        )
    ] == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date(),
            (ts - times.EPOCH) // timedelta(milliseconds=1),
            times.WEEKDAYS[ts.weekday()],
        )
        for ts in timestamps
    ]


def test_time_arguments_are_parsed_as_naive_datetimes():
    assert (
        times.as_datetime(date(2013, 6, 1))
        == times.as_datetime("2013-06-01")
        == datetime(2013, 6, 1)
    )
    assert times.one_year_before("2012-02-29 10:00") == datetime(2011, 2, 28, 10)
    for invalid_value in ("soon", datetime(2013, 1, 1, tzinfo=UTC)):
        with pytest.raises(ValueError):
            times.as_datetime(invalid_value)


def test_high_quantile_loss_penalizes_underprediction_more(spark):
    losses = evaluate_expression(
        spark,
        "double",
        [3.0, 5.0, 7.0],
        lambda forecast: quantile_loss(lit(5.0), forecast, 0.9),
    )
    assert losses == pytest.approx([1.8, 0.0, 0.2])
