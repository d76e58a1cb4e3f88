"""Test that parsing, formatting and time arithmetic are independent of the session time zone."""

import math

import pytest
from pyspark.sql.functions import col, concat_ws

from tests.conftest import configured
from thermocline.functions.text import format_timestamp, parse_timestamp, parse_measure
from thermocline.functions.times import utc_day, utc_hour
from thermocline.session import create_local_df


@pytest.fixture(autouse=True, params=["UTC", "America/St_Johns"])
def session_zone(request, spark):
    with configured(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def evaluate(spark, inputs, expression):
    df = create_local_df(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", expression).collect())


def test_timestamps_are_parsed_and_formatted_in_utc(spark):
    expected = {
        "2026-04-08T06:05:00": "2026-04-08T06:05:00",
        " 2026-04-08 06:05:00 ": "2026-04-08T06:05:00",
        "2026-04-08T06:05:00.000Z": "2026-04-08T06:05:00",
        "2026-04-08T06:05:00.25+02:00": "2026-04-08T04:05:00.250000",
        "2026-04-08T23:05-03:30": "2026-04-09T02:35:00",
        "2026-03-08T02:30:00": "2026-03-08T02:30:00",
        "1969-12-31T23:59:59.999999": "1969-12-31T23:59:59.999999",
        "9999-12-31T23:59:59": "9999-12-31T23:59:59",
        "2026-04-08": "2026-04-08T00:00:00",
    }
    assert (
        evaluate(spark, expected, format_timestamp(parse_timestamp(col("text"))))
        == expected
    )


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        "",
        "12:00",
        "202604",
        "now",
        "08/04/2026",
        "0000-00-00T00:00:00",
        "2026-02-30",
        None,
    ]
    assert set(evaluate(spark, inputs, parse_timestamp(col("text"))).values()) == {None}


def test_measures_parse_to_number_or_null(spark):
    expected = {
        " 71.5 ": 71.5,
        "+71.5": 71.5,
        "7.15000e+01": 71.5,
        "-Infinity": -math.inf,
    }
    expected |= dict.fromkeys(["71,5", "n/a", "--", "∞", "71.5 (est)", "", None])
    parsed = evaluate(spark, [*expected, "NaN"], parse_measure(col("text")))
    assert math.isnan(parsed.pop("NaN"))
    assert parsed == expected


def test_hours_and_days_round_down_before_epoch(spark):
    timestamp = parse_timestamp(col("text"))
    day_and_hour = concat_ws(
        " ", utc_day(timestamp), format_timestamp(utc_hour(timestamp))
    )
    assert evaluate(
        spark, ["1969-12-31T23:59:59.5", "2026-04-08T00:00:00"], day_and_hour
    ) == {
        "1969-12-31T23:59:59.5": "1969-12-31 1969-12-31T23:00:00",
        "2026-04-08T00:00:00": "2026-04-08 2026-04-08T00:00:00",
    }


def test_unit_suffixes_and_hex_literals_parse_to_null(spark):
    expected = {
        "160F": None,
        "71.5d ": None,
        "7.f": None,
        "0x1p3": None,
        "-inf": -math.inf,
    }
    assert evaluate(spark, expected, parse_measure(col("text"))) == expected
