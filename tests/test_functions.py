"""Tests for the numeric, timestamp and SQL literal helpers against their Python equivalents."""

from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from rackwatch.functions.numbers import round_half_even, round_half_up, zero_pad
from rackwatch.functions.sql import literal
from rackwatch.functions.times import (
    TEN_MINUTES,
    format_date,
    format_hour,
    format_iso_time,
    parse_iso_time,
    slot_start,
)
from tests.builders import frame
from tests.compare import rows_of


def evaluate(spark, expression, values, data_type):
    df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [row["result"] for row in rows_of(df.selectExpr(f"{expression} AS result"))]


@pytest.mark.parametrize("decimals", [1, 2])
def test_round_half_even_uses_exact_binary_value(spark, decimals):
    rng = Random(1)
    values = [82.25, 82.35, 82.45, 0.125, 2.675, 1.005, -0.375]
    values += [rng.randrange(200_000) / 200 for _ in range(3000)] + [
        rng.uniform(0, 7000) for _ in range(500)
    ]
    assert evaluate(spark, round_half_even("x", decimals), values, "double") == [
        round(x, decimals) for x in values
    ]


def test_round_half_up_tolerates_floating_point_error_at_midpoint(spark):
    values = [0.125, 1.005, 40.124999999999996, 40.12500000000001, 40.1249, 0.0]
    assert evaluate(spark, round_half_up("x", 2), values, "double") == [
        0.13,
        1.01,
        40.13,
        40.13,
        40.12,
        0.0,
    ]


def test_zero_pad_does_not_truncate(spark):
    assert evaluate(spark, zero_pad("x", 4), [7, 9999, 123456], "bigint") == [
        "0007",
        "9999",
        "123456",
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "line\nfeed", "${spark.master}", "°C", ""]
)
def test_literal_preserves_special_characters(spark, text):
    assert evaluate(spark, literal(text), [0], "int") == [text]


def test_parse_iso_time_defaults_to_utc_and_respects_offsets(spark):
    noon = datetime(2026, 11, 18, 12, tzinfo=UTC)
    cases = {
        "2026-11-18T12:00:00Z": noon,
        "2026-11-18T12:00:00": noon,
        "2026-11-18T12:00Z": noon,
        "20261118T120000Z": noon,
        "2026-11-18T14:30:00+02:30": noon,
        "2026-11-18T07:00:00-0500": noon,
        "2026-11-18T12:00:00.25Z": noon + timedelta(seconds=0.25),
        "2026-11-18T12:00:00.1234567": noon + timedelta(microseconds=123456),
    }
    assert evaluate(spark, parse_iso_time("x"), cases, "string") == list(cases.values())


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "now",
        "2026",
        "2026-11-18",
        "12:00:00",
        "2026-02-30T12:00:00Z",
        "2026-11-18T25:00:00Z",
    ]
    assert evaluate(spark, parse_iso_time("x"), invalid_inputs, "string") == [
        None
    ] * len(invalid_inputs)


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=UTC) for year in (2026, 1969)
    ]
    assert evaluate(spark, format_iso_time("x"), timestamps, "timestamp") == [
        "2026-12-31T23:59:59Z",
        "1969-12-31T23:59:59Z",
    ]
    assert evaluate(spark, format_date("x"), timestamps, "timestamp") == [
        "2026-12-31",
        "1969-12-31",
    ]
    assert evaluate(spark, format_hour("x"), timestamps, "timestamp") == [
        "2026-12-31-23",
        "1969-12-31-23",
    ]
    window_starts = [
        ts.replace(minute=50, second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        evaluate(spark, slot_start("x", TEN_MINUTES), timestamps, "timestamp")
        == window_starts
    )
