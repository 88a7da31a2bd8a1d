"""Boundary tests for sensor plausibility checks."""

from datetime import timedelta
from random import Random

import pytest

from rackwatch.operators.sensors import (
    compute_correlations,
    find_flatlines,
    find_sensor_jumps,
    count_by_operating_band,
)
from rackwatch.plans.sensor_health import cooling_fault_residuals
from tests.builders import frame, make_reading, make_series, write_tables
from tests.compare import assert_same_rows
from tests.streams import column


def test_expected_temperatures_match_recurrence(spark, tmp_path, at_any_scale):
    rng, readings, expected = Random(8), [], []
    for server, count in {"flooding": 12_000, "quiet": 40, "single": 1}.items():
        seconds, expected_temp = 0, None
        for step in range(count):
            gap = {20: 1799, 30: 1800, 11_000: 1800}.get(step, rng.choice([0, 1, 5]))
            seconds += gap
            load = rng.uniform(0, 100)
            temperature = rng.uniform(18, 50)
            row = make_reading(
                seconds, server_id=server, cpu_utilization=load, temperature=temperature
            )
            expected_temp = (
                temperature
                if step == 0 or gap >= 1800
                else 0.85 * expected_temp + 0.15 * (20 + 0.22 * load)
            )
            passthrough_fields = {
                name: row[name]
                for name in ("reading_id", "server_id", "event_time", "temperature")
            }
            readings.append(row)
            expected.append(
                passthrough_fields
                | {
                    "expected_temperature": expected_temp,
                    "is_suspect": temperature - expected_temp > 5,
                }
            )
    readings.append(make_reading(3, server_id="quiet", fan_speed=None))
    rng.shuffle(readings)
    assert_same_rows(
        cooling_fault_residuals(spark, write_tables(tmp_path, telemetry=readings)),
        expected,
    )


def test_boundary_values_fall_in_less_severe_operating_band(spark):
    bands_df = count_by_operating_band(
        frame(spark, make_series([19.99, 20, 75, 75.01, 90, 90.01]))
    ).filter("metric = 'cpu_utilization'")
    counts = dict(bands_df.select("band", "reading_count").collect())
    assert counts == {"below_normal": 1, "normal": 2, "warning": 2, "critical": 1}


def test_jump_equal_to_threshold_is_flagged(spark):
    assert column(
        find_sensor_jumps(frame(spark, make_series([20, 34.5, 49.5, 34.5]))),
        "cpu_delta",
    ) == [-15.0, 15.0]


def test_flatline_requires_min_readings_and_min_duration(spark):
    temperatures = {
        0: 30.0,
        10: 30.0,
        20: 30.0,
        21: 31.0,
        22: 31.0,
        23: 31.0,
        30: 32.0,
        90: 32.0,
    }
    readings_df = frame(
        spark,
        [
            make_reading(seconds, temperature=value)
            for seconds, value in temperatures.items()
        ],
    )
    flatlines_df = find_flatlines(
        readings_df, min_readings=3, min_duration=timedelta(seconds=20)
    ).filter("metric = 'temperature'")
    assert flatlines_df.select("stuck_value", "reading_count").collect() == [(30.0, 3)]


def test_correlation_is_null_for_constant_metric(spark):
    readings = [
        make_reading(
            cpu_utilization=load, power_consumption=300 + load, temperature=25.1
        )
        for load in (1.0, 2.5)
    ]
    stats_by_pair = {
        row.metric_pair: row[3:]
        for row in compute_correlations(frame(spark, readings * 7)).collect()
    }
    assert stats_by_pair["cpu_power"] == (pytest.approx(0.5625), pytest.approx(1), True)
    assert stats_by_pair["cpu_temperature"] == (0, None, False)
