"""Tests for validating readings and for quarantining, dropping or clamping invalid ones."""

import math

import pytest

from rackwatch.operators.validation import (
    clamp_to_bounds,
    failed_fields_expr,
    find_malformed_ids,
    count_rejects,
    split_by_validity,
    with_validity_flag,
)
from rackwatch.schema import DECISION_FIELDS, METRIC_BOUNDS
from tests.builders import frame, make_reading, write_tables
from tests.compare import assert_same_rows

BOUNDARY_READINGS = [
    make_reading(**{metric: bound})
    for metric, bounds in METRIC_BOUNDS.items()
    for bound in bounds
]
OUT_OF_BOUNDS_READINGS = [
    make_reading(**{metric: value})
    for metric, (low, high) in METRIC_BOUNDS.items()
    for value in (
        math.nextafter(low, -math.inf),
        math.nextafter(high, math.inf),
        -math.inf,
        math.inf,
    )
]
MISSING_METRIC_READINGS = [
    make_reading(**{metric: value})
    for metric in METRIC_BOUNDS
    for value in (None, math.nan)
]
MISSING_ID_READINGS = [
    make_reading(**{name: value})
    for name in ("server_id", "rack_id")
    for value in (None, "")
]


def test_each_reading_is_either_valid_or_quarantined(spark, tmp_path):
    valid_rows = [
        *BOUNDARY_READINGS,
        make_reading(server_id=" "),
        make_reading(cpu_utilization=-0.0),
    ]
    invalid_rows = [
        *OUT_OF_BOUNDS_READINGS,
        *MISSING_METRIC_READINGS,
        *MISSING_ID_READINGS,
        make_reading(event_time=None),
    ]
    readings = spark.read.parquet(
        f"{write_tables(tmp_path, telemetry=valid_rows + invalid_rows)}/telemetry.parquet"
    )
    valid_df, quarantined_df = split_by_validity(readings)
    assert_same_rows(valid_df, valid_rows)
    assert_same_rows(
        quarantined_df, [row | {"is_valid": False} for row in invalid_rows]
    )


def test_drop_policy_discards_readings_whose_only_failure_is_null_metric(spark):
    rows = [
        make_reading(),
        make_reading(temperature=None),
        make_reading(temperature=None, cpu_utilization=105.0),
    ]
    valid_df, quarantined_df = split_by_validity(frame(spark, rows), null_policy="drop")
    assert_same_rows(valid_df, rows[:1])
    assert_same_rows(quarantined_df, [rows[2] | {"is_valid": False}])
    with pytest.raises(ValueError, match="null policy"):
        split_by_validity(valid_df, null_policy="ignore")


def test_rejects_input_not_matching_raw_telemetry_schema(spark):
    readings = frame(spark, [make_reading()])
    with pytest.raises(ValueError, match="rack_id is missing"):
        with_validity_flag(readings.drop("rack_id"))
    with pytest.raises(ValueError, match="fan_speed is not a double"):
        with_validity_flag(
            readings.withColumn("fan_speed", readings["fan_speed"].cast("int"))
        )
    for name in DECISION_FIELDS:
        with pytest.raises(ValueError, match=f"{name} is an alert field"):
            with_validity_flag(readings.selectExpr("*", f"NULL AS {name}"))


def test_rejects_are_reported_by_field_and_reason(spark):
    readings = frame(
        spark,
        [
            make_reading(),
            make_reading(temperature=55.0),
            make_reading(temperature=55.0, rack_id=""),
        ],
    )
    assert [row[0] for row in readings.selectExpr(failed_fields_expr()).collect()] == [
        "",
        "temperature",
        "rack_id,temperature",
    ]
    assert set(count_rejects(readings).collect()) == {
        ("temperature", "above_max", 2, 1),
        ("rack_id", "empty", 1, 0),
    }


def test_ids_must_fully_match_pattern(spark):
    malformed_ids = {"srv001", "SRV01", " SRV001", "SRV001\n", "SRV００１", "\n"}
    rows = [
        make_reading(server_id=server_id)
        for server_id in [*malformed_ids, "SRV001", "SRV123456", "", None]
    ]
    assert {
        row.id_value for row in find_malformed_ids(frame(spark, rows)).collect()
    } == malformed_ids


def test_clamping_changes_only_out_of_bounds_values(spark):
    assert_same_rows(
        clamp_to_bounds(frame(spark, BOUNDARY_READINGS + MISSING_METRIC_READINGS)),
        [
            row | {"clamped_count": 0, "is_valid": row in BOUNDARY_READINGS}
            for row in BOUNDARY_READINGS + MISSING_METRIC_READINGS
        ],
    )
    clamped_df = clamp_to_bounds(frame(spark, OUT_OF_BOUNDS_READINGS))
    assert clamped_df.select("clamped_count", "is_valid").distinct().collect() == [
        (1, True)
    ]
    assert_same_rows(
        clamp_to_bounds(clamped_df).drop("clamped_count"),
        clamped_df.drop("clamped_count"),
    )
