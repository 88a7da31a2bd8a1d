"""Tests for sketch-based estimates against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from rackwatch.plans.alert_tuning import rack_metric_percentiles
from rackwatch.plans.data_quality import flooding_keys_estimate
from rackwatch.plans.windows import active_servers_estimate_stream
from rackwatch.rules import DEFAULT_RULES
from tests.builders import at, make_reading, make_record, write_tables
from tests.compare import assert_same_rows, rows_of


def test_active_server_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    readings = [make_reading(n % 900, server_id=f"SRV{n}") for n in range(20_000)]
    readings += [
        make_reading(3600, server_id=server_id)
        for server_id in ("SRV1", "srv1", "SRV1 ")
    ]
    invalid_readings = [make_reading(3600, server_id="broken", temperature=None)]
    baseline_df = active_servers_estimate_stream(
        spark, write_tables(tmp_path / "once", telemetry=readings + invalid_readings)
    )
    duplicated_df = active_servers_estimate_stream(
        spark, write_tables(tmp_path / "twice", telemetry=readings[::-1] * 2)
    )

    windows = rows_of(baseline_df)
    assert sum(window["reading_count"] for window in windows) == 10 * len(readings)
    for window in windows:
        exact_count = sum(
            window["window_start"] <= row["event_time"] < window["window_end"]
            for row in readings
        )
        assert window["reading_count"] == exact_count
        assert window["active_servers"] == pytest.approx(exact_count, rel=0.05)
    assert_same_rows(
        duplicated_df.drop("reading_count"), baseline_df.drop("reading_count")
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = Random(5)
    cpu_by_rack = {
        "spread": sorted(rng.uniform(0, 100) for _ in range(30_000)),
        "tied": sorted(rng.choice([10.0] * 97 + [99.0] * 3) for _ in range(2000)),
        "single": [42.0],
    }
    readings = [
        make_reading(rack_id=rack, cpu_utilization=cpu)
        for rack in cpu_by_rack
        for cpu in cpu_by_rack[rack]
    ]
    write_tables(
        tmp_path, telemetry=readings[:9000], alert_rules=[vars(DEFAULT_RULES[0])]
    )
    estimates = rows_of(
        rack_metric_percentiles(
            spark, write_tables(tmp_path, telemetry=readings[9000:])
        )
    )

    assert {row["rack_id"]: row["reading_count"] for row in estimates} == {
        rack: len(cpu_by_rack[rack]) for rack in cpu_by_rack
    }
    for row in estimates:
        values = cpu_by_rack[row["rack_id"]]
        tolerance = 0.005 * row["reading_count"] + 1
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_finds_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    keys = (
        [b"\xff"] * 10_000
        + [b""] * 1550
        + [b"\xfe"] * 1150
        + [str(n).encode() for n in range(17_300)]
    )
    Random(6).shuffle(keys)
    write_tables(
        tmp_path,
        telemetry_topic=[
            make_record(None, msg_key=key) for key in keys[:12_000] + [None] * 5000
        ],
    )
    next_window_records = [make_record(None, msg_key=b"alone", broker_time=at(600))]
    data_dir = write_tables(
        tmp_path,
        telemetry_topic=[make_record(None, msg_key=key) for key in keys[12_000:]]
        + next_window_records,
    )

    estimates_by_key = {
        row["msg_key"]: row for row in rows_of(flooding_keys_estimate(spark, data_dir))
    }
    assert {
        key: (row["slot_start"], row["slot_records"])
        for key, row in estimates_by_key.items()
    } == {
        b"\xff": (at(0), 30_000),
        b"": (at(0), 30_000),
        b"alone": (at(600), 1),
    }
    exact_counts = Counter([*keys, b"alone"])
    assert all(
        abs(row["estimated_records"] - exact_counts[key]) <= 0.01 * row["slot_records"]
        for key, row in estimates_by_key.items()
    )
