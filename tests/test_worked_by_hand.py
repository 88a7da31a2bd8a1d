"""Tests for the built-in jobs using small inputs and hand-calculated expected results."""

import pytest

from rackwatch.plans import (
    alert_tuning,
    data_quality,
    fleet,
    incident_history,
    sensor_health,
)
from rackwatch.rules import DEFAULT_RULES
from tests.builders import (
    at,
    make_logged_event,
    make_payload,
    make_reading,
    make_record,
    make_series,
    write_tables,
)
from tests.compare import assert_same_rows

CPU = "CPU_OVERLOAD"


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, columns, expected, **tables):
        result = job(
            spark,
            write_tables(tmp_path, alert_rules=[vars(DEFAULT_RULES[0])], **tables),
        )
        assert_same_rows(
            result.select(columns.split()),
            [dict(zip(columns.split(), row, strict=True)) for row in expected],
        )

    return assert_job_output


def test_lookback_window_includes_start_and_excludes_incident_open_time(check):
    prior_readings = [
        make_reading(-1, cpu_utilization=70.0),
        make_reading(0, cpu_utilization=10.0, rack_id="elsewhere"),
    ]
    same_rack_readings = [
        make_reading(seconds, server_id="next door", temperature=31.0)
        for seconds in (300, 600)
    ]
    check(
        alert_tuning.incident_context,
        "opened_at prior_count prior_avg_value prior_max_value rack_avg_temperature",
        [(at(600), 2, 51.0, 92.0, 28.0)],
        telemetry=prior_readings
        + make_series([92, 95], since=595)
        + same_rack_readings,
    )


def test_alarms_are_matched_to_enclosing_fault_intervals(check):
    fault_intervals = [(0, 5), (0, 5), (6, 20), (200, 300), (0, None)]
    check(
        alert_tuning.fault_detection_quality,
        "fault_count detected_count mean_delay_seconds alarm_count unmatched_alarm_count",
        [(4, 3, (5 + 5 + 9) / 3, 3, 1)],
        telemetry=make_series([85, 85, 95, 95, 60, 60, 95, 95]),
        fault_labels=[
            (n, "SRV001", CPU, at(start), end and at(end), None)
            for n, (start, end) in enumerate(fault_intervals)
        ],
    )


def test_lateness_is_measured_against_earlier_arrivals_only(check):
    arrivals = [(1000, 1000), (0, 1000), (400, 1001), (399.5, 1002)]
    check(
        data_quality.late_readings_audit,
        "event_time front_time behind_seconds delay_seconds",
        [(at(399.5), at(1000), 600.5, 602.5)],
        telemetry=[
            make_reading(event_time, received_at=at(arrival_time))
            for event_time, arrival_time in arrivals
        ]
        + [make_reading(9000, received_at=at(0), temperature=None)],
    )


def test_outlier_score_uses_median_absolute_deviation(check):
    check(
        sensor_health.baseline_outliers,
        "server_id metric_value baseline spread score",
        [("SRV001", 50.0, 21.0, 1.4826, 29 / 1.4826)],
        telemetry=make_series([20] * 15 + [22] * 13 + [29, 50])
        + make_series([20, 22] * 14 + [50], server_id="too few"),
    )


def test_energy_is_split_at_hour_boundaries_and_excludes_reporting_gaps(check):
    power_samples = [(1740, 300.0), (1740, 600.0), (1920, 400.0), (3720, 800.0)]
    check(
        fleet.rack_energy_hourly,
        "hour_start server_count covered_seconds energy_kwh",
        [(at(-1800), 1, 60.0, 0.01), (at(1800), 1, 120.0, 0.02)],
        telemetry=[
            make_reading(seconds, power_consumption=watts)
            for seconds, watts in power_samples
        ],
    )


def test_peak_power_weights_servers_equally_regardless_of_reading_count(check):
    power_samples = [
        (0, "A", 300.0),
        (1, "A", 300.0),
        (2, "A", 600.0),
        (3, "B", 400.0),
        (60, "A", 800.0),
        (300, "B", 500.0),
    ]
    check(
        fleet.rack_peak_power,
        "minute_count peak_watts mean_watts peak_minute peak_server_count",
        [(3, 800.0, 700.0, at(0), 2)],
        telemetry=[
            make_reading(seconds, server_id=server, power_consumption=watts)
            for seconds, server, watts in power_samples
        ],
    )


def test_alert_band_duration_extends_to_next_reading(check):
    cpu_samples = [(0, 95.0), (10, 77.0), (40, 85.0), (1840, 95.0), (1850, 10.0)]
    check(
        alert_tuning.time_in_alert_bands,
        "band reading_count band_seconds time_share",
        [
            ("C", 2, 20.0, 0.4),
            ("N", 1, 30.0, 0.6),
            ("W", 1, 0.0, 0.0),
            ("R", 1, 0.0, 0.0),
        ],
        telemetry=[
            make_reading(seconds, cpu_utilization=utilization)
            for seconds, utilization in cpu_samples
        ],
    )


def test_detects_offset_gaps_between_records_and_before_earliest_record(check):
    partition_offsets = [(0, 10), (0, 11), (0, 15), (1, 7)]
    check(
        data_quality.topic_offset_gaps,
        "partition_id first_missing last_missing missing_count kind resumed_at",
        [(0, 8, 9, 2, "expired", at(10)), (0, 12, 14, 3, "hole", at(15))],
        telemetry_topic=[
            make_record(
                None, partition_id=partition, msg_offset=offset, broker_time=at(offset)
            )
            for partition, offset in partition_offsets
        ],
        consumer_offsets=[(0, 8), (1, 7), (2, 0)],
    )


def test_partition_health_counts_unread_records_and_key_mismatches(check):
    payload = make_payload(make_reading())
    messages = [
        (b"SRV001", payload),
        (b"srv001", payload),
        (None, payload),
        (b"SRV001", None),
    ]
    check(
        data_quality.topic_partition_health,
        "partition_id record_count record_share value_bytes key_count unread_count wrong_key_count",
        [(0, 4, 0.8, 3 * len(payload), 2, 3, 2), (1, 1, 0.2, 4, 1, 1, 0)],
        telemetry_topic=[
            make_record(value, msg_key=key, msg_offset=offset)
            for offset, (key, value) in enumerate(messages)
        ]
        + [make_record(b"junk", partition_id=1)],
        consumer_offsets=[(0, 1)],
    )


def test_incidents_overlap_when_inclusive_intervals_intersect_on_same_server(check):
    incident_intervals = [
        ("A", CPU, 0, 10),
        ("A", "HEAT", 10, 20),
        ("A", "HEAT", 2, 3),
        ("A", CPU, 21, 30),
        ("B", "HEAT", 0, 30),
    ]
    check(
        incident_history.concurrent_incident_types,
        "incident_type other_type overlapping_count server_count overlapping_share",
        [(CPU, "HEAT", 1, 1, 1 / 2), ("HEAT", CPU, 2, 1, 2 / 3)],
        incident_log=[
            make_logged_event(
                f"INC-{n}",
                seconds,
                event_type,
                server_id=server,
                incident_type=incident_type,
            )
            for n, (server, incident_type, start, end) in enumerate(incident_intervals)
            for seconds, event_type in [(start, "OPENED"), (end, "CLOSED")]
        ],
    )


def test_backtest_evaluates_every_trial_in_large_grid(check):
    check(
        alert_tuning.rule_backtest,
        "trial_name notification_count",
        [(f"from {n / 3}", int(n <= 150)) for n in range(300)],
        telemetry=make_series([50, 50]),
        rule_trials=[
            (f"from {n / 3}", "cpu_utilization", n / 3, n / 3, 0.0, 2, 2, 2)
            for n in range(300)
        ],
    )
