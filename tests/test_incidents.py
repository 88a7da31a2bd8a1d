"""Tests for batch incident detection over stored readings."""

from dataclasses import asdict
from datetime import timedelta
from itertools import product

import pytest

from rackwatch.operators.bands import compute_band_counters
from rackwatch.operators.incident_views import (
    get_current_states,
    incident_events,
    incident_records,
    assign_fleet_incident_numbers,
    build_timeout_events,
)
from rackwatch.operators.incidents import trace_incidents
from rackwatch.rules import DEFAULT_RULES, INACTIVITY_TIMEOUT, load_rules
from rackwatch.schema import OPENED
from tests.builders import at, frame, format_iso, make_series
from tests.compare import assert_same_rows, rows_of
from tests.incident_model import (
    COMPARED_COLUMNS,
    select_compared_columns,
    make_cpu_rule,
    compute_expected_events,
    make_random_readings,
)

# Each scenario is (metric, values, expected events by reading index); "!" marks a notification.
SCENARIOS = {
    "calm": ("cpu_utilization", [40, 41], ""),
    "single spikes": ("cpu_utilization", [99, 40, 85, 78, 85], ""),
    "warning": ("cpu_utilization", [81, 86], "1 OPENED WARNING"),
    "cpu": (
        "cpu_utilization",
        [80, 80, 90, 90],
        "1 OPENED WARNING, 3 ESCALATED CRITICAL!",
    ),
    "memory": (
        "memory_utilization",
        [80, 80, 90, 90],
        "1 OPENED WARNING, 3 ESCALATED CRITICAL!",
    ),
    "disk": (
        "disk_utilization",
        [85, 85, 95, 95],
        "1 OPENED WARNING, 3 ESCALATED CRITICAL!",
    ),
    "heat": (
        "temperature",
        [38, 38, 42, 42],
        "1 OPENED WARNING, 3 ESCALATED CRITICAL!",
    ),
    "inbound": (
        "network_in",
        [750, 750, 900, 900],
        "1 OPENED WARNING, 3 ESCALATED CRITICAL!",
    ),
    "outbound": ("network_out", [900, 900], "1 OPENED CRITICAL!"),
    "no repeated alarms": (
        "cpu_utilization",
        [91, 93, 97, 99, 92, 96, 94],
        "1 OPENED CRITICAL!",
    ),
    "no way down to warning": (
        "cpu_utilization",
        [95, 95, 85, 85, 85],
        "1 OPENED CRITICAL!",
    ),
    "critical counts towards warning": (
        "cpu_utilization",
        [95, 85],
        "1 OPENED WARNING",
    ),
    "hysteresis": (
        "cpu_utilization",
        [85, 85, 79, 75, 74.99, 74.99],
        "1 OPENED WARNING, 4 RECOVERY_STARTED WARNING, 5 CLOSED WARNING",
    ),
    "neutral keeps a recovery going": (
        "cpu_utilization",
        [85, 85, 60, 78, 60],
        "1 OPENED WARNING, 2 RECOVERY_STARTED WARNING, 4 CLOSED WARNING",
    ),
    "a breach sets a recovery back": (
        "cpu_utilization",
        [85, 85, 60, 85, 60, 60],
        "1 OPENED WARNING, 2 RECOVERY_STARTED WARNING, 5 CLOSED WARNING",
    ),
    "relapse to critical": (
        "cpu_utilization",
        [95, 95, 60, 95, 95],
        "1 OPENED CRITICAL!, 2 RECOVERY_STARTED CRITICAL, 4 ESCALATED CRITICAL",
    ),
    "relapse to warning": (
        "cpu_utilization",
        [95, 95, 60, 85, 85, 95, 95],
        "1 OPENED CRITICAL!, 2 RECOVERY_STARTED CRITICAL, 4 OPENED WARNING, 6 ESCALATED CRITICAL",
    ),
    "notifies again after a close": (
        "cpu_utilization",
        [95, 95, 60, 60, 95, 95],
        "1 OPENED CRITICAL!, 2 RECOVERY_STARTED CRITICAL, 3 CLOSED CRITICAL, 5 OPENED CRITICAL!",
    ),
}


def detect_incident_events(spark, readings, rules=DEFAULT_RULES, **options):
    return incident_events(
        trace_incidents(frame(spark, readings), rules, **options), rules
    )


@pytest.fixture(scope="module")
def story_events(spark):
    """Return events by scenario, running each on a separate server from the same start time."""
    readings = [
        row
        for name, (metric, values, _) in SCENARIOS.items()
        for row in make_series(values, metric, server_id=name)
    ]
    events = rows_of(
        detect_incident_events(spark, readings[::-1]).orderBy("reading_id")
    )
    return {
        name: [event for event in events if event["server_id"] == name]
        for name in SCENARIOS
    }


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_emits_expected_events(story_events, name):
    _, values, expected = SCENARIOS[name]
    index_by_timestamp = {
        format_iso(at(5 * index)): index for index in range(len(values))
    }
    event_summaries = (
        f"{index_by_timestamp[event['timestamp']]} {event['event_type'].removeprefix('INCIDENT_')} {event['severity']}"
        + "!" * event["notification_required"]
        for event in story_events[name]
    )
    assert ", ".join(event_summaries) == expected


def test_relapse_opens_new_incident_only_at_warning_severity(story_events):
    def get_sequence_and_first_seen(name):
        return [
            (event["incident_id"][-4:], event["first_seen"])
            for event in story_events[name]
        ]

    assert (
        get_sequence_and_first_seen("relapse to critical")
        == [("0001", format_iso(at(5)))] * 3
    )
    assert (
        get_sequence_and_first_seen("relapse to warning")
        == [("0001", format_iso(at(5)))] * 2 + [("0002", format_iso(at(20)))] * 2
    )


def test_events_have_human_readable_messages(spark):
    readings = make_series(
        [43, 42.25, 34.35, 30.456],
        "temperature",
        since=1790,
        server_id="SRV004",
        rack_id="RACK02",
    )
    events = rows_of(detect_incident_events(spark, readings).orderBy("reading_id"))
    assert [event["message"] for event in events] == [
        "CRITICAL OVERHEATING\nServer: SRV004\nRack: RACK02\nCurrent: 42.2°C\nThreshold: 42.0°C\nStatus: OPEN",
        "RECOVERY STARTED: OVERHEATING on server SRV004 (RACK02). "
        "Current value 34.4°C fell below recovery threshold (35.0°C).",
        "RECOVERY RESOLVED: OVERHEATING on server SRV004 (RACK02). "
        "Current value 30.5°C is back within normal operational limits.",
    ]
    assert [
        (event["status"], event["current_value"], event["threshold"])
        for event in events
    ] == [
        ("OPEN", 42.25, 42.0),
        ("RECOVERING", 34.35, 42.0),
        ("CLOSED", 30.46, 42.0),
    ]
    assert {event["incident_id"] for event in events} == {
        "INC-20261117-SRV004-TEMP-0001"
    }
    assert events[-1]["timestamp"] == events[-1]["last_seen"] == "2026-11-18T00:00:05Z"


def test_random_readings_match_reference_model_across_confirmation_counts(
    spark, at_any_scale
):
    rules = [
        make_cpu_rule(*counts) for counts in product([1, 2, 3], [1, 2, 3], [1, 2, 3, 4])
    ]
    readings = make_random_readings(seed=1, runs=600)
    events = rows_of(detect_incident_events(spark, readings, rules))

    assert_same_rows(
        [{name: event[name] for name in COMPARED_COLUMNS} for event in events],
        compute_expected_events(readings, rules),
    )
    incident_ids = [
        event["incident_id"] for event in events if event["event_type"] == OPENED
    ]
    assert len(set(incident_ids)) == len(
        incident_ids
    ), "ids must differ even between rules that share a code"


def test_random_readings_match_reference_model_with_timeouts(spark, at_any_scale):
    rules = [make_cpu_rule(2, 2, 2), make_cpu_rule(1, 3, 1)]
    readings = make_random_readings(seed=2, runs=800)
    events_df = detect_incident_events(
        spark,
        readings,
        rules,
        timeout=INACTIVITY_TIMEOUT,
        clock=readings[-1]["event_time"],
    )
    assert_same_rows(
        select_compared_columns(events_df),
        compute_expected_events(readings, rules, INACTIVITY_TIMEOUT),
    )


def test_sustained_breach_does_not_trigger_inactivity_timeout(spark):
    readings = make_series([95] * 1000)
    events_df = detect_incident_events(
        spark, readings, timeout=INACTIVITY_TIMEOUT, clock=readings[-1]["event_time"]
    )
    assert [event.event_type for event in events_df.collect()] == [OPENED]


def test_band_counters_update_after_each_reading(spark, at_any_scale):
    counters_df = compute_band_counters(
        frame(spark, make_series([90, 90, 80, 75, 74.99, 75, 10, 80])),
        DEFAULT_RULES[:1],
    )
    actual_df = counters_df.orderBy("reading_id").drop(
        "reading_id", "incident_type", "server_id", "metric_value"
    )
    assert [
        "".join(map(str, row)) for row in actual_df.collect()
    ] == "C110 C220 W300 N000 R001 N001 R002 W100".split()


def test_state_updates_on_readings_that_emit_no_event(spark):
    trace = trace_incidents(
        frame(spark, make_series([92, 94] + [96] * 10 + [93])), DEFAULT_RULES[:1]
    )
    (state,) = rows_of(get_current_states(trace))
    assert (state["phase"], state["status"], state["has_notified"]) == (
        "CRITICAL",
        "OPEN",
        True,
    )
    assert (state["first_seen"], state["last_seen"], state["current_value"]) == (
        at(5),
        at(60),
        93.0,
    )
    assert (
        state["consecutive_warning"],
        state["consecutive_critical"],
        state["consecutive_recovery"],
    ) == (13, 13, 0)


def test_superseded_record_ends_before_next_incident_opens(spark):
    readings = make_series([95, 95, 95, 95, 99, 95, 95, 60, 85, 85, 86])
    records_df = incident_records(
        trace_incidents(frame(spark, readings), DEFAULT_RULES, with_peaks=True)
    )
    columns = [
        "status",
        "peak_value",
        "current_value",
        "reading_count",
        "notified",
        "superseded",
    ]
    assert records_df.orderBy("first_seen").select(columns).collect() == [
        ("RECOVERING", 99.0, 85.0, 8, True, True),
        ("OPEN", 86.0, 86.0, 2, False, False),
    ]


def test_fleet_incident_numbers_are_ordered_by_time_then_arrival_then_rule(spark):
    readings = make_series(
        [95, 95, 60], since=5, server_id="B", temperature=45.0
    ) + make_series([95, 95], since=5, server_id="A")
    readings += make_series([85, 85], server_id="C")
    trace = assign_fleet_incident_numbers(
        trace_incidents(frame(spark, readings), DEFAULT_RULES), DEFAULT_RULES
    )
    incident_ids = [
        row.incident_id.removeprefix("INC-20261117-")
        for row in incident_events(trace, DEFAULT_RULES).collect()
    ]
    assert sorted(incident_ids) == [
        "A-CPU-0004",
        "B-CPU-0002",
        "B-CPU-0002",
        "B-TEMP-0003",
        "C-CPU-0001",
    ]


def test_closes_open_incidents_after_full_inactivity_timeout(spark):
    readings = (
        make_series([85, 85])
        + make_series([85, 85], since=1, server_id="recent")
        + make_series([40], server_id="calm")
    )
    timeout_events_df = build_timeout_events(
        frame(spark, readings),
        DEFAULT_RULES,
        clock=at(605),
        timeout=timedelta(minutes=10),
    )
    (event,) = rows_of(timeout_events_df)
    assert (event["status"], event["rack_id"], event["timestamp"]) == (
        "CLOSED",
        "UNKNOWN",
        format_iso(at(5)),
    )
    assert event["message"] == (
        "INCIDENT CLOSED (State Timeout): No telemetry received for server SRV001 "
        "on incident CPU_OVERLOAD for over 10 minutes."
    )


def test_load_rules_sorts_rules_and_rejects_duplicate_or_empty_input(spark):
    rows = [asdict(rule) for rule in reversed(DEFAULT_RULES)]
    assert load_rules(frame(spark, rows, "alert_rules")) == DEFAULT_RULES
    with pytest.raises(ValueError, match="of its own"):
        load_rules(frame(spark, rows * 2, "alert_rules"))
    with pytest.raises(ValueError, match="at least one"):
        load_rules(frame(spark, [], "alert_rules"))
    large_rule_set = [rows[0] | {"incident_type": f"RULE_{n}"} for n in range(300)]
    assert len(load_rules(frame(spark, large_rule_set, "alert_rules"))) == 300
