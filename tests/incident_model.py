"""Brute-force reference model of the alert rules that rescans the full band history after each reading."""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from random import Random

from pyspark.sql import DataFrame

from rackwatch.rules import AlertRule, Rules
from tests.builders import format_iso, make_reading

COMPARED_COLUMNS = [
    "reading_id",
    "incident_type",
    "event_type",
    "severity",
    "first_seen",
    "notification_required",
    "rack_id",
]

# A representative CPU load for each band of the standard rule.
CPU_LOAD_BY_BAND = {"C": 95.0, "W": 85.0, "N": 77.0, "R": 60.0}


def make_cpu_rule(
    warning_count: int, critical_count: int, recovery_count: int
) -> AlertRule:
    name = f"CPU_{warning_count}{critical_count}{recovery_count}"
    counts = {
        "warning_count": warning_count,
        "critical_count": critical_count,
        "recovery_count": recovery_count,
    }
    return AlertRule(name, "cpu_utilization", 80.0, 90.0, 75.0, **counts)


def make_random_readings(seed: int, runs: int) -> list[dict]:
    """Generate time-ordered, single-band runs with timestamp ties and gaps. One server gets about half the runs."""
    rng, rows, seconds = Random(seed), [], 0
    for _ in range(runs):
        server_id = f"SRV{max(rng.randrange(-4, 5), 0):03}"
        load = CPU_LOAD_BY_BAND[rng.choice("CCWWNRR")]
        for _ in range(rng.choice([1, 1, 1, 2, 2, 3, 9])):
            seconds += rng.choice([0] * 10 + [5] * 60 + [1799, 1800])
            rows.append(
                make_reading(seconds, server_id=server_id, cpu_utilization=load)
            )
    return rows


def select_compared_columns(events_df: DataFrame) -> DataFrame:
    return events_df.select(COMPARED_COLUMNS)


def compute_expected_events(
    readings: Sequence[dict], rules: Rules, timeout: timedelta = timedelta.max
) -> list[dict]:
    """Return the expected events for CPU rules, processing each server's readings in input order."""
    max_event_time = max(row["event_time"] for row in readings)
    return [
        event
        for rule in rules
        for server_id in {row["server_id"] for row in readings}
        for event in _simulate_server_events(
            [row for row in readings if row["server_id"] == server_id],
            rule,
            timeout,
            max_event_time,
        )
    ]


def _simulate_server_events(
    readings: list[dict], rule: AlertRule, timeout: timedelta, max_event_time: datetime
) -> Iterator[dict]:
    band_by_load = {load: band for band, load in CPU_LOAD_BY_BAND.items()}
    bands, phases_since_close, opened_at = "", ["NORMAL"], None
    for row, next_time in zip(
        readings,
        [next_row["event_time"] for next_row in readings[1:]] + [max_event_time],
        strict=True,
    ):
        bands += band_by_load[row["cpu_utilization"]]
        transitions = [
            (_next_phase(phases_since_close[-1], bands, rule), row["rack_id"])
        ]
        transitions += (
            [("NORMAL", "UNKNOWN")] if next_time - row["event_time"] >= timeout else []
        )
        for phase, rack_id in transitions:
            if phase == phases_since_close[-1]:
                continue
            event_type = _classify_transition(phases_since_close[-1], phase)
            opened_at = row["event_time"] if event_type == "OPENED" else opened_at
            severity = [
                seen
                for seen in [*phases_since_close, phase]
                if seen in ("WARNING", "CRITICAL")
            ][-1]
            should_notify = phase == "CRITICAL" and phase not in phases_since_close
            values = (
                row["reading_id"],
                rule.incident_type,
                f"INCIDENT_{event_type}",
                severity,
                format_iso(opened_at),
                should_notify,
                rack_id,
            )
            yield dict(zip(COMPARED_COLUMNS, values, strict=True))
            phases_since_close = (
                [phase] if phase == "NORMAL" else [*phases_since_close, phase]
            )


def _next_phase(phase: str, bands: str, rule: AlertRule) -> str:
    reversed_bands = bands[::-1]
    if re.match("C" * rule.critical_count, reversed_bands):
        return "CRITICAL"
    if (
        re.match("W" + "[WC]" * (rule.warning_count - 1), reversed_bands)
        and phase != "CRITICAL"
    ):
        return "WARNING"
    if (
        re.match("R" + "N*R" * (rule.recovery_count - 1), reversed_bands)
        and phase == "RECOVERY"
    ):
        return "NORMAL"
    return "RECOVERY" if reversed_bands[0] == "R" and phase != "NORMAL" else phase


def _classify_transition(old_phase: str, new_phase: str) -> str:
    if new_phase == "CRITICAL" and old_phase != "NORMAL":
        return "ESCALATED"
    return {"NORMAL": "CLOSED", "RECOVERY": "RECOVERY_STARTED"}.get(new_phase, "OPENED")
