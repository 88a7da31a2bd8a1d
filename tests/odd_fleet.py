"""A full set of small synthetic tables covering as many edge cases as possible.

The data is skewed: one server accounts for half of all readings and incidents. Timestamps are
coarse-grained so that ties, exact thirty-minute gaps and adjacent intervals are common.
"""

import math
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from random import Random

from rackwatch.rules import DEFAULT_RULES
from tests.builders import (
    at,
    make_logged_event,
    make_payload,
    make_reading,
    make_record,
    make_series,
)

_SERVERS = ["SRV001"] * 5 + ["SRV002", "SRV003", "SRV1000", "srv004", " SRV005\n"]
_RACKS = ["RACK01"] * 6 + ["RACK02", "RACK０３", " "]
_INCIDENT_TYPES = [rule.incident_type for rule in DEFAULT_RULES]
_DEFECTS = [
    {"event_time": None},
    {"server_id": None},
    {"server_id": "", "rack_id": None},
    {"rack_id": ""},
    {"cpu_utilization": None},
    {"temperature": math.nan},
    {"network_in": math.inf, "fan_speed": 1999.0},
    {"disk_write": -math.inf},
    {"power_consumption": 850.01},
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    readings = _generate_readings(rng)
    records = _records(rng, readings)
    return {
        "telemetry": readings,
        "telemetry_topic": records,
        "telemetry_topic_later": _generate_next_batch(records),
        "consumer_offsets": [(0, 200), (1, -5), (9, 3)],
        "capture_files": _generate_capture_files(readings),
        "servers": [
            ("SRV001", 1, "RACK01", "COMPUTE_HEAVY"),
            ("SRV002", 4, "RACK09", None),
            ("SRV003", 5, "RACK01", "NORMAL"),
            ("SRV006", 8, "RACK01", "NORMAL"),
            ("SRV404", 2**40, "RACK02", "NORMAL"),
        ],
        "producers": [
            ("low", None, 4, 5.0),
            ("twin", None, 4, 7.0),
            ("empty", 9, 6, 1.0),
            ("idle", 8, 8, 0.0),
        ]
        + [("high", 9, None, 0.7)],
        "alert_rules": [asdict(rule) for rule in DEFAULT_RULES],
        "rule_trials": [
            ("instant", "cpu_utilization", 80.0, 90.0, 80.0, 1, 1, 1),
            ("patient", "network_max", 750.0, 900.0, 700.0, 4, 3, 5),
            ("it's no metric", "humidity", 0.0, 1.0, -1.0, 2, 2, 2),
        ],
        "incident_log": _generate_incident_log(rng),
        "fault_labels": [_generate_fault(rng, fault_id) for fault_id in range(40)],
    }


def _generate_readings(rng: Random) -> list[dict]:
    rows = [_generate_noisy_reading(rng) for _ in range(700)]
    rows += make_series(
        [20 + step % 3 for step in range(45)] + [99],
        server_id="SRV006",
        rack_id="RACK04",
    )
    rows += make_series([50] * 35, server_id="SRV007")
    rows += make_series([95, 95], server_id="SRV008") + make_series(
        [95, 60], since=1805, server_id="SRV008"
    )
    rows += make_series([85, 85, 60], server_id="SRV009")
    rows += [
        make_reading(60 * minute, server_id="SRV010", temperature=45.0)
        for minute in range(40)
    ]
    rows += [make_reading(2400, server_id="SRV002")]
    rows += [
        make_reading(600, event_time=datetime(year, 1, 1, tzinfo=UTC))
        for year in (1969, 1970, 2010)
    ]
    rows += [make_reading(900, **defect) for defect in _DEFECTS]
    rows += [
        row | {"reading_id": -row["reading_id"], "received_at": at(2400)}
        for row in rng.sample(rows, 40)
    ]
    rng.shuffle(rows)
    return rows


def _generate_noisy_reading(rng: Random) -> dict:
    seconds = 1500 + 5 * rng.randrange(120) + rng.choice([0] * 9 + [0.25])
    return make_reading(
        seconds,
        server_id=rng.choice(_SERVERS),
        rack_id=rng.choice(_RACKS),
        cpu_utilization=rng.choice(
            [0.0, 60.125, 74.99, 75.0, 80.0, 82.25, 82.35, 90.0, 100.0]
        ),
        temperature=round(rng.uniform(33, 45), 1),
        network_out=rng.choice([700.0, 750.0, 900.0, 950.0, 1000.0]),
        power_consumption=round(rng.uniform(250, 850), 2),
        received_at=at(seconds + rng.choice([0] * 6 + [-40, 30, 700, 1500])),
    )


def _records(rng: Random, readings: list[dict]) -> list[dict]:
    malformed_payloads = [
        None,
        b"",
        b"[1]",
        b"not json",
        b'{"server_id": "\xff"}',
        b'{"alert": null, "temperature": "25"}',
    ]
    messages = [(row["server_id"], make_payload(row)) for row in readings] + [
        (None, value) for value in malformed_payloads
    ]
    offsets = rng.sample(range(3, 3 * len(messages)), len(messages))
    return [
        make_record(
            value,
            partition_id=rng.choice([0, 0, 1, 2]),
            msg_offset=offset,
            msg_key=key.encode() if key and rng.random() < 0.9 else None,
        )
        for (key, value), offset in zip(messages, offsets, strict=True)
    ]


def _generate_next_batch(records: list[dict]) -> list[dict]:
    """Return replayed records, duplicate payloads at new offsets, and new readings in a new partition."""
    resent_records = [
        row | {"msg_offset": 10**6 + n} for n, row in enumerate(records[::7])
    ]
    new_records = [
        make_record(
            make_payload(make_reading(2400 + 50 * n)), partition_id=7, msg_offset=n
        )
        for n in range(9)
    ]
    return records[:30] + resent_records + new_records


def _generate_capture_files(readings: list[dict]) -> list[tuple[str, str]]:
    existing_lines = [make_payload(row).decode() for row in readings[:30]]
    corrected_lines = [
        make_payload(row | {"disk_read": 1.5}).decode() for row in readings[20:40]
    ]
    unmatched_line = make_payload(make_reading(-7200, server_id="SRV404")).decode()
    return [
        ("a.jsonl", "\n".join(existing_lines) + "\n"),
        (
            "b 100%=ü.jsonl",
            "\r\n".join(
                [
                    *corrected_lines,
                    " \t",
                    "INFO sender restarted",
                    unmatched_line,
                    unmatched_line[:40],
                ]
            ),
        ),
        ("_empty.jsonl", ""),
        ("007", unmatched_line),
    ]


def _generate_incident_log(rng: Random) -> list[dict]:
    events = []
    for incident_number in range(120):
        seconds = opened_seconds = 300 * rng.randrange(200)
        incident_fields = {
            "server_id": rng.choice(_SERVERS),
            "rack_id": rng.choice([*_RACKS, "UNKNOWN"]),
            "incident_type": rng.choice(_INCIDENT_TYPES[:1] * 4 + _INCIDENT_TYPES),
            "first_seen": at(opened_seconds),
        }
        event_types = [
            event_type
            for event_type in ("OPENED", "ESCALATED", "RECOVERY_STARTED", "CLOSED")
            if rng.random() < 0.8
        ]
        for event_type in event_types + rng.choice([[]] * 8 + [["OPENED"], ["CLOSED"]]):
            alert_fields = {
                "severity": rng.choice(["WARNING", "CRITICAL"]),
                "notification_required": rng.random() < 0.3,
            }
            timeout_fields = (
                {"rack_id": "UNKNOWN"}
                if event_type == "CLOSED" and rng.random() < 0.2
                else {}
            )
            events.append(
                make_logged_event(
                    f"INC-2026111{incident_number % 2}-{incident_number}",
                    seconds,
                    event_type,
                    **incident_fields | alert_fields | timeout_fields,
                )
            )
            seconds += 300 * rng.choice([0, 1, 1, 3])
    events += rng.sample(events, 30)
    rng.shuffle(events)
    return events


def _generate_fault(rng: Random, fault_id: int) -> tuple:
    start_time = at(1500 + 5 * rng.randrange(120))
    end_time = rng.choice(
        [
            None,
            *(start_time + timedelta(seconds=duration) for duration in (-5, 0, 20, 60)),
        ]
    )
    return (
        fault_id,
        rng.choice(_SERVERS),
        rng.choice([*_INCIDENT_TYPES, "FLOOD"]),
        start_time,
        end_time,
        None,
    )
