"""Tests for payload decoding and encoding. The malformed payloads are synthetic."""

import json
import math
from random import Random

from rackwatch.operators.decoding import (
    split_capture_lines,
    decode_readings,
    encode_incident_events,
    encode_readings,
)
from rackwatch.operators.topic_audit import count_schema_violations
from rackwatch.plans.incident_history import publish_incident_topic
from rackwatch.plans.ingestion import publish_telemetry_topic
from rackwatch.schema import (
    ID_FIELDS,
    INCIDENT_EVENT_FIELDS,
    METRICS,
    PAYLOAD_SCHEMA,
    READING_FIELDS,
)
from tests.builders import (
    at,
    frame,
    format_iso,
    make_logged_event,
    make_payload,
    make_reading,
    make_record,
    write_tables,
)
from tests.compare import assert_same_rows, rows_of

VALID_FIELDS = {name: make_reading()[name] for name in READING_FIELDS}
NULL_FIELDS = dict.fromkeys(READING_FIELDS)


def decode(spark, payloads):
    records_df = frame(
        spark, [make_record(payload) for payload in payloads], "telemetry_topic"
    )
    return rows_of(
        decode_readings(records_df).orderBy("msg_offset").select(*READING_FIELDS)
    )


def payload_with_overrides(extra_fields: bytes) -> bytes:
    """Append JSON fields to a valid payload, overriding earlier fields with the same key."""
    return make_payload(VALID_FIELDS)[:-1] + b", " + extra_fields + b"}"


def test_ignores_whitespace_key_order_and_unknown_keys(spark):
    reordered = json.dumps(
        dict(reversed(json.loads(make_payload(VALID_FIELDS)).items())), indent=2
    ).encode()
    payloads = [
        make_payload(VALID_FIELDS),
        reordered,
        b" " + make_payload(VALID_FIELDS) + b"\r\n",
    ]
    payloads += [
        payload_with_overrides(b'"alert": {"temperature": 1}, "note": "INF }"'),
        payload_with_overrides(b'"TEMPERATURE": 49'),
    ]
    assert decode(spark, payloads) == [VALID_FIELDS] * len(payloads)


def test_handles_oversized_and_deeply_nested_unknown_fields(spark):
    key = 'k"' * 30_000
    long_key = json.dumps(key).encode()
    nested_array = b"[" * 5000 + b"]" * 5000
    payloads = [
        payload_with_overrides(long_key + b" : 1"),
        payload_with_overrides(b'"deep": ' + nested_array),
        payload_with_overrides(b'"huge": ' + b"7" * 3000),
    ]
    payloads.append(
        payload_with_overrides(b'"nested": {' + long_key + b": " + long_key + b"}")
    )
    assert decode(spark, payloads) == [VALID_FIELDS] * len(payloads)
    violations_df = count_schema_violations(
        frame(spark, [make_record(payload) for payload in payloads], "telemetry_topic")
    )
    assert sorted(violations_df.collect()) == [
        ("unknown_key", name, 1) for name in ("deep", "huge", key, "nested")
    ]

    long_key_payloads = [
        payload_with_overrides(b'"rack_id": {' + long_key + b":1}"),
        payload_with_overrides(b'"\\x' + long_key[1:] + b": 1"),
    ]
    nested_id_row, invalid_escape_row = decode(spark, long_key_payloads)
    assert (
        json.loads(nested_id_row["rack_id"]) == {key: 1}
        and invalid_escape_row == NULL_FIELDS
    )


def test_all_fields_are_null_unless_payload_is_one_complete_json_object(spark):
    valid_payload = make_payload(VALID_FIELDS)
    payloads = [
        None,
        b"",
        b"null",
        b"42",
        b"{}",
        b"sender restarted",
        valid_payload[:-1],
        valid_payload[:120],
        valid_payload + b"x",
        valid_payload * 2,
    ]
    payloads += [
        b"[" + valid_payload + b"]",
        valid_payload + b"," + valid_payload,
        valid_payload.replace(b'"', b"'"),
        valid_payload.replace(b"SRV", b"\xff"),
    ]
    assert decode(spark, payloads) == [NULL_FIELDS] * len(payloads)


def test_metric_type_mismatch_nulls_only_that_field(spark):
    tokens = [
        b'"45"',
        b'"NaN"',
        b'"Infinity"',
        b'""',
        b"true",
        b"null",
        b"[45]",
        b'{"value": 45}',
    ]
    decoded = decode(
        spark, [payload_with_overrides(b'"temperature": ' + token) for token in tokens]
    )
    assert decoded == [VALID_FIELDS | {"temperature": None}] * len(tokens)


def test_parses_all_numeric_formats(spark):
    expected_by_token = {
        b"45": 45.0,
        b"4.5e1": 45.0,
        b"-0.5": -0.5,
        b"1" + b"0" * 30: 1e30,
    }
    expected_by_token |= {
        b"NaN": math.nan,
        b"Infinity": math.inf,
        b"-Infinity": -math.inf,
        b"1e999": math.inf,
    }
    decoded = decode(
        spark,
        [
            payload_with_overrides(b'"temperature": ' + token)
            for token in expected_by_token
        ],
    )
    assert [repr(row["temperature"]) for row in decoded] == [
        repr(number) for number in expected_by_token.values()
    ]


def test_string_ids_are_not_trimmed_and_non_string_ids_become_json_text(spark):
    expected_by_token = {
        b'" srv\\n"': " srv\n",
        b'"a\\"b"': 'a"b',
        b'"#1"': "#1",
        b"7": "7",
        b"true": "true",
        b'["x"]': '["x"]',
    }
    decoded = decode(
        spark,
        [
            payload_with_overrides(b'"server_id": ' + token)
            for token in expected_by_token
        ],
    )
    assert decoded == [
        VALID_FIELDS | {"server_id": text} for text in expected_by_token.values()
    ]


def test_decoding_matches_strict_parser_on_fuzzed_payloads(spark):
    def make_corrupt_payload(rng):
        payload = make_payload(VALID_FIELDS)
        position = rng.randrange(len(make_payload(VALID_FIELDS)))
        return (
            payload[:position]
            + bytes([rng.choice(b'"{}[],:\\ -.e0x')])
            + payload[position + rng.randrange(3) :]
        )

    def parse_strict(payload):
        try:
            fields = json.loads(payload)
        except ValueError:
            return dict.fromkeys([*ID_FIELDS, *METRICS])
        metrics = {
            name: (
                float(fields[name]) if type(fields.get(name)) in (int, float) else None
            )
            for name in METRICS
        }
        return {name: fields.get(name) for name in ID_FIELDS} | metrics

    payloads = [make_corrupt_payload(Random(seed)) for seed in range(3000)]
    for payload, row in zip(payloads, decode(spark, payloads), strict=True):
        del row["event_time"]
        assert row == parse_strict(payload), payload


def test_schema_audit_validates_last_value_of_duplicate_key(spark):
    payloads = [
        make_payload(VALID_FIELDS),
        payload_with_overrides(
            b'"fan_speed": "3000", "x": 1, "x": 2, "severity": null'
        ),
        b"[]",
    ]
    violations_df = count_schema_violations(
        frame(spark, [make_record(payload) for payload in payloads], "telemetry_topic")
    )
    assert set(violations_df.collect()) == {
        ("wrong_type", "fan_speed", 1),
        ("unknown_key", "x", 1),
        ("forbidden_key", "severity", 1),
        ("not_object", "", 1),
    }


def test_line_numbers_count_blank_lines_with_lf_and_crlf(spark):
    files_df = frame(
        spark,
        [("unix", "a\n\n \t\nb"), ("dos", "a\r\n\r\n \t\r\nb\r\n"), ("empty", "")],
        "capture_files",
    )
    expected = {
        (name, line_no, line)
        for name in ("unix", "dos")
        for line_no, line in [(1, "a"), (4, "b")]
    }
    assert set(split_capture_lines(files_df).collect()) == expected


def test_readings_round_trip_except_for_rounding(spark):
    original = make_reading(
        0.9,
        server_id=' "SRV"\n１',
        cpu_utilization=40.125,
        temperature=22.675,
        fan_speed=3000.5,
    )
    rounded = original | {
        "event_time": at(0),
        "cpu_utilization": 40.12,
        "temperature": 22.68,
        "fan_speed": 3000.0,
    }
    decoded_df = decode_readings(encode_readings(frame(spark, [original])), keep=[])
    assert_same_rows(decoded_df, [{name: rounded[name] for name in READING_FIELDS}])


def test_valid_readings_are_published_once_in_the_wire_format(spark, tmp_path, folder):
    valid_reading = make_reading(server_id="SRVü ", fan_speed=3001.5)
    data_dir = write_tables(
        tmp_path, telemetry=[valid_reading, make_reading(temperature=None)]
    )
    publish_telemetry_topic(spark, data_dir, folder.path)
    (published,) = rows_of(publish_telemetry_topic(spark, data_dir, folder.path))

    assert (published["topic"], published["msg_key"]) == (
        "server_telemetry",
        "SRVü ".encode(),
    )
    assert list(json.loads(published["msg_value"])) == PAYLOAD_SCHEMA.names
    assert b'"fan_speed":3002,' in published["msg_value"]


def test_logged_events_are_published_once_and_round_trip(spark, tmp_path, folder):
    event = make_logged_event("INC-1", 0.5, notification_required=True)
    data_dir = write_tables(tmp_path, incident_log=[event, event])
    publish_incident_topic(spark, data_dir, folder.path)
    (published,) = rows_of(publish_incident_topic(spark, data_dir, folder.path))

    expected = event | dict.fromkeys(
        ["timestamp", "first_seen", "last_seen"], format_iso(at(0))
    )
    assert (published["topic"], published["msg_key"]) == ("incident_events", b"SRV001")
    assert json.loads(published["msg_value"]) == {
        name: expected[name] for name in INCIDENT_EVENT_FIELDS
    }


def test_encoding_preserves_detected_event_fields(spark):
    sample_by_type = {"string": "text", "double": 1.5, "boolean": True}
    event = {
        name: sample_by_type[data_type]
        for name, data_type in INCIDENT_EVENT_FIELDS.items()
    }
    events_df = frame(
        spark,
        [event],
        ", ".join(
            f"{name} {data_type}" for name, data_type in INCIDENT_EVENT_FIELDS.items()
        ),
    )
    assert json.loads(encode_incident_events(events_df).first().msg_value) == event
