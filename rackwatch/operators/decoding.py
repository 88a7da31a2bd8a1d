"""Deserialize payloads into typed readings, and serialize readings and events into topic records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rackwatch.functions import payloads
from rackwatch.functions.numbers import round_half_even
from rackwatch.functions.sql import literal, to_aliased_columns, struct_of
from rackwatch.functions.times import format_iso_time, parse_iso_time
from rackwatch.schema import (
    ID_FIELDS,
    INCIDENT_EVENT_FIELDS,
    INCIDENT_TOPIC,
    METRICS,
    RECORD_KEY,
    TELEMETRY_TOPIC,
)


def decode_readings(
    records: DataFrame, keep: Sequence[str] = RECORD_KEY, payload: str = "msg_value"
) -> DataFrame:
    """Parse each record into the thirteen reading fields, passing through the `keep` columns.

    No records are dropped. If the payload is not a complete UTF-8 JSON object, all fields are null.
    A metric of the wrong type or an invalid timestamp nulls only that field. Unknown keys are ignored.
    """
    payload_text = f"string({payload})"
    fields_expr = f"if({payloads.is_fast_parse_valid(payload_text, '_quick')}, _quick, {payloads.parse_strict(payload_text)})"
    return (
        records.selectExpr("*", f"{payloads.parse_fast(payload_text)} AS _quick")
        .selectExpr(*keep, f"{fields_expr} AS _fields")
        # `inline` blocks predicate pushdown, which would otherwise repeat the parse for each field.
        .selectExpr(*keep, "inline(array(_fields))")
        .selectExpr(
            *keep, f"{parse_iso_time('timestamp')} AS event_time", *ID_FIELDS, *METRICS
        )
    )


def split_capture_lines(files: DataFrame) -> DataFrame:
    """Split files into non-blank lines, each with its `file_name` and `line_no`."""
    newline_pattern = literal(r"\r?\n")
    non_blank_pattern = literal(r"[^ \t]")
    lines = files.selectExpr(
        "file_name",
        f"posexplode(split(content, {newline_pattern})) AS (position, line)",
    )
    return lines.filter(f"line RLIKE {non_blank_pattern}").selectExpr(
        "file_name", "position + 1L AS line_no", "line"
    )


def decode_captures(files: DataFrame) -> DataFrame:
    """Parse JSON Lines files into readings, keeping each line's file name, line number and raw text."""
    return decode_readings(
        split_capture_lines(files),
        keep=("file_name", "line_no", "line"),
        payload="line",
    )


def encode_readings(
    readings: DataFrame, keep: Sequence[str] = (), topic: str = TELEMETRY_TOPIC
) -> DataFrame:
    """Serialize valid readings in the producer format: metrics rounded to two decimals, fan speed to an integer."""
    metrics = {metric: round_half_even(metric, 2) for metric in METRICS} | {
        "fan_speed": "bigint(rint(fan_speed))"
    }
    fields = (
        {"timestamp": format_iso_time("event_time")}
        | {name: name for name in ID_FIELDS}
        | metrics
    )
    return _records(readings, keep, topic, fields)


def encode_incident_events(
    events: DataFrame, keep: Sequence[str] = (), topic: str = INCIDENT_TOPIC
) -> DataFrame:
    """Serialize incident events as JSON records. Accepts both detected events and incident log rows."""
    fields = {name: name for name in INCIDENT_EVENT_FIELDS}
    if "timestamp" not in events.columns:
        fields |= {"timestamp": format_iso_time("event_time")} | {
            name: format_iso_time(name) for name in ("first_seen", "last_seen")
        }
    return _records(events, keep, topic, fields)


def _records(
    rows: DataFrame, keep: Sequence[str], topic: str, fields: Mapping[str, str]
) -> DataFrame:
    """Build topic records keyed by server, so each server maps to one partition. `streaming.publishing` orders them."""
    payload = f"binary(to_json({struct_of(fields)}, map('ignoreNullFields', 'false')))"
    return rows.select(
        *keep,
        *to_aliased_columns(
            topic=literal(topic), msg_key="binary(server_id)", msg_value=payload
        ),
    )
