"""Builders for small, synthetic test datasets."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackwatch.schema import ID_FIELDS, METRICS

START = datetime(2026, 11, 17, 23, 30, tzinfo=UTC)

SCHEMAS = {
    "telemetry": "reading_id bigint, event_time timestamp, server_id string, rack_id string, "
    + "".join(f"{metric} double, " for metric in METRICS)
    + "received_at timestamp",
    "telemetry_topic": "partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, "
    "broker_time timestamp",
    "consumer_offsets": "partition_id bigint, next_offset bigint",
    "capture_files": "file_name string, content string",
    "servers": "server_id string, server_no bigint, rack_id string, workload_profile string",
    "producers": "producer_name string, server_start_index bigint, server_end_index bigint, interval_seconds double",
    "alert_rules": "incident_type string, metric_field string, warning_threshold double, critical_threshold double, "
    "recovery_threshold double, unit string, id_code string, rule_order int",
    "rule_trials": "trial_name string, metric_field string, warning_threshold double, critical_threshold double, "
    "recovery_threshold double, warning_count int, critical_count int, recovery_count int",
    "incident_log": "event_id bigint, incident_id string, event_time timestamp, server_id string, rack_id string, "
    "incident_type string, severity string, status string, event_type string, first_seen timestamp, "
    "last_seen timestamp, current_value double, threshold double, notification_required boolean, message string",
    "fault_labels": "fault_id bigint, server_id string, incident_type string, started_at timestamp, "
    "ended_at timestamp, note string",
}
SCHEMAS["telemetry_topic_later"] = SCHEMAS["telemetry_topic"]

# Metrics of a healthy server: valid, and within the recovery band of every standard rule.
NORMAL_METRICS = dict(
    zip(
        METRICS,
        (35.0, 52.0, 44.0, 180.0, 120.0, 25.0, 380.0, 3100.0, 90.0, 40.0),
        strict=True,
    )
)

_ids = count(1)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_iso(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def make_reading(seconds: float = 0, **overrides: object) -> dict:
    """Build a reading with normal metrics, no arrival delay and an auto-incrementing ID."""
    base_fields = {
        "event_time": at(seconds),
        "server_id": "SRV001",
        "rack_id": "RACK01",
    }
    return {
        "reading_id": next(_ids),
        **base_fields,
        **NORMAL_METRICS,
        "received_at": at(seconds),
    } | overrides


def make_series(
    values: Iterable[float],
    metric: str = "cpu_utilization",
    since: float = 0,
    **overrides: object,
) -> list[dict]:
    """Build readings five seconds apart, setting `metric` to each of `values` in turn."""
    return [
        make_reading(since + 5 * index, **{metric: float(value)}, **overrides)
        for index, value in enumerate(values)
    ]


def make_payload(reading: dict) -> bytes:
    """Serialize a reading in the producers' JSON wire format."""
    timestamp_field = {
        "timestamp": reading["event_time"]
        and reading["event_time"].isoformat().replace("+00:00", "Z")
    }
    return json.dumps(
        timestamp_field | {name: reading[name] for name in (*ID_FIELDS, *METRICS)}
    ).encode()


def make_record(payload: bytes | None, **overrides: object) -> dict:
    """Build a topic record with an auto-incrementing offset."""
    position = {"partition_id": 0, "msg_offset": next(_ids)}
    return (
        position
        | {"msg_key": b"SRV001", "msg_value": payload, "broker_time": START}
        | overrides
    )


def make_logged_event(
    incident_id: str, seconds: float, kind: str = "OPENED", **overrides: object
) -> dict:
    return {
        "event_id": next(_ids),
        "incident_id": incident_id,
        "event_time": at(seconds),
        "server_id": "SRV001",
        "rack_id": "RACK01",
        "incident_type": "CPU_OVERLOAD",
        "severity": "CRITICAL",
        "status": {"CLOSED": "CLOSED", "RECOVERY_STARTED": "RECOVERING"}.get(
            kind, "OPEN"
        ),
        "event_type": f"INCIDENT_{kind}",
        "first_seen": at(seconds),
        "last_seen": at(seconds),
        "current_value": 93.5,
        "threshold": 90.0,
        "notification_required": False,
        "message": 'two "lines"\nat 43°C',
    } | overrides


def frame(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: str = "telemetry"
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a table name in `SCHEMAS` or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Append one Parquet file of rows to each named table under `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write and then rename, so that a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(rows, name), table_dir / "_incomplete")
        (table_dir / "_incomplete").rename(table_dir / f"part-{next(_ids)}.parquet")
    return str(data_dir)


def _to_arrow_table(rows: Sequence[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
