"""Schemas, metric bounds and constants for telemetry readings and incident events."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The ten metrics in payload order, with the inclusive range that a working sensor can report.
METRIC_BOUNDS = {
    "cpu_utilization": (0.0, 100.0),
    "memory_utilization": (0.0, 100.0),
    "disk_utilization": (0.0, 100.0),
    "network_in": (0.0, 1000.0),
    "network_out": (0.0, 1000.0),
    "temperature": (18.0, 50.0),
    "power_consumption": (250.0, 850.0),
    "fan_speed": (2000.0, 7000.0),
    "disk_read": (0.0, 800.0),
    "disk_write": (0.0, 600.0),
}

# Operating ranges as (normal minimum, normal maximum, warning maximum).
# These are separate from the alert thresholds.
OPERATING_BAND_BOUNDS = {
    "cpu_utilization": (20.0, 75.0, 90.0),
    "memory_utilization": (30.0, 75.0, 90.0),
    "disk_utilization": (30.0, 80.0, 90.0),
    "network_in": (50.0, 700.0, 900.0),
    "network_out": (50.0, 700.0, 900.0),
    "temperature": (20.0, 35.0, 40.0),
    "power_consumption": (300.0, 600.0, 750.0),
    "fan_speed": (2500.0, 5000.0, 6500.0),
    "disk_read": (20.0, 500.0, 700.0),
    "disk_write": (10.0, 300.0, 500.0),
}

# Naming convention for server and rack IDs.
ID_PATTERNS = {"server_id": "SRV[0-9]{3,}", "rack_id": "RACK[0-9]{2,}"}

# These fields are alerting outputs and must never appear in raw telemetry.
DECISION_FIELDS = (
    "health_status",
    "alert",
    "severity",
    "sms_sent",
    "notification_required",
)

METRICS = tuple(METRIC_BOUNDS)
ID_FIELDS = tuple(ID_PATTERNS)
READING_FIELDS = ("event_time", *ID_FIELDS, *METRICS)
PAYLOAD_TEXT_KEYS = ("timestamp", *ID_FIELDS)

PAYLOAD_SCHEMA = StructType(
    [StructField(key, StringType()) for key in PAYLOAD_TEXT_KEYS]
    + [StructField(metric, DoubleType()) for metric in METRICS]
)

# The fourteen fields of an incident event, with their types. The three timestamps are ISO 8601 strings.
INCIDENT_EVENT_FIELDS = {
    "incident_id": "string",
    "timestamp": "string",
    "server_id": "string",
    "rack_id": "string",
    "incident_type": "string",
    "severity": "string",
    "status": "string",
    "event_type": "string",
    "first_seen": "string",
    "last_seen": "string",
    "current_value": "double",
    "threshold": "double",
    "notification_required": "boolean",
    "message": "string",
}

# Arrival time columns for stored telemetry and topic records, respectively.
ARRIVAL_FIELDS = ("received_at", "broker_time")

# Unique key of a record within a topic.
RECORD_KEY = ("partition_id", "msg_offset")

# Chronological sort order of a server's stored readings.
STORED_ORDER = ("event_time", "reading_id")

TELEMETRY_TOPIC = "server_telemetry"
INCIDENT_TOPIC = "incident_events"

# URI prefix that distinguishes a broker address from a folder path.
KAFKA_PREFIX = "kafka://"

# Incident event types.
OPENED = "INCIDENT_OPENED"
ESCALATED = "INCIDENT_ESCALATED"
RECOVERY_STARTED = "INCIDENT_RECOVERY_STARTED"
CLOSED = "INCIDENT_CLOSED"

# Placeholder rack ID for events that close an incident due to server inactivity.
UNKNOWN_RACK = "UNKNOWN"
