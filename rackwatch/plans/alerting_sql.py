"""DuckDB reference queries for the alerting jobs."""

from rackwatch.plans.shared_sql import (
    EVENT_FIELDS,
    FIELDS,
    IS_VALID,
    TOPIC_CTE,
    VALID_CTE,
    VALID_TOPIC_CTE,
    band_counters_cte,
    seconds_between,
    floor_to_slot,
    transitions,
)
from rackwatch.plans.windows_sql import TOPIC_WINDOW_TABLES

_STORED_TRANSITIONS_CTE = f"WITH RECURSIVE {VALID_CTE}, {transitions()}"
_TOPIC_TRANSITIONS_CTE = f"WITH RECURSIVE {VALID_TOPIC_CTE}, {transitions(order='event_time, partition_id, msg_offset')}"

_FINAL_STATES_CTE = """
last_events AS (
    SELECT server_id, incident_type, phase, status, severity, opened_at, incident_no, has_notified FROM transitions
    QUALIFY turn = max(turn) OVER (PARTITION BY server_id, incident_type)
),
final_states AS (
    SELECT * FROM counted LEFT JOIN last_events USING (server_id, incident_type) WHERE next_time IS NULL
)"""

INCIDENT_EVENTS = (
    f"{_STORED_TRANSITIONS_CTE} SELECT reading_id, {EVENT_FIELDS} FROM transitions"
)

INCIDENT_MESSAGES = (
    f"SELECT reading_id, incident_type, event_type, message FROM ({INCIDENT_EVENTS})"
)

_TIMEOUT_PREDICATE = f"{seconds_between('event_time', 'coalesce(next_time, (SELECT max(event_time) FROM valid))')} >= 1800"

EVENTS_WITH_TIMEOUTS = f"""
WITH RECURSIVE {VALID_CTE}, {transitions(times_out=_TIMEOUT_PREDICATE)}
SELECT reading_id, {EVENT_FIELDS}, timed_out FROM transitions
"""

# Earliest sweep time at which a reading is the latest for its server and at least 30 minutes old.
_SWEPT_AT = """CASE
    WHEN event_time <= '2026-11-17 23:40:00+00' AND coalesce(next_time >= '2026-11-18 00:00:00+00', true)
        THEN TIMESTAMPTZ '2026-11-18 00:10:00+00'
    WHEN event_time <= '2026-11-18 00:59:55+00' AND next_time IS NULL THEN TIMESTAMPTZ '2026-11-18 01:29:55+00'
    WHEN event_time <= '2026-11-18 01:05:00+00' AND next_time IS NULL THEN TIMESTAMPTZ '2026-11-18 01:35:00+00'
END"""

EVENTS_WITH_SWEEPS = f"""
WITH RECURSIVE {VALID_CTE}, {transitions(times_out=f"{_SWEPT_AT} IS NOT NULL")}
SELECT reading_id, {EVENT_FIELDS}, if(timed_out, {_SWEPT_AT}, NULL) AS swept_at FROM transitions
"""

EVENTS_AFTER_BUFFERING = f"""
WITH RECURSIVE marks AS (
    SELECT {floor_to_slot("received_at", 10)} AS delivery, max(received_at) - INTERVAL 2 MINUTE AS mark
    FROM telemetry GROUP BY ALL
),
valid AS MATERIALIZED (
    SELECT *, (SELECT min(delivery) FROM marks WHERE mark >= event_time AND delivery >= {floor_to_slot("received_at", 10)})
        AS released_in
    FROM telemetry WHERE {IS_VALID}
),
{transitions(order="released_in NULLS LAST, event_time, reading_id")}
SELECT released_in, reading_id, {EVENT_FIELDS} FROM transitions
"""

LIVE_EVENTS_AFTER_HISTORY = f"""
WITH RECURSIVE {TOPIC_CTE},
valid AS (
    SELECT false AS is_live, NULL::BIGINT AS partition_id, reading_id AS msg_offset, {FIELDS}
    FROM telemetry WHERE {IS_VALID}
    UNION ALL SELECT true, partition_id, msg_offset, {FIELDS} FROM topic WHERE {IS_VALID}
),
{transitions(order="is_live, event_time, partition_id, msg_offset")}
SELECT partition_id, msg_offset, {EVENT_FIELDS},
       NOT bool_and(is_live) OVER (PARTITION BY server_id, incident_type, incident_no) AS carried_over
FROM transitions QUALIFY is_live
"""

EVENTS_BY_RUN = f"""
{_STORED_TRANSITIONS_CTE}
SELECT reading_id, {EVENT_FIELDS}, if(event_time < TIMESTAMPTZ '2026-11-18 00:00:00+00', 1, 2) AS run_no
FROM transitions
"""

EVENTS_IN_ARRIVAL_ORDER = f"""
WITH RECURSIVE {VALID_CTE}, {transitions(order=f"{floor_to_slot('received_at', 10)}, event_time, reading_id")}
SELECT {floor_to_slot("received_at", 10)} AS delivery_start, reading_id, {EVENT_FIELDS} FROM transitions
"""

FLEET_NUMBERED_EVENTS = f"""
{_STORED_TRANSITIONS_CTE},
openings AS (
    SELECT server_id, incident_type, incident_no,
           row_number() OVER (ORDER BY event_time, reading_id, rule_order) AS fleet_no
    FROM transitions WHERE event_type = 'INCIDENT_OPENED'
)
SELECT reading_id, {EVENT_FIELDS} FROM (
    SELECT transitions.* REPLACE (fleet_no AS incident_no)
    FROM transitions JOIN openings USING (server_id, incident_type, incident_no)
)
"""

INCIDENT_RECORDS = f"""
{_STORED_TRANSITIONS_CTE},
lives AS (
    SELECT server_id, incident_type, arg_min(reading_id, step) AS opening_reading_id, min(step) AS first_step,
           max(step) FILTER (status = 'CLOSED') AS closing_step,
           lead(min(step)) OVER (PARTITION BY server_id, incident_type ORDER BY incident_no) AS next_opening,
           arg_max(severity, step) AS severity, arg_max(status, step) AS status,
           bool_or(notification_required) AS notified
    FROM transitions GROUP BY server_id, incident_type, incident_no
)
SELECT opening_reading_id, incident_type, server_id, arg_max(rack_id, step) AS rack_id, severity, status,
       min(event_time) AS first_seen, max(event_time) AS last_seen, arg_max(metric_value, step) AS current_value,
       max(metric_value) AS peak_value, count(*) AS reading_count, notified,
       closing_step IS NULL AND next_opening IS NOT NULL AS superseded
FROM lives JOIN counted USING (server_id, incident_type)
WHERE step BETWEEN first_step AND coalesce(closing_step, next_opening - 1, step) GROUP BY ALL
"""

TOPIC_NOTIFICATIONS = f"""
{_TOPIC_TRANSITIONS_CTE}
SELECT partition_id, msg_offset, incident_type, incident_id, "timestamp", server_id, rack_id, event_type, current_value,
       message
FROM (SELECT partition_id, msg_offset, {EVENT_FIELDS} FROM transitions) WHERE notification_required
"""

MONITORING_ROW_COUNTS = f"""
{_TOPIC_TRANSITIONS_CTE}, window_rows AS MATERIALIZED ({TOPIC_WINDOW_TABLES})
SELECT 'valid_readings' AS table_name, count(*) AS row_count FROM valid
UNION ALL SELECT 'quarantine', count(*) FROM topic WHERE NOT {IS_VALID}
UNION ALL SELECT 'server_cpu', count(*) FROM window_rows WHERE table_name = 'server_cpu'
UNION ALL SELECT 'server_memory_power', count(*) FROM window_rows WHERE table_name = 'server_memory_power'
UNION ALL SELECT 'rack_thermal', count(*) FROM window_rows WHERE table_name = 'rack_thermal'
UNION ALL SELECT 'incident_events', count(*) FROM transitions
UNION ALL SELECT 'notifications', count(*) FROM transitions WHERE notification_required
"""

CURRENT_STATES = f"""
{_STORED_TRANSITIONS_CTE}, {_FINAL_STATES_CTE}
SELECT server_id, incident_type, coalesce(phase, 'NORMAL') AS phase, coalesce(status, 'CLOSED') AS status,
       CASE WHEN status <> 'CLOSED' THEN severity END AS severity, opened_at AS first_seen, event_time AS last_seen,
       metric_value AS current_value, consecutive_warning, consecutive_critical, consecutive_recovery,
       coalesce(has_notified, false) AS has_notified
FROM final_states
"""

STALE_CLOSURES = f"""
{_STORED_TRANSITIONS_CTE}, {_FINAL_STATES_CTE}
SELECT {EVENT_FIELDS} FROM (
    SELECT * REPLACE ('CLOSED' AS status), 'INCIDENT_CLOSED' AS event_type, true AS timed_out,
           false AS notification_required
    FROM final_states WHERE phase <> 'NORMAL' AND {seconds_between("event_time", "(SELECT max(event_time) FROM valid)")} >= 1800
)
"""

BAND_COUNTERS = f"""
WITH {VALID_CTE}, {band_counters_cte()}
SELECT reading_id, incident_type, server_id, metric_value, band, consecutive_warning, consecutive_critical,
       consecutive_recovery
FROM counted
"""
