"""Pieces of DuckDB SQL that the `_sql` modules share.

That SQL favours the plainest statement of a result over speed: it compares pairs and follows the
alert phases step by step. The jobs get there by other means, so agreement says something.
"""

from rackwatch.schema import METRIC_BOUNDS, METRICS, READING_FIELDS

FIELDS = ", ".join(READING_FIELDS)

_IN_BOUNDS = " AND ".join(
    f"{metric} BETWEEN {low} AND {high}"
    for metric, (low, high) in METRIC_BOUNDS.items()
)
IS_VALID = f"coalesce(event_time IS NOT NULL AND server_id <> '' AND rack_id <> '' AND {_IN_BOUNDS}, false)"

VALID_CTE = f"valid AS (SELECT * FROM telemetry WHERE {IS_VALID})"

RULE_VALUE = (
    "CASE metric_field WHEN 'network_max' THEN greatest(network_in, network_out) "
    + " ".join(f"WHEN '{metric}' THEN {metric}" for metric in METRICS)
    + " ELSE 0 END"
)

# One row per distinct event of the log, numbered within its incident, and one row per incident.
INCIDENTS_CTE = """
logged AS (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY event_time, event_id) AS place
    FROM (SELECT DISTINCT * FROM incident_log)
),
incidents AS (
    SELECT incident_id, arg_min(server_id, place) AS server_id, arg_min(rack_id, place) AS rack_id,
           arg_min(incident_type, place) AS incident_type, arg_min(event_id, place) AS first_event_id,
           min(event_time) AS started_at, max(event_time) AS ended_at,
           arg_max(severity, place) AS severity, arg_max(status, place) AS status, min(first_seen) AS first_seen,
           arg_max(last_seen, place) AS last_seen, arg_max(current_value, place) AS current_value,
           count(*) AS event_count, bool_or(notification_required) AS notified,
           arg_max(event_type = 'INCIDENT_CLOSED' AND rack_id = 'UNKNOWN', place) AS timed_out,
           arg_max(event_type = 'INCIDENT_CLOSED' AND rack_id <> 'UNKNOWN', place) AS resolved,
           bool_or(event_type = 'INCIDENT_CLOSED') AS was_closed, bool_or(severity = 'CRITICAL') AS was_critical
    FROM logged GROUP BY incident_id
)"""


def floor_to_slot(time: str, minutes: int) -> str:
    return f"to_timestamp(floor(epoch({time}) / {60 * minutes}) * {60 * minutes})"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def format_iso(time: str) -> str:
    return f"strftime(timezone('UTC', {time}), '%Y-%m-%dT%H:%M:%SZ')"


def round_half_up(value: str) -> str:
    return f"round(({value})::DECIMAL(18, 10), 2)::DOUBLE"


def round_half_up_via_string(value: str) -> str:
    return f"round(({value})::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE"


def build_decode_query(source: str, text: str) -> str:
    """A query for the rows of `source` with the thirteen fields of their payload `text`."""
    metrics = ", ".join(
        f"CASE WHEN json_type(doc, '$.{metric}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN json_extract_string(doc, '$.{metric}')::DOUBLE END AS {metric}"
        for metric in METRICS
    )
    time = "json_extract_string(doc, '$.timestamp')"
    date_and_time = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""
        SELECT * EXCLUDE (doc),
               try_cast(CASE WHEN regexp_full_match({time}, '{date_and_time}') THEN {time} || 'Z'
                             WHEN regexp_full_match({time}, '{date_and_time}(Z|[+-]\d\d:\d\d)') THEN {time}
                        END AS TIMESTAMPTZ) AS event_time,
               json_extract_string(doc, '$.server_id') AS server_id, json_extract_string(doc, '$.rack_id') AS rack_id,
               {metrics}
        FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS doc FROM {source})"""


TOPIC_CTE = f"topic AS MATERIALIZED ({build_decode_query('telemetry_topic', 'try(decode(msg_value))')})"
_PUBLISHED_LATER = """(
    SELECT * FROM telemetry_topic_later AS later
    WHERE NOT EXISTS (FROM telemetry_topic WHERE partition_id = later.partition_id AND msg_offset >= later.msg_offset)
)"""
LATER_TOPIC_CTE = f"published AS {_PUBLISHED_LATER}, later AS MATERIALIZED ({build_decode_query('published', 'try(decode(msg_value))')})"
VALID_TOPIC_CTE = f"{TOPIC_CTE}, valid AS (SELECT * FROM topic WHERE {IS_VALID})"


def band_counters_cte(
    rules: str = "alert_rules", order: str = "event_time, reading_id"
) -> str:
    """`counted`: each `valid` reading under each rule, with its step, band and counters."""
    return f"""
    banded AS (
        SELECT *, {RULE_VALUE} AS metric_value,
               CASE WHEN metric_value >= critical_threshold THEN 'C' WHEN metric_value >= warning_threshold THEN 'W'
                    WHEN metric_value < recovery_threshold THEN 'R' ELSE 'N' END AS band,
               row_number() OVER readings AS step, lead(event_time) OVER readings AS next_time
        FROM valid, {rules}
        WINDOW readings AS (PARTITION BY server_id, incident_type ORDER BY {order})
    ),
    runs AS (
        SELECT *, count(*) FILTER (band IN ('R', 'N')) OVER so_far AS breach_run,
               count(*) FILTER (band <> 'C') OVER so_far AS critical_run,
               count(*) FILTER (band IN ('W', 'C')) OVER so_far AS calm_run
        FROM banded WINDOW so_far AS (PARTITION BY server_id, incident_type ORDER BY step)
    ),
    counted AS MATERIALIZED (
        SELECT *,
               count(*) FILTER (band IN ('W', 'C'))
                   OVER (PARTITION BY server_id, incident_type, breach_run ORDER BY step) AS consecutive_warning,
               count(*) FILTER (band = 'C')
                   OVER (PARTITION BY server_id, incident_type, critical_run ORDER BY step) AS consecutive_critical,
               count(*) FILTER (band = 'R')
                   OVER (PARTITION BY server_id, incident_type, calm_run ORDER BY step) AS consecutive_recovery
        FROM runs
    )"""


def transitions(
    rules: str = "(SELECT *, 2 AS warning_count, 2 AS critical_count, 2 AS recovery_count FROM alert_rules)",
    order: str = "event_time, reading_id",
    times_out: str = "false",
) -> str:
    """`counted`, and `transitions`: one row per change of phase. Needs `WITH RECURSIVE`.

    `times_out` says after which rows of `counted` a timeout comes.
    """
    return f"""{band_counters_cte(rules, order)},
    signals AS (
        SELECT server_id, incident_type, step, false AS timed_out,
               CASE WHEN band = 'C' AND consecutive_critical >= critical_count THEN 'critical'
                    WHEN band = 'W' AND consecutive_warning >= warning_count THEN 'warning'
                    WHEN band = 'R' AND consecutive_recovery >= recovery_count THEN 'settled'
                    WHEN band = 'R' THEN 'calm' END AS signal
        FROM counted
        UNION ALL
        SELECT server_id, incident_type, step, true, 'silence' FROM counted WHERE {times_out}
    ),
    fresh_signals AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY server_id, incident_type ORDER BY step, timed_out) AS turn
        FROM (
            SELECT * FROM signals WHERE signal IS NOT NULL
            WINDOW earlier AS (PARTITION BY server_id, incident_type ORDER BY step, timed_out)
            QUALIFY signal <> lag(signal, 1, '') OVER earlier OR signal <> lag(signal, 2, '') OVER earlier
        )
    ),
    walk (server_id, incident_type, turn, step, timed_out, was, had_notified, phase, has_notified) AS (
        SELECT DISTINCT server_id, incident_type, 0::BIGINT, 0::BIGINT, false, 'NORMAL', false, 'NORMAL', false
        FROM fresh_signals
        UNION ALL
        SELECT s.server_id, s.incident_type, s.turn, s.step, s.timed_out, w.phase, w.has_notified,
               CASE WHEN signal = 'critical' THEN 'CRITICAL'
                    WHEN signal = 'warning' AND w.phase IN ('NORMAL', 'RECOVERY') THEN 'WARNING'
                    WHEN signal IN ('calm', 'settled') AND w.phase IN ('WARNING', 'CRITICAL') THEN 'RECOVERY'
                    WHEN signal IN ('settled', 'silence') THEN 'NORMAL'
                    ELSE w.phase END AS entered,
               entered = 'CRITICAL' OR (w.has_notified AND entered <> 'NORMAL')
        FROM walk w JOIN fresh_signals s
          ON s.server_id = w.server_id AND s.incident_type = w.incident_type AND s.turn = w.turn + 1
    ),
    changes AS (
        SELECT *, has_notified AND NOT had_notified AS notification_required,
               CASE WHEN phase = 'NORMAL' THEN 'INCIDENT_CLOSED'
                    WHEN phase = 'RECOVERY' THEN 'INCIDENT_RECOVERY_STARTED'
                    WHEN phase = 'CRITICAL' AND was <> 'NORMAL' THEN 'INCIDENT_ESCALATED'
                    ELSE 'INCIDENT_OPENED' END AS event_type,
               CASE phase WHEN 'NORMAL' THEN 'CLOSED' WHEN 'RECOVERY' THEN 'RECOVERING' ELSE 'OPEN' END AS status
        FROM walk JOIN counted USING (server_id, incident_type, step) WHERE phase <> was
    ),
    transitions AS MATERIALIZED (
        SELECT *, count(*) FILTER (event_type = 'INCIDENT_OPENED') OVER so_far AS incident_no,
               arg_max(event_time, turn) FILTER (event_type = 'INCIDENT_OPENED') OVER so_far AS opened_at,
               arg_max(phase, turn) FILTER (status = 'OPEN') OVER so_far AS severity
        FROM changes WINDOW so_far AS (PARTITION BY server_id, incident_type ORDER BY turn)
    )"""


_THRESHOLD = (
    "CASE severity WHEN 'CRITICAL' THEN critical_threshold ELSE warning_threshold END"
)

# The fourteen fields of an event, from a row of `transitions`.
EVENT_FIELDS = f"""
    printf('INC-%s-%s-%s-%04d', strftime(timezone('UTC', opened_at), '%Y%m%d'), server_id, id_code, incident_no)
        AS incident_id,
    {format_iso("event_time")} AS "timestamp", server_id, CASE WHEN timed_out THEN 'UNKNOWN' ELSE rack_id END AS rack_id,
    incident_type, severity, status, event_type, {format_iso("opened_at")} AS first_seen, {format_iso("event_time")} AS last_seen,
    printf('%.2f', metric_value)::DOUBLE AS current_value, printf('%.2f', {_THRESHOLD})::DOUBLE AS threshold,
    notification_required,
    CASE WHEN timed_out THEN printf(
             'INCIDENT CLOSED (State Timeout): No telemetry received for server %s on incident %s for over 30 minutes.',
             server_id, incident_type)
         WHEN status = 'CLOSED' THEN printf(
             'RECOVERY RESOLVED: %s on server %s (%s). Current value %.1f%s is back within normal operational limits.',
             replace(incident_type, '_', ' '), server_id, rack_id, metric_value, unit)
         WHEN status = 'RECOVERING' THEN printf(
             'RECOVERY STARTED: %s on server %s (%s). Current value %.1f%s fell below recovery threshold (%.1f%s).',
             incident_type, server_id, rack_id, metric_value, unit, recovery_threshold, unit)
         ELSE printf(
             '%s %s\nServer: %s\nRack: %s\nCurrent: %.1f%s\nThreshold: %.1f%s\nStatus: OPEN',
             severity, replace(incident_type, '_', ' '), server_id, rack_id, metric_value, unit, {_THRESHOLD}, unit)
    END AS message"""
