"""DuckDB reference queries for the incident history jobs."""

from rackwatch.plans.shared_sql import INCIDENTS_CTE, seconds_between, floor_to_slot

_OVERLAP_PREDICATE = "a.started_at <= b.ended_at AND b.started_at <= a.ended_at"


def _connected_components_cte(edge_predicate: str) -> str:
    """Build the `members` CTE, which labels each incident with the earliest incident in its connected component.

    Two incidents share an edge if they overlap in time and satisfy `edge_predicate`.
    """
    return f"""
    links AS MATERIALIZED (
        SELECT a.incident_id AS origin, b.incident_id AS target
        FROM incidents a JOIN incidents b ON {_OVERLAP_PREDICATE} WHERE {edge_predicate}
    ),
    reach (origin, target) AS (
        SELECT incident_id, incident_id FROM incidents
        UNION SELECT reach.origin, links.target FROM reach JOIN links ON links.origin = reach.target
    ),
    roots AS (
        SELECT origin AS incident_id, first(target ORDER BY started_at, first_event_id) AS root_incident_id
        FROM reach JOIN incidents ON incident_id = target GROUP BY origin
    ),
    members AS (SELECT * FROM incidents JOIN roots USING (incident_id))"""


NOTIFICATIONS = """
SELECT DISTINCT event_id, incident_id, event_time, server_id, rack_id, incident_type, severity, message
FROM incident_log WHERE notification_required
"""

CURRENT_INCIDENTS = f"""
WITH {INCIDENTS_CTE}
SELECT incident_id, server_id, rack_id, incident_type, severity, status, first_seen, last_seen, current_value,
       event_count, notified, timed_out
FROM incidents
"""

RESOLUTION_STATS = f"""
WITH {INCIDENTS_CTE}
SELECT incident_type, if(was_critical, 'CRITICAL', 'WARNING') AS peak_severity, count(*) AS incident_count,
       count(*) FILTER (resolved) AS resolved_count, count(*) FILTER (timed_out) AS timed_out_count,
       count(*) FILTER (NOT resolved AND NOT timed_out) AS unclosed_count, avg(duration) AS mean_seconds,
       quantile_disc(duration, 0.5) AS median_seconds, quantile_disc(duration, 0.95) AS p95_seconds
FROM (SELECT *, CASE WHEN resolved THEN {seconds_between("first_seen", "ended_at")} END AS duration FROM incidents) GROUP BY ALL
"""

LIFECYCLE_VIOLATIONS = f"""
WITH {INCIDENTS_CTE},
offences AS (
    SELECT *, 'no_opening' AS violation FROM logged WHERE place = 1 AND event_type <> 'INCIDENT_OPENED'
    UNION ALL SELECT *, 'opened_again' FROM logged WHERE place > 1 AND event_type = 'INCIDENT_OPENED'
    UNION ALL SELECT *, 'close_without_recovery' FROM logged e
    WHERE event_type = 'INCIDENT_CLOSED' AND rack_id <> 'UNKNOWN' AND NOT EXISTS (
        FROM logged
        WHERE incident_id = e.incident_id AND place = e.place - 1 AND event_type = 'INCIDENT_RECOVERY_STARTED')
    UNION ALL SELECT *, 'event_after_close' FROM logged e
    WHERE EXISTS (FROM logged WHERE incident_id = e.incident_id AND place < e.place AND event_type = 'INCIDENT_CLOSED')
    UNION ALL SELECT *, 'notified_again' FROM logged e
    WHERE notification_required AND EXISTS (
        FROM logged WHERE incident_id = e.incident_id AND place < e.place AND notification_required)
    UNION ALL SELECT *, 'warning_notified' FROM logged WHERE notification_required AND severity <> 'CRITICAL'
)
SELECT incident_id, violation, count(*) AS event_count, min(event_id) AS first_event_id FROM offences GROUP BY ALL
"""

ABANDONED_INCIDENTS = f"""
WITH {INCIDENTS_CTE}
SELECT incident_id, server_id, incident_type, status AS last_status, ended_at AS last_event_time,
       lead(incident_id) OVER alike AS successor_id, {seconds_between("ended_at", "lead(started_at) OVER alike")} AS gap_seconds
FROM incidents WINDOW alike AS (PARTITION BY server_id, incident_type ORDER BY started_at, first_event_id)
QUALIFY successor_id IS NOT NULL AND NOT was_closed
"""

HOURLY_LOAD = f"""
WITH {INCIDENTS_CTE},
active AS (
    SELECT incident_id, incident_type,
           unnest(generate_series({floor_to_slot("started_at", 60)}, ended_at, INTERVAL 1 HOUR)) AS hour_start
    FROM incidents
)
SELECT hour_start, a.incident_type, count(DISTINCT a.incident_id) AS active_count,
       count(*) FILTER (event_type = 'INCIDENT_OPENED') AS opened_count,
       count(*) FILTER (event_type = 'INCIDENT_CLOSED') AS closed_count,
       count(*) FILTER (notification_required) AS notification_count
FROM active a LEFT JOIN logged e ON e.incident_id = a.incident_id AND {floor_to_slot("event_time", 60)} = hour_start GROUP BY ALL
"""

FLAPPING_SERVERS = """
WITH openings AS (
    SELECT DISTINCT event_id, server_id, incident_type, event_time
    FROM incident_log WHERE event_type = 'INCIDENT_OPENED'
),
bursts AS (
    SELECT a.*, count(*) AS burst FROM openings a JOIN openings b USING (server_id, incident_type)
    WHERE b.event_time >= a.event_time AND b.event_time < a.event_time + INTERVAL 60 MINUTE GROUP BY ALL
)
SELECT server_id, incident_type, count(*) AS opened_count, max(burst) AS max_burst,
       first(event_time ORDER BY burst DESC, event_time) AS burst_start
FROM bursts GROUP BY server_id, incident_type HAVING max_burst >= 3
"""

CONCURRENT_TYPES = f"""
WITH {INCIDENTS_CTE}
SELECT a.incident_type, b.incident_type AS other_type, count(DISTINCT a.incident_id) AS overlapping_count,
       count(DISTINCT a.server_id) AS server_count,
       overlapping_count / (SELECT count(*) FROM incidents WHERE incident_type = a.incident_type) AS overlapping_share
FROM incidents a JOIN incidents b ON a.server_id = b.server_id AND a.incident_type <> b.incident_type AND {_OVERLAP_PREDICATE}
GROUP BY a.incident_type, b.incident_type
"""

RACK_STORMS = f"""
WITH RECURSIVE {INCIDENTS_CTE}, {_connected_components_cte("a.rack_id = b.rack_id AND a.incident_type = b.incident_type")},
crowded AS (
    SELECT a.*, count(*) AS concurrent FROM members a JOIN members b USING (root_incident_id)
    WHERE a.rack_id <> 'UNKNOWN' AND a.started_at BETWEEN b.started_at AND b.ended_at GROUP BY ALL
)
SELECT rack_id, incident_type, min(started_at) AS storm_start, max(ended_at) AS storm_end, count(*) AS incident_count,
       count(DISTINCT server_id) AS server_count, max(concurrent) AS peak_concurrent
FROM crowded GROUP BY rack_id, incident_type, root_incident_id HAVING server_count >= 3
"""

TOP_INCIDENT_SERVERS = f"""
WITH {INCIDENTS_CTE},
edges AS (SELECT DISTINCT rack_id, server_id, unnest([started_at, ended_at]) AS since FROM incidents),
pieces AS (SELECT *, lead(since) OVER (PARTITION BY rack_id, server_id ORDER BY since) AS until FROM edges),
troubled AS (
    SELECT rack_id, server_id, sum(epoch_us(until) - epoch_us(since)) / 1e6 AS covered FROM pieces p
    WHERE EXISTS (
        FROM incidents
        WHERE rack_id = p.rack_id AND server_id = p.server_id AND started_at <= since AND ended_at >= until)
    GROUP BY ALL
),
by_server AS (
    SELECT rack_id, server_id, coalesce(min(covered), 0) AS troubled_seconds, count(*) AS incident_count,
           count(*) FILTER (was_critical) AS critical_count
    FROM incidents LEFT JOIN troubled USING (rack_id, server_id) WHERE rack_id <> 'UNKNOWN' GROUP BY rack_id, server_id
)
SELECT rack_id,
       (row_number() OVER (PARTITION BY rack_id ORDER BY troubled_seconds DESC, server_id))::INTEGER AS trouble_rank,
       * EXCLUDE (rack_id)
FROM by_server QUALIFY trouble_rank <= 3
"""

_CASCADE_PREDICATE = "a.server_id = b.server_id OR (a.incident_type = b.incident_type AND a.rack_id = nullif(b.rack_id, 'UNKNOWN'))"

CASCADES = f"""
WITH RECURSIVE {INCIDENTS_CTE}, {_connected_components_cte(_CASCADE_PREDICATE)}
SELECT incident_id, root_incident_id, count(*) OVER kin AS cascade_size,
       count(DISTINCT server_id) OVER kin AS cascade_servers
FROM members WINDOW kin AS (PARTITION BY root_incident_id)
"""
