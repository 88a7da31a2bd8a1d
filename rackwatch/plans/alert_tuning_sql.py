"""DuckDB reference queries for the alert tuning jobs."""

from rackwatch.plans.shared_sql import (
    VALID_CTE,
    band_counters_cte,
    seconds_between,
    transitions,
)

TRIAL_ALARM_LOAD = f"""
WITH RECURSIVE {VALID_CTE}, {transitions(rules="(SELECT *, trial_name AS incident_type FROM rule_trials)")},
marked AS (SELECT *, turn = max(turn) OVER (PARTITION BY server_id, trial_name) AS is_latest FROM transitions)
SELECT trial_name, count(*) FILTER (event_type = 'INCIDENT_OPENED') AS opened_count,
       count(*) FILTER (event_type = 'INCIDENT_ESCALATED') AS escalated_count,
       count(*) FILTER (event_type = 'INCIDENT_RECOVERY_STARTED') AS recovery_started_count,
       count(*) FILTER (event_type = 'INCIDENT_CLOSED') AS closed_count,
       count(*) FILTER (notification_required) AS notification_count, count(DISTINCT server_id) AS affected_servers,
       count(*) FILTER (is_latest AND phase <> 'NORMAL') AS unresolved_servers
FROM rule_trials LEFT JOIN marked USING (trial_name) GROUP BY trial_name
"""

SUPPRESSION = f"""
WITH RECURSIVE {VALID_CTE}, {transitions()},
breaches AS (
    SELECT incident_type, count(*) AS readings, count(*) FILTER (band = 'C') AS criticals
    FROM counted WHERE band IN ('W', 'C') GROUP BY incident_type, server_id, breach_run
)
SELECT incident_type, coalesce(sum(readings), 0)::BIGINT AS breach_readings,
       coalesce(sum(criticals), 0)::BIGINT AS critical_readings, count(readings) AS breach_runs,
       count(*) FILTER (readings = 1) AS single_spikes,
       (SELECT count(*) FROM transitions t WHERE t.incident_type = r.incident_type AND event_type = 'INCIDENT_OPENED')
           AS opened_count,
       (SELECT count(*) FROM transitions t WHERE t.incident_type = r.incident_type AND notification_required)
           AS notification_count,
       1 - (SELECT count(*) FROM transitions t WHERE t.incident_type = r.incident_type AND notification_required)
           / nullif(sum(criticals), 0) AS suppressed_share
FROM alert_rules r LEFT JOIN breaches USING (incident_type) GROUP BY incident_type
"""

TIME_IN_BANDS = f"""
WITH {VALID_CTE}, {band_counters_cte()},
durations AS (
    SELECT server_id, incident_type, band, count(*) AS reading_count, sum(if(gap < 1800, gap, 0)) AS band_seconds
    FROM (SELECT *, {seconds_between("event_time", "next_time")} AS gap FROM banded) GROUP BY ALL
)
SELECT *, band_seconds / nullif(sum(band_seconds) OVER (PARTITION BY server_id, incident_type), 0) AS time_share
FROM durations
"""

OPENING_CONTEXT = f"""
WITH RECURSIVE {VALID_CTE}, {transitions()},
openings AS (
    SELECT reading_id, incident_type, server_id, rack_id, opened_at
    FROM transitions WHERE event_type = 'INCIDENT_OPENED'
),
on_server AS (
    SELECT o.*, count(metric_value) AS prior_count, avg(metric_value) AS prior_avg_value,
           max(metric_value) AS prior_max_value
    FROM openings o LEFT JOIN counted c ON c.server_id = o.server_id AND c.incident_type = o.incident_type
     AND event_time >= opened_at - INTERVAL 10 MINUTE AND event_time < opened_at
    GROUP BY ALL
)
SELECT o.*, avg(temperature) AS rack_avg_temperature
FROM on_server o LEFT JOIN valid v
  ON v.rack_id = o.rack_id AND event_time >= opened_at - INTERVAL 10 MINUTE AND event_time < opened_at
GROUP BY ALL
"""

DETECTION_QUALITY = f"""
WITH RECURSIVE {VALID_CTE}, {transitions()},
alarms AS (SELECT server_id, incident_type, reading_id, event_time FROM transitions WHERE status = 'OPEN'),
faults AS (SELECT * FROM fault_labels WHERE ended_at IS NOT NULL),
hits AS (
    SELECT * FROM faults JOIN alarms USING (server_id, incident_type) WHERE event_time BETWEEN started_at AND ended_at
),
facts AS (
    SELECT incident_type, 'fault' AS fact, NULL::DOUBLE AS delay FROM faults
    UNION ALL SELECT incident_type, 'detected', min({seconds_between("started_at", "event_time")}) FROM hits
              GROUP BY incident_type, fault_id
    UNION ALL SELECT incident_type, 'alarm', NULL FROM alarms
    UNION ALL SELECT incident_type, 'unmatched', NULL FROM alarms ANTI JOIN hits USING (incident_type, reading_id)
)
SELECT incident_type, count(*) FILTER (fact = 'fault') AS fault_count, count(delay) AS detected_count,
       avg(delay) AS mean_delay_seconds, count(*) FILTER (fact = 'alarm') AS alarm_count,
       count(*) FILTER (fact = 'unmatched') AS unmatched_alarm_count
FROM alert_rules LEFT JOIN facts USING (incident_type) GROUP BY incident_type
"""
