"""DuckDB reference queries for the sensor health jobs."""

from rackwatch.operators.sensors import CORRELATION_METRIC_PAIRS
from rackwatch.plans.shared_sql import RULE_VALUE, VALID_CTE, seconds_between
from rackwatch.schema import METRICS, OPERATING_BAND_BOUNDS

_BAND_BOUNDS = ", ".join(
    str((metric, *bounds)) for metric, bounds in OPERATING_BAND_BOUNDS.items()
)
_METRIC_PAIRS = " UNION ALL ".join(
    f"SELECT server_id, '{pair}' AS metric_pair, {x} AS x, {y} AS y FROM valid"
    for pair, (x, y) in CORRELATION_METRIC_PAIRS.items()
)

OPERATING_BANDS = f"""
WITH {VALID_CTE},
edges (metric, lowest_normal, highest_normal, highest_warning) AS (VALUES {_BAND_BOUNDS}),
measured AS (UNPIVOT valid ON {", ".join(METRICS)} INTO NAME metric VALUE measurement),
racks AS (SELECT rack_id, count(*) AS readings FROM valid GROUP BY rack_id)
SELECT rack_id, metric,
       CASE WHEN measurement > highest_warning THEN 'critical' WHEN measurement > highest_normal THEN 'warning'
            WHEN measurement >= lowest_normal THEN 'normal' ELSE 'below_normal' END AS band,
       count(*) AS reading_count, count(DISTINCT server_id) AS server_count, count(*) / min(readings) AS band_share
FROM measured JOIN edges USING (metric) JOIN racks USING (rack_id) GROUP BY ALL
"""

CORRELATIONS = f"""
WITH {VALID_CTE}
SELECT server_id, metric_pair, count(*) AS reading_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, covar_pop(x, y), 0) AS covariance,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation,
       covariance > 0 AS is_positive
FROM ({_METRIC_PAIRS}) GROUP BY server_id, metric_pair
"""

SENSOR_JUMPS = f"""
WITH {VALID_CTE}
SELECT reading_id, lag(reading_id) OVER readings AS previous_reading_id, server_id, event_time,
       {seconds_between("lag(event_time) OVER readings", "event_time")} AS gap_seconds,
       cpu_utilization - lag(cpu_utilization) OVER readings AS cpu_delta,
       temperature - lag(temperature) OVER readings AS temperature_delta
FROM valid WINDOW readings AS (PARTITION BY server_id ORDER BY event_time, reading_id)
QUALIFY abs(cpu_delta) >= 15 OR abs(temperature_delta) >= 5
"""

FLATLINES = f"""
WITH {VALID_CTE},
measured AS (UNPIVOT valid ON temperature, power_consumption, fan_speed INTO NAME metric VALUE stuck_value),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, metric ORDER BY event_time, reading_id) AS step,
           row_number() OVER (PARTITION BY server_id, metric, stuck_value ORDER BY event_time, reading_id) AS occurrence
    FROM measured
)
SELECT server_id, metric, arg_min(reading_id, step) AS first_reading_id, min(event_time) AS first_time,
       max(event_time) AS last_time, count(*) AS reading_count, stuck_value
FROM runs GROUP BY server_id, metric, stuck_value, step - occurrence
HAVING reading_count >= 12 AND {seconds_between("first_time", "last_time")} >= 60
"""

OUTLIERS = f"""
WITH {VALID_CTE},
measured AS (SELECT reading_id, incident_type, server_id, {RULE_VALUE} AS metric_value FROM valid, alert_rules),
centred AS (SELECT *, median(metric_value) OVER (PARTITION BY server_id, incident_type) AS baseline FROM measured),
scaled AS (
    SELECT *, 1.4826::DOUBLE * median(abs(metric_value - baseline)) OVER peers AS spread FROM centred
    WINDOW peers AS (PARTITION BY server_id, incident_type) QUALIFY count(*) OVER peers >= 30
)
SELECT *, (metric_value - baseline) / spread AS score FROM scaled WHERE spread > 0 AND abs(score) > 6
"""
