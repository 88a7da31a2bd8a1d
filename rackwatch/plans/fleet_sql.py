"""DuckDB reference queries for the fleet jobs."""

from rackwatch.plans.shared_sql import VALID_CTE, seconds_between, floor_to_slot
from rackwatch.schema import METRICS

_OWNERSHIP_PREDICATE = "server_no BETWEEN coalesce(server_start_index, server_no) AND coalesce(server_end_index, server_no)"
_SERVER_WINDOW = "(PARTITION BY server_id ORDER BY event_time, reading_id)"

TOPOLOGY = f"""
WITH {VALID_CTE}
SELECT if(grouping(rack_id) = 0, 'rack', 'fleet') AS scope, coalesce(rack_id, '') AS rack_id,
       count(DISTINCT server_id) AS server_count, count(DISTINCT valid.rack_id) AS rack_count, count(*) AS reading_count
FROM valid GROUP BY ROLLUP (valid.rack_id)
"""

SEVEN_SHARDS = """
SELECT *, min(server_index) OVER shard AS shard_start, max(server_index) OVER shard AS shard_end
FROM (
    SELECT server_id, server_no, row_number() OVER fleet AS server_index,
           (ntile(7) OVER fleet - 1)::INTEGER AS shard_index
    FROM servers WINDOW fleet AS (ORDER BY server_no, server_id)
)
WINDOW shard AS (PARTITION BY shard_index)
"""

SHARD_COVERAGE = f"""
SELECT server_id, server_no, count(producer_name) AS owner_count,
       coalesce(string_agg(producer_name, ',' ORDER BY producer_name), '') AS owners,
       CASE owner_count WHEN 0 THEN 'unowned' WHEN 1 THEN 'ok' ELSE 'duplicated' END AS verdict
FROM servers LEFT JOIN producers ON {_OWNERSHIP_PREDICATE} GROUP BY server_id, server_no
"""

INVENTORY_FINDINGS = f"""
WITH {VALID_CTE},
reported AS (
    SELECT server_id, rack_id AS reported_rack_id, event_time AS last_seen FROM valid
    QUALIFY lead(reading_id) OVER {_SERVER_WINDOW} IS NULL
)
SELECT server_id, rack_id AS listed_rack_id, reported_rack_id, last_seen,
       CASE WHEN server_no IS NULL THEN 'unlisted' WHEN last_seen IS NULL THEN 'never_reported'
            WHEN {seconds_between("last_seen", "(SELECT max(event_time) FROM valid)")} >= 1800 THEN 'silent'
            WHEN rack_id <> reported_rack_id THEN 'wrong_rack' ELSE 'ok' END AS finding
FROM servers FULL JOIN reported USING (server_id)
"""

COMPLETENESS = f"""
WITH {VALID_CTE},
owned AS (
    SELECT server_id, min(interval_seconds) AS interval_seconds FROM servers JOIN producers ON {_OWNERSHIP_PREDICATE}
    WHERE interval_seconds > 0 GROUP BY server_id
),
moments AS (
    SELECT server_id, {seconds_between("TIMESTAMPTZ '2026-11-17 23:00:00+00'", "event_time")} AS elapsed, true AS is_reading
    FROM valid WHERE elapsed >= 0 AND elapsed < 7200
    UNION ALL SELECT server_id, unnest([0, 7200]), false FROM owned
),
gaps AS (SELECT *, elapsed - lag(elapsed) OVER (PARTITION BY server_id ORDER BY elapsed) AS gap FROM moments)
SELECT server_id, interval_seconds, ceil(7200 / interval_seconds)::BIGINT AS expected_slots,
       count(DISTINCT floor(elapsed / interval_seconds)) FILTER (is_reading) AS covered_slots,
       covered_slots / expected_slots AS completeness, max(gap) AS longest_gap_seconds
FROM owned JOIN gaps USING (server_id) GROUP BY server_id, interval_seconds
"""

REPORTING_SESSIONS = f"""
WITH {VALID_CTE},
gaps AS (SELECT *, {seconds_between(f"lag(event_time) OVER {_SERVER_WINDOW}", "event_time")} AS gap FROM valid),
numbered AS (SELECT *, count(*) FILTER (gap >= 1800) OVER {_SERVER_WINDOW} AS session_no FROM gaps)
SELECT server_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS reading_count,
       count(DISTINCT rack_id) AS rack_count, max(cpu_utilization) AS max_cpu_utilization,
       max(temperature) AS max_temperature
FROM numbered GROUP BY server_id, session_no
"""

PROFILE_USAGE = f"""
WITH {VALID_CTE}
SELECT {floor_to_slot("event_time", 10)} AS window_start,
       if(server_no IS NULL, 'UNLISTED', coalesce(workload_profile, 'UNLABELLED')) AS workload_profile,
       count(*) AS reading_count, avg(cpu_utilization) AS avg_cpu_utilization,
       avg(memory_utilization) AS avg_memory_utilization, avg(disk_utilization) AS avg_disk_utilization,
       avg(network_in) AS avg_network_in, avg(power_consumption) AS avg_power_consumption
FROM valid LEFT JOIN servers USING (server_id) GROUP BY 1, 2
"""

HOURLY_ENERGY = f"""
WITH {VALID_CTE},
stretches AS (SELECT *, lead(event_time) OVER {_SERVER_WINDOW} AS next_time FROM valid),
shares AS (
    SELECT *, {floor_to_slot("event_time", 60)} + to_hours(ahead) AS hour_start,
           {seconds_between("greatest(event_time, hour_start)", "least(next_time, hour_start + INTERVAL 1 HOUR)")} AS share
    FROM stretches, range(2) AS hours (ahead) WHERE {seconds_between("event_time", "next_time")} < 1800
)
SELECT rack_id, hour_start, count(DISTINCT server_id) AS server_count, sum(share) AS covered_seconds,
       sum(power_consumption * share) / 3600000 AS energy_kwh
FROM shares WHERE share > 0 GROUP BY ALL
"""

PEAK_POWER = f"""
WITH {VALID_CTE},
by_server AS (
    SELECT rack_id, server_id, {floor_to_slot("event_time", 1)} AS minute_start, avg(power_consumption) AS watts
    FROM valid GROUP BY ALL
),
draws AS (
    SELECT rack_id, minute_start, sum(watts) AS draw, count(*) AS reporting,
           sum(watts) >= max(sum(watts)) OVER (PARTITION BY rack_id) - 1e-6 AS is_peak
    FROM by_server GROUP BY rack_id, minute_start
)
SELECT rack_id, count(*) AS minute_count, max(draw) AS peak_watts, avg(draw) AS mean_watts,
       min(minute_start) FILTER (is_peak) AS peak_minute,
       arg_min(reporting, minute_start) FILTER (is_peak) AS peak_server_count
FROM draws GROUP BY rack_id
"""

HOURLY_ROLLUPS = f"""
WITH {VALID_CTE},
measured AS (UNPIVOT valid ON {", ".join(METRICS)} INTO NAME metric VALUE measurement),
scoped AS (
    SELECT *, unnest(['server', 'rack', 'fleet']) AS scope, unnest([server_id, rack_id, '']) AS scope_id FROM measured
)
SELECT {floor_to_slot("event_time", 60)} AS hour_start, scope, scope_id, metric, count(*) AS reading_count,
       min(measurement) AS min_value, max(measurement) AS max_value, avg(measurement) AS avg_value,
       stddev_pop(measurement) AS stddev_value
FROM scoped GROUP BY ALL
"""
