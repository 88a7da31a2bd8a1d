"""DuckDB reference queries for the least-squares fits."""

from rackwatch.plans.shared_sql import VALID_CTE

POWER_MODELS = f"""
WITH {VALID_CTE},
lines AS (
    SELECT server_id, regr_intercept(power_consumption, cpu_utilization) AS idle_watts,
           regr_slope(power_consumption, cpu_utilization) AS watts_per_cpu
    FROM valid GROUP BY server_id HAVING count(DISTINCT cpu_utilization) > 1
)
SELECT server_id, count(*) AS reading_count, idle_watts, watts_per_cpu,
       sqrt(avg((power_consumption - idle_watts - watts_per_cpu * cpu_utilization) ** 2)) AS rmse
FROM valid LEFT JOIN lines USING (server_id) GROUP BY server_id, idle_watts, watts_per_cpu HAVING reading_count >= 30
"""

# Fit the two predictors sequentially, using the residuals of CPU load regressed on the previous temperature.
THERMAL_MODELS = f"""
WITH {VALID_CTE},
kept AS (SELECT * FROM valid QUALIFY reading_id = min(reading_id) OVER (PARTITION BY server_id, event_time)),
pairs AS (
    SELECT b.server_id, a.temperature AS earlier, b.cpu_utilization AS cpu, b.temperature
    FROM kept a JOIN kept b ON a.server_id = b.server_id AND a.event_time + INTERVAL 5 SECOND = b.event_time
),
unexplained AS (
    SELECT *, cpu - regr_intercept(cpu, earlier) OVER own - regr_slope(cpu, earlier) OVER own * earlier AS other_cpu
    FROM pairs WINDOW own AS (PARTITION BY server_id) QUALIFY count(DISTINCT earlier) OVER own > 1
),
gains AS (
    SELECT server_id, regr_slope(temperature, other_cpu) AS cpu_gain FROM unexplained
    GROUP BY server_id HAVING max(abs(other_cpu)) > 1e-7
),
planes AS (
    SELECT server_id, regr_intercept(temperature - cpu_gain * cpu, earlier) AS intercept,
           regr_slope(temperature - cpu_gain * cpu, earlier) AS carry_over, cpu_gain
    FROM pairs JOIN gains USING (server_id) GROUP BY server_id, cpu_gain
)
SELECT server_id, count(*) AS pair_count, intercept, carry_over, cpu_gain,
       sqrt(avg((temperature - intercept - carry_over * earlier - cpu_gain * cpu) ** 2)) AS rmse
FROM pairs LEFT JOIN planes USING (server_id)
GROUP BY server_id, intercept, carry_over, cpu_gain HAVING pair_count >= 30
"""
