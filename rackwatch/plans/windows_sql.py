"""DuckDB SQL equivalents of the window aggregation jobs."""

from rackwatch.plans.shared_sql import (
    IS_VALID,
    LATER_TOPIC_CTE,
    TOPIC_CTE,
    VALID_CTE,
    VALID_TOPIC_CTE,
    round_half_up_via_string,
    round_half_up,
    floor_to_slot,
)

_WINDOWED_CTE = f"""
windowed AS (
    SELECT valid.*, {floor_to_slot("event_time", 1)} - to_minutes(back) AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end
    FROM valid, range(10) AS minutes (back)
)"""

# The (reading, window) pairs not dropped by the watermark when readings arrive in ten-minute micro-batches.
_WITHIN_WATERMARK_CTE = f"""
marks AS (
    SELECT delivery_start,
           max(max(event_time)) OVER (ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS mark
    FROM (SELECT {floor_to_slot("received_at", 10)} AS delivery_start, event_time FROM valid) GROUP BY delivery_start
),
in_time AS (
    SELECT * FROM windowed JOIN marks ON delivery_start = {floor_to_slot("received_at", 10)}
    WHERE mark IS NULL OR window_end > mark
)"""

_CPU_AGGREGATES = f"""
{round_half_up("avg(cpu_utilization)")} AS avg_cpu_utilization,
{round_half_up_via_string("max(cpu_utilization)")} AS max_cpu_utilization"""
_MEMORY_POWER_AGGREGATES = f"""
{round_half_up("avg(memory_utilization)")} AS avg_memory_utilization,
{round_half_up("avg(power_consumption)")} AS avg_power_consumption"""
_THERMAL_AGGREGATES = f"""
{round_half_up("avg(temperature)")} AS avg_rack_temperature,
{round_half_up_via_string("max(temperature)")} AS max_rack_temperature"""

_SERVER_CPU = f"window_start, window_end, server_id, rack_id, {_CPU_AGGREGATES} FROM windowed GROUP BY ALL"
_SERVER_MEMORY_POWER = f"window_start, window_end, server_id, {_MEMORY_POWER_AGGREGATES} FROM windowed GROUP BY ALL"
_RACK_THERMAL = f"window_start, window_end, rack_id, {_THERMAL_AGGREGATES} FROM windowed GROUP BY ALL"

SERVER_CPU_WINDOWS = f"WITH {VALID_CTE}, {_WINDOWED_CTE} SELECT {_SERVER_CPU}"

SERVER_MEMORY_POWER_WINDOWS = (
    f"WITH {VALID_CTE}, {_WINDOWED_CTE} SELECT {_SERVER_MEMORY_POWER}"
)

RACK_THERMAL_WINDOWS = f"WITH {VALID_CTE}, {_WINDOWED_CTE} SELECT {_RACK_THERMAL}"

_REPORTS_UNION = f"""
SELECT 'server_cpu' AS table_name, {_SERVER_CPU}
UNION ALL BY NAME SELECT 'server_memory_power' AS table_name, {_SERVER_MEMORY_POWER}
UNION ALL BY NAME SELECT 'rack_thermal' AS table_name, {_RACK_THERMAL}
"""

TOPIC_WINDOW_TABLES = f"WITH {VALID_TOPIC_CTE}, {_WINDOWED_CTE} {_REPORTS_UNION}"

WINDOW_TABLES_AFTER_TWO_RUNS = f"""
WITH {TOPIC_CTE}, {LATER_TOPIC_CTE},
valid AS (
    SELECT *, NULL::TIMESTAMPTZ AS mark FROM topic WHERE {IS_VALID}
    UNION ALL
    SELECT *, (SELECT max(event_time) - INTERVAL 10 MINUTE FROM topic WHERE {IS_VALID}) FROM later WHERE {IS_VALID}
),
windowed AS (WITH {_WINDOWED_CTE} SELECT * FROM windowed WHERE mark IS NULL OR window_end > mark)
{_REPORTS_UNION}
"""

TUMBLING_CPU_WINDOWS = f"""
WITH {VALID_CTE}
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, server_id, rack_id,
       count(*) AS reading_count, {_CPU_AGGREGATES}
FROM (SELECT *, {floor_to_slot("event_time", 10)} AS window_start FROM valid) GROUP BY ALL
"""

FINAL_RACK_WINDOWS = f"""
WITH {VALID_CTE}, {_WINDOWED_CTE}
SELECT window_start, window_end, rack_id, count(*) AS reading_count, {_THERMAL_AGGREGATES}
FROM windowed WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM valid) GROUP BY ALL
"""

RACK_WINDOW_UPDATES = f"""
WITH {VALID_CTE}, {_WINDOWED_CTE}, {_WITHIN_WATERMARK_CTE},
changed AS (SELECT DISTINCT delivery_start, window_start, rack_id FROM in_time)
SELECT changed.delivery_start, window_start, window_end, rack_id, count(*) AS reading_count, {_THERMAL_AGGREGATES}
FROM changed JOIN in_time USING (window_start, rack_id) WHERE in_time.delivery_start <= changed.delivery_start
GROUP BY ALL
"""

WATERMARKED_CPU_WINDOWS = f"""
WITH {VALID_CTE}, {_WINDOWED_CTE}, {_WITHIN_WATERMARK_CTE}
SELECT window_start, window_end, server_id, rack_id, count(*) AS reading_count, {_CPU_AGGREGATES} FROM in_time GROUP BY ALL
"""

HOTTEST_RACKS = f"""
WITH {VALID_CTE}, {_WINDOWED_CTE},
peaks AS (
    SELECT * FROM windowed
    QUALIFY row_number() OVER (PARTITION BY window_start, rack_id ORDER BY temperature DESC, server_id) = 1
)
SELECT window_start, window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY temperature DESC, rack_id))::INTEGER AS heat_rank,
       rack_id, temperature AS max_rack_temperature, server_id AS hottest_server_id
FROM peaks QUALIFY heat_rank <= 3
"""
