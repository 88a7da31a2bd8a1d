"""DuckDB reference queries for the data quality jobs."""

from rackwatch.plans.shared_sql import (
    IS_VALID,
    TOPIC_CTE,
    VALID_CTE,
    seconds_between,
    floor_to_slot,
)
from rackwatch.schema import (
    DECISION_FIELDS,
    ID_FIELDS,
    METRIC_BOUNDS,
    METRICS,
    PAYLOAD_SCHEMA,
)

_REJECT_REASON_CASES = (
    {"event_time": ""}
    | {name: f"WHEN {name} = '' THEN 'empty'" for name in ID_FIELDS}
    | {
        name: f"WHEN isnan({name}) THEN 'nan' "
        f"WHEN {name} < {low} THEN 'below_min' WHEN {name} > {high} THEN 'above_max'"
        for name, (low, high) in METRIC_BOUNDS.items()
    }
)
_CHECKED_FIELDS = " UNION ALL ".join(
    f"SELECT reading_id, '{name}' AS field_name, "
    f"CASE WHEN {name} IS NULL THEN 'null' {cases} END AS reason FROM telemetry"
    for name, cases in _REJECT_REASON_CASES.items()
)
_CLAMPED_METRICS = ", ".join(
    f"if(NOT isnan({name}), least(greatest({name}, {low}), {high}), {name}) AS {name}"
    for name, (low, high) in METRIC_BOUNDS.items()
)
_OUT_OF_BOUNDS_COUNT = " + ".join(
    f"if(NOT isnan({name}) AND {name} NOT BETWEEN {low} AND {high}, 1, 0)"
    for name, (low, high) in METRIC_BOUNDS.items()
)

REJECT_COUNTS = f"""
WITH defects AS (
    SELECT *, count(*) OVER (PARTITION BY reading_id) AS in_reading FROM ({_CHECKED_FIELDS}) WHERE reason IS NOT NULL
)
SELECT field_name, reason, count(*) AS reading_count, count(*) FILTER (in_reading = 1) AS sole_cause_count
FROM defects GROUP BY ALL
"""

QUARANTINE_RATES = f"""
SELECT {floor_to_slot("received_at", 10)} AS slot_start, coalesce(rack_id, '') AS rack_id, count(*) AS reading_count,
       count(*) FILTER (NOT {IS_VALID}) AS quarantined_count, quarantined_count / reading_count AS quarantined_share
FROM telemetry GROUP BY 1, 2
"""

MALFORMED_IDS = """
WITH ids AS (
    SELECT 'server_id' AS field_name, server_id AS id_value, received_at FROM telemetry
    WHERE NOT regexp_full_match(server_id, 'SRV[0-9]{3,}')
    UNION ALL
    SELECT 'rack_id', rack_id, received_at FROM telemetry WHERE NOT regexp_full_match(rack_id, 'RACK[0-9]{2,}')
)
SELECT field_name, id_value, count(*) AS reading_count, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM ids WHERE id_value <> '' GROUP BY ALL
"""

CLAMPED_READINGS = f"""
SELECT *, {IS_VALID} AS is_valid FROM (
    SELECT reading_id, event_time, server_id, rack_id, {_CLAMPED_METRICS}, {_OUT_OF_BOUNDS_COUNT} AS clamped_count
    FROM telemetry
)
"""

CONFLICTING_READINGS = f"""
WITH {VALID_CTE}
SELECT server_id, event_time, count(*) AS reading_count,
       count(DISTINCT (rack_id, {", ".join(METRICS)})) AS version_count,
       min(reading_id) AS first_reading_id, min(cpu_utilization) AS min_cpu_utilization,
       max(cpu_utilization) AS max_cpu_utilization
FROM valid GROUP BY server_id, event_time HAVING version_count > 1
"""

LATE_READINGS = f"""
WITH {VALID_CTE},
fronts AS (
    SELECT reading_id, server_id, rack_id, event_time, received_at,
           max(event_time) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS front_time
    FROM valid
)
SELECT *, {seconds_between("event_time", "front_time")} AS behind_seconds,
       {seconds_between("event_time", "received_at")} AS delay_seconds
FROM fronts WHERE behind_seconds > 600
"""

PAYLOAD_PROBLEMS = f"""
WITH texts AS (SELECT try(decode(msg_value)) AS payload FROM telemetry_topic),
docs AS MATERIALIZED (SELECT CASE WHEN json_valid(payload) THEN payload END AS doc FROM texts),
objects AS (SELECT doc FROM docs WHERE json_type(doc) = 'OBJECT'),
expected AS (
    SELECT key_name, json_type(doc, '$.' || key_name) AS kind
    FROM objects, unnest({PAYLOAD_SCHEMA.names}) AS k (key_name)
),
problems AS (
    SELECT 'not_object' AS problem, '' AS key_name FROM docs WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT CASE WHEN kind IS NULL THEN 'missing_key' WHEN kind = 'NULL' THEN 'null_value'
                WHEN if(key_name IN {METRICS}, kind NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'), kind <> 'VARCHAR')
                THEN 'wrong_type' END, key_name
    FROM expected
    UNION ALL
    SELECT if(key_name IN {DECISION_FIELDS}, 'forbidden_key', 'unknown_key'), key_name
    FROM (SELECT unnest(list_distinct(json_keys(doc))) AS key_name FROM objects)
    WHERE key_name NOT IN {tuple(PAYLOAD_SCHEMA.names)}
)
SELECT problem, key_name, count(*) AS record_count FROM problems WHERE problem IS NOT NULL GROUP BY ALL
"""

OFFSET_GAPS = """
WITH records AS (
    SELECT *, lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS offset_before
    FROM telemetry_topic LEFT JOIN consumer_offsets USING (partition_id)
)
SELECT partition_id, coalesce(offset_before + 1, next_offset) AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_count, if(offset_before IS NULL, 'expired', 'hole') AS kind,
       broker_time AS resumed_at
FROM records WHERE missing_count > 0
"""

PARTITION_HEALTH = f"""
WITH {TOPIC_CTE}
SELECT partition_id, count(*) AS record_count, count(*) / (SELECT count(*) FROM topic) AS record_share,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes, count(DISTINCT msg_key) AS key_count,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_count,
       count(*) FILTER (server_id <> '' AND msg_key IS DISTINCT FROM encode(server_id)) AS wrong_key_count
FROM topic LEFT JOIN consumer_offsets USING (partition_id) GROUP BY partition_id
"""
