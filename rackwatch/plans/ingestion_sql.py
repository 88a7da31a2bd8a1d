"""DuckDB reference queries for the ingestion jobs."""

from rackwatch.plans.shared_sql import (
    FIELDS,
    IS_VALID,
    LATER_TOPIC_CTE,
    TOPIC_CTE,
    VALID_CTE,
    build_decode_query,
)
from rackwatch.schema import ID_FIELDS, METRIC_BOUNDS

_FIELD_PREDICATES = (
    {"event_time": "event_time IS NOT NULL"}
    | {name: f"{name} <> ''" for name in ID_FIELDS}
    | {
        name: f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in METRIC_BOUNDS.items()
    }
)
_FAILED_FIELDS = ", ".join(
    f"CASE WHEN {predicate} THEN NULL ELSE '{name}' END"
    for name, predicate in sorted(_FIELD_PREDICATES.items())
)

_CAPTURED_CTE = f"""
files AS (SELECT file_name, split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS parts FROM capture_files),
all_lines AS (SELECT file_name, generate_subscripts(parts, 1)::BIGINT AS line_no, unnest(parts) AS line FROM files),
filled_lines AS (SELECT * FROM all_lines WHERE trim(line, ' ' || chr(9)) <> ''),
captured AS ({build_decode_query("filled_lines", "line")})"""

DECODED_RECORDS = (
    f"WITH {TOPIC_CTE} SELECT partition_id, msg_offset, {FIELDS} FROM topic"
)

LATER_RECORDS = (
    f"WITH {LATER_TOPIC_CTE} SELECT partition_id, msg_offset, {FIELDS} FROM later"
)

UNREAD_RECORDS = f"""
{DECODED_RECORDS} LEFT JOIN consumer_offsets USING (partition_id) WHERE next_offset IS NULL OR msg_offset >= next_offset
"""

READINGS_WITH_VALIDITY = (
    f"SELECT reading_id, {FIELDS}, {IS_VALID} AS is_valid FROM telemetry"
)

VALID_READINGS = f"WITH {VALID_CTE} SELECT * FROM valid"

QUARANTINED_READINGS = (
    f"SELECT *, false AS is_valid FROM telemetry WHERE NOT {IS_VALID}"
)

REJECTED_RECORDS = f"""
WITH {TOPIC_CTE}
SELECT partition_id, msg_offset, broker_time, msg_value, event_time, server_id, rack_id,
       concat_ws(',', {_FAILED_FIELDS}) AS failed_fields
FROM topic WHERE NOT {IS_VALID}
"""

DISTINCT_READINGS = f"WITH {VALID_CTE} SELECT DISTINCT {FIELDS} FROM valid"

LATEST_READINGS = f"""
WITH {VALID_CTE} SELECT reading_id, {FIELDS} FROM valid
QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY event_time DESC, reading_id DESC) = 1
"""

CAPTURED_LINES = f"WITH {_CAPTURED_CTE} SELECT file_name, line_no, {FIELDS}, {IS_VALID} AS is_valid FROM captured"

BACKFILLED_READINGS = f"""
WITH {VALID_CTE}, {_CAPTURED_CTE},
kept AS (
    SELECT {FIELDS} FROM valid
    QUALIFY row_number() OVER (PARTITION BY server_id, event_time ORDER BY reading_id DESC) = 1
),
recovered AS (
    SELECT {FIELDS} FROM captured WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY server_id, event_time ORDER BY file_name DESC, line_no DESC) = 1
),
different AS (SELECT * FROM recovered EXCEPT SELECT * FROM kept)
SELECT *, 'kept' AS merge_action FROM kept ANTI JOIN different USING (server_id, event_time)
UNION ALL SELECT *, 'updated' FROM different SEMI JOIN kept USING (server_id, event_time)
UNION ALL SELECT *, 'inserted' FROM different ANTI JOIN kept USING (server_id, event_time)
"""
