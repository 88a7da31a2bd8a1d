"""Validate readings, quarantine invalid rows, report reject reasons and clamp out-of-range metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from rackwatch.functions.sql import (
    columns,
    explode_rows,
    comma_join,
    literal,
    to_aliased_columns,
    struct_of,
)
from rackwatch.schema import (
    DECISION_FIELDS,
    ID_FIELDS,
    ID_PATTERNS,
    METRIC_BOUNDS,
    METRICS,
    READING_FIELDS,
)

# Simple comparisons allow Parquet predicate pushdown. NaN sorts above every bound, so it fails the range check.
_VALIDATION_PREDICATE = " AND ".join(
    [
        "event_time IS NOT NULL",
        *(f"{name} IS NOT NULL AND {name} != ''" for name in ID_FIELDS),
        *(
            f"{name} >= {low}D AND {name} <= {high}D"
            for name, (low, high) in METRIC_BOUNDS.items()
        ),
    ]
)

# True if a reading has an event time, both IDs and every metric in range. Never null.
IS_VALID = f"coalesce({_VALIDATION_PREDICATE}, false)"


def require_reading_schema(readings: DataFrame) -> None:
    """Raise ValueError if a required field is missing, a metric is not a double or an alert field is present."""
    field_types = {field.name: field.dataType for field in readings.schema}
    errors = [
        f"{name} is missing" for name in READING_FIELDS if name not in field_types
    ]
    errors += [
        f"{name} is not a double"
        for name in METRICS
        if field_types.get(name, DoubleType()) != DoubleType()
    ]
    errors += [
        f"{name} is an alert field" for name in DECISION_FIELDS if name in field_types
    ]
    if errors:
        raise ValueError("not raw telemetry: " + "; ".join(errors))


def with_validity_flag(readings: DataFrame) -> DataFrame:
    """Add an `is_valid` column to the readings."""
    require_reading_schema(readings)
    return readings.withColumns(columns(is_valid=IS_VALID))


def valid_readings(readings: DataFrame) -> DataFrame:
    require_reading_schema(readings)
    return readings.filter(_VALIDATION_PREDICATE)


def get_quarantined_readings(readings: DataFrame) -> DataFrame:
    """Return the rows that `valid_readings` excludes, including those with null metrics, with `is_valid` added."""
    return with_validity_flag(readings).filter("NOT is_valid")


def split_by_validity(
    readings: DataFrame, null_policy: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid and quarantined DataFrames.

    Every row appears in exactly one of them, except that `null_policy="drop"` discards readings
    that fail validation only because of null metrics.
    """
    if null_policy not in ("quarantine", "drop"):
        raise ValueError(
            f"the null policy must be 'quarantine' or 'drop', not '{null_policy}'"
        )
    quarantine_candidates = (
        readings.filter(f"NOT ({_VALIDATION_PREDICATE})")
        if null_policy == "drop"
        else readings
    )
    return valid_readings(readings), get_quarantined_readings(quarantine_candidates)


def failed_fields_expr() -> str:
    """Build a SQL expression listing the fields that fail validation, comma-separated in alphabetical order."""
    name_exprs = comma_join(
        f"if({_reject_reason_expr(name)} IS NULL, NULL, '{name}')"
        for name in sorted(READING_FIELDS)
    )
    return f"concat_ws(',', {name_exprs})"


def count_rejects(readings: DataFrame) -> DataFrame:
    """Count rejected readings per field and reason, and how many of them failed only that check."""
    reason_structs = comma_join(
        struct_of({"field_name": literal(name), "reason": _reject_reason_expr(name)})
        for name in READING_FIELDS
    )
    return (
        get_quarantined_readings(readings)
        .selectExpr(
            f"filter(array({reason_structs}), defect -> defect.reason IS NOT NULL) AS defects"
        )
        .selectExpr("inline(defects)", "size(defects) = 1 AS is_sole")
        .groupBy("field_name", "reason")
        .agg(
            *to_aliased_columns(
                reading_count="count(*)", sole_cause_count="count_if(is_sole)"
            )
        )
    )


def find_malformed_ids(readings: DataFrame) -> DataFrame:
    """Find non-empty server and rack IDs that do not match the naming convention."""

    def malformed_id_exprs(name: str) -> dict[str, str]:
        pattern = literal(rf"\A({ID_PATTERNS[name]})?\z")
        return {
            "field_name": literal(name),
            "id_value": f"if({name} RLIKE {pattern}, NULL, {name})",
        }

    return (
        readings.select(explode_rows(map(malformed_id_exprs, ID_FIELDS)), "received_at")
        .filter("id_value IS NOT NULL")
        .groupBy("field_name", "id_value")
        .agg(
            *to_aliased_columns(
                reading_count="count(*)",
                first_received="min(received_at)",
                last_received="max(received_at)",
            )
        )
    )


def clamp_to_bounds(readings: DataFrame) -> DataFrame:
    """Clamp out-of-range metrics to the nearest bound, leaving nulls and NaN unchanged."""
    clamp_exprs = {
        name: f"CASE WHEN {name} < {low}D THEN {low}D WHEN nanvl({name}, 0) > {high}D THEN {high}D ELSE {name} END"
        for name, (low, high) in METRIC_BOUNDS.items()
    }
    clamped_count_expr = " + ".join(
        f"int(NOT {name} <=> {expr})" for name, expr in clamp_exprs.items()
    )
    return with_validity_flag(
        readings.withColumns(columns(**clamp_exprs, clamped_count=clamped_count_expr))
    )


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find (server, event time) pairs with conflicting readings. Exact duplicates are not conflicts."""
    versions = readings.groupBy(*READING_FIELDS).agg(
        *to_aliased_columns(copies="count(*)", reading_id="min(reading_id)")
    )
    version_stats = versions.groupBy("server_id", "event_time").agg(
        *to_aliased_columns(
            reading_count="sum(copies)",
            version_count="count(*)",
            first_reading_id="min(reading_id)",
            min_cpu_utilization="min(cpu_utilization)",
            max_cpu_utilization="max(cpu_utilization)",
        )
    )
    return version_stats.filter("version_count > 1")


def _reject_reason_expr(name: str) -> str:
    """Build a SQL expression that gives a field's reject reason, or null if the field is valid."""
    conditions = {"null": f"{name} IS NULL"}
    if name in ID_FIELDS:
        conditions["empty"] = f"{name} = ''"
    if name in METRIC_BOUNDS:
        low, high = METRIC_BOUNDS[name]
        conditions |= {
            "nan": f"isnan({name})",
            "below_min": f"{name} < {low}D",
            "above_max": f"{name} > {high}D",
        }
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in conditions.items()
        )
        + " END"
    )
