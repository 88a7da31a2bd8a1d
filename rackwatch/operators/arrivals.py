"""Arrival handling for readings: late data, deduplication, latest records, sessionization and backfills."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, comma_join, to_aliased_columns
from rackwatch.functions.times import (
    MINUTE,
    TEN_MINUTES,
    at_least_apart,
    from_micros,
    seconds_between,
    shift_timestamp,
    slot_start,
)
from rackwatch.operators.validation import with_validity_flag
from rackwatch.operators.windows import WindowReport
from rackwatch.rules import INACTIVITY_TIMEOUT
from rackwatch.scaling.skew import join_lookup
from rackwatch.scaling.timeline import Timeline, highest, forward_fill
from rackwatch.schema import ARRIVAL_FIELDS, ID_FIELDS, METRICS, READING_FIELDS
from rackwatch.storage import materialize

READING_KEY = ("event_time", "server_id")
_VALUE_COLUMNS_SQL = comma_join(["rack_id", *METRICS])

# Fraction of readings rejected, by arrival time and rack. Computed from the output of `get_rack_validity`.
QUARANTINE_RATES = WindowReport(
    "quarantine_rates",
    keys=("rack_id",),
    more_totals={"quarantined_count": ("count_if(NOT is_valid)", "sum")},
    more_figures={"quarantined_share": "quarantined_count / reading_count"},
    time="received_at",
)


def get_max_time(rows: DataFrame, time_expr: str = "event_time") -> datetime | None:
    return from_micros(rows.selectExpr(f"unix_micros(max({time_expr}))").first()[0])


def get_arrival_field(rows: DataFrame) -> str | None:
    return next((name for name in ARRIVAL_FIELDS if name in rows.columns), None)


def cap_event_time(
    rows: DataFrame, max_clock_skew: timedelta | None, time_expr: str = "event_time"
) -> str:
    """Return SQL that caps `time_expr` at the arrival time plus `max_clock_skew`, if both are available."""
    arrival_col = get_arrival_field(rows)
    return (
        time_expr
        if max_clock_skew is None or arrival_col is None
        else f"least({time_expr}, {shift_timestamp(arrival_col, max_clock_skew)})"
    )


def find_late_readings(
    readings: DataFrame, allowed_lateness: timedelta = TEN_MINUTES
) -> DataFrame:
    """Return readings more than `allowed_lateness` behind the high-water mark (`front_time`).

    The high-water mark is the maximum event time among earlier arrivals. Only the first arrival of an event time
    can advance it, and a reading can be late only if it trails the mark at the end of its arrival minute.
    Only those few rows are therefore shuffled and sorted by arrival time.
    """
    is_late = f"{shift_timestamp('event_time', allowed_lateness)} < front_time"
    reading_cols = ["reading_id", "server_id", "rack_id", "event_time", "received_at"]
    readings = readings.select(
        *reading_cols, *to_aliased_columns(minute=slot_start("received_at", MINUTE))
    )
    first_arrivals = materialize(
        readings.groupBy("minute", "event_time").agg(
            *to_aliased_columns(received_at="min(received_at)")
        )
    )

    max_time_per_minute = first_arrivals.groupBy("minute").agg(
        *to_aliased_columns(front_time="max(event_time)")
    )
    high_water_marks = (
        Timeline.of(max_time_per_minute, [], ["minute"])
        .scan(front_time=highest("front_time"))
        .rows()
    )
    late_candidates = materialize(
        join_lookup(readings, high_water_marks, ["minute"])
        .filter(is_late)
        .select(reading_cols)
    )

    # Candidates sort first on arrival-time ties, so they are compared only with strictly earlier arrivals.
    events = late_candidates.unionByName(
        first_arrivals, allowMissingColumns=True
    ).withColumns(columns(is_first="reading_id IS NULL"))
    return (
        Timeline.of(events, [], ["received_at", "is_first", "reading_id", "event_time"])
        .scan(front_time=highest("if(is_first, event_time, NULL)"))
        .rows()
        .filter(f"NOT is_first AND {is_late}")
        .selectExpr(
            *reading_cols,
            "front_time",
            f"{seconds_between('event_time', 'front_time')} AS behind_seconds",
            f"{seconds_between('event_time', 'received_at')} AS delay_seconds",
        )
    )


def get_rack_validity(readings: DataFrame) -> DataFrame:
    """Return each reading's arrival time, rack and validity flag. A null `rack_id` becomes an empty string."""
    return with_validity_flag(readings).selectExpr(
        "received_at", "coalesce(rack_id, '') AS rack_id", "is_valid"
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings on all thirteen fields. Duplicates are combined map-side, before the shuffle."""
    # Adding zero normalizes -0.0 to 0.0.
    return readings.selectExpr(
        "event_time", *ID_FIELDS, *(f"{name} + 0D AS {name}" for name in METRICS)
    ).distinct()


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each server's latest reading by event time. Ties go to the last arrival."""
    latest_expr = f"max_by(struct(reading_id, {comma_join(READING_FIELDS)}), struct(event_time, reading_id))"
    return (
        readings.groupBy("server_id")
        .agg(*to_aliased_columns(newest=latest_expr))
        .select("newest.*")
    )


def aggregate_activity(
    readings: DataFrame, inactivity_timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Aggregate readings by server, rack and time bucket. Gaps within a bucket are always below `inactivity_timeout`."""
    activity_cols = to_aliased_columns(
        slot_start=slot_start("event_time", inactivity_timeout),
        first_time="event_time",
        last_time="event_time",
        reading_count="1L",
        max_cpu_utilization="cpu_utilization",
        max_temperature="temperature",
    )
    return merge_activity(readings.select(*ID_FIELDS, *activity_cols))


def merge_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*ID_FIELDS, "slot_start").agg(
        *to_aliased_columns(**_activity_aggregates())
    )


def sessionize_activity(
    activity: DataFrame, inactivity_timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Group `aggregate_activity` output into per-server sessions, split at gaps of at least `inactivity_timeout`."""
    continues_session = (
        f"NOT {at_least_apart('heard_at', 'first_time', inactivity_timeout)}"
    )
    return (
        Timeline.of(activity, ["server_id"], ["first_time", "rack_id"])
        .scan(heard_at=highest("last_time", own_row=False))
        .scan(session=forward_fill(f"if({continues_session}, NULL, first_time)"))
        .rows()
        .groupBy("server_id", "session")
        .agg(
            *to_aliased_columns(
                **_activity_aggregates(rack_count="count(DISTINCT rack_id)")
            )
        )
        .drop("session")
    )


def build_stored_history(readings: DataFrame) -> DataFrame:
    """Build a history from stored readings, keeping the highest `reading_id` per server and event time."""
    return _history(
        readings, "reading_id", "string(NULL) AS file_name", "bigint(NULL) AS line_no"
    )


def build_recovered_history(lines: DataFrame) -> DataFrame:
    """Build a history from captured lines, keeping the highest (`file_name`, `line_no`) per server and event time."""
    return _history(lines, "bigint(NULL) AS reading_id", "file_name", "line_no")


def merge_history(histories: DataFrame) -> DataFrame:
    """Merge histories, upserting recovered readings over stored ones and recording the outcome in `merge_action`.

    Each row keeps the lineage of both sources and any overwritten values (`overruled`), so merge order does not matter.
    """
    stored_expr = f"if(reading_id IS NULL, NULL, struct(reading_id, coalesce(overruled, struct({_VALUE_COLUMNS_SQL})) AS content))"
    recovered_expr = f"if(line_no IS NULL, NULL, struct(file_name, line_no, struct({_VALUE_COLUMNS_SQL}) AS content))"
    is_changed = "new.content != old.content"
    return (
        histories.groupBy(*READING_KEY)
        .agg(
            *to_aliased_columns(old=f"max({stored_expr})", new=f"max({recovered_expr})")
        )
        .withColumns(columns(winner="coalesce(new.content, old.content)"))
        .selectExpr(
            *READING_KEY,
            "winner.*",
            f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_changed} THEN 'updated' ELSE 'kept' END AS merge_action",
            "old.reading_id",
            "new.file_name",
            "new.line_no",
            f"if({is_changed}, old.content, NULL) AS overruled",
        )
    )


def _history(readings: DataFrame, *lineage_exprs: str) -> DataFrame:
    null_overruled_expr = f"if(false, struct({_VALUE_COLUMNS_SQL}), NULL) AS overruled"
    return merge_history(
        readings.selectExpr(*READING_FIELDS, *lineage_exprs, null_overruled_expr)
    )


def _activity_aggregates(**extra_aggs: str) -> dict[str, str]:
    return {
        "first_time": "min(first_time)",
        "last_time": "max(last_time)",
        "reading_count": "sum(reading_count)",
        **extra_aggs,
        "max_cpu_utilization": "max(max_cpu_utilization)",
        "max_temperature": "max(max_temperature)",
    }
