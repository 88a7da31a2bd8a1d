"""Reports on the incident log, where events may be duplicated, out of order or missing.

An incident consists of the events that share an `incident_id`, ordered by time and then `event_id`.
Its server, rack and type come from its first event, and its span runs from its first to its
last event, inclusive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, explode_rows, literal, to_aliased_columns
from rackwatch.functions.times import (
    HOUR,
    to_micros,
    seconds_between,
    shift_timestamp,
    slot_start,
)
from rackwatch.scaling.intervals import aggregate_lookback
from rackwatch.scaling.quantiles import value_counts, get_values_at_ranks
from rackwatch.scaling.skew import join_lookup, materialize_if_large
from rackwatch.scaling.timeline import Timeline, lead_scan, highest, lag_scan, total
from rackwatch.schema import CLOSED, OPENED, RECOVERY_STARTED, UNKNOWN_RACK

_IS_TIMEOUT = f"(event_type = '{CLOSED}' AND rack_id = '{UNKNOWN_RACK}')"


def summarize_events(events: DataFrame) -> DataFrame:
    """Return one row per incident with its first and last event. Duplicates affect only `event_count`."""
    state_fields = f"event_type, severity, status, last_seen, current_value, {_IS_TIMEOUT} AS timed_out"
    event_summaries = events.selectExpr(
        "incident_id",
        "struct(event_time, event_id, server_id, rack_id, incident_type) AS first_event",
        f"struct(event_time, event_id, {state_fields}) AS last_event",
        "first_seen",
        "1L AS event_count",
        "notification_required AS notified",
        "severity = 'CRITICAL' AS was_critical",
        f"event_type = '{CLOSED}' AS was_closed",
    )
    return merge_summaries(event_summaries)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint sets of events. The result doesn't depend on how they were grouped."""
    merged = summaries.groupBy("incident_id").agg(
        *to_aliased_columns(
            first_event="min(first_event)",
            last_event="max(last_event)",
            first_seen="min(first_seen)",
            event_count="sum(event_count)",
            notified="max(notified)",
            was_critical="max(was_critical)",
            was_closed="max(was_closed)",
        )
    )
    first_event_fields = [
        f"first_event.{name}" for name in ("server_id", "rack_id", "incident_type")
    ]
    last_event_fields = [
        f"last_event.{name}"
        for name in ("severity", "status", "last_seen", "current_value", "timed_out")
    ]
    return merged.selectExpr("*", *first_event_fields, *last_event_fields)


def get_incident_spans(events: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return one row per incident with its server, rack, type, time span, `first_event_id` and any `extra_aggs`."""
    first_event = "min(struct(event_time AS started_at, event_id AS first_event_id, server_id, rack_id, incident_type))"
    incidents = events.groupBy("incident_id").agg(
        *to_aliased_columns(first=first_event, ended_at="max(event_time)", **extra_aggs)
    )
    return materialize_if_large(
        incidents.select("incident_id", "first.*", "ended_at", *extra_aggs)
    )


def compute_resolution_stats(events: DataFrame) -> DataFrame:
    """Compute outcome counts and exact resolution time statistics per incident type and peak severity."""
    keys = ["incident_type", "peak_severity"]
    is_resolved = f"last_event.event_type = '{CLOSED}' AND NOT timed_out"
    outcomes = materialize_if_large(
        summarize_events(events).selectExpr(
            "incident_type",
            "if(was_critical, 'CRITICAL', 'WARNING') AS peak_severity",
            "timed_out",
            f"if({is_resolved}, {seconds_between('first_seen', 'last_event.event_time')}, NULL) AS seconds",
        )
    )
    counts = outcomes.groupBy(*keys).agg(
        *to_aliased_columns(
            incident_count="count(*)",
            resolved_count="count(seconds)",
            timed_out_count="count_if(timed_out)",
            unclosed_count="count_if(seconds IS NULL AND NOT timed_out)",
            mean_seconds="avg(seconds)",
        )
    )
    ranks = {"median_seconds": "(n + 1) div 2", "p95_seconds": "(95 * n + 99) div 100"}
    duration_counts = materialize_if_large(value_counts(outcomes, keys, "seconds"))
    return counts.join(
        get_values_at_ranks(duration_counts, keys, "seconds", **ranks), keys, "left"
    )


def find_lifecycle_violations(events: DataFrame) -> DataFrame:
    """Count the events that violate each lifecycle rule, per incident."""
    violations = {
        "no_opening": f"type_before IS NULL AND event_type != '{OPENED}'",
        "opened_again": f"type_before IS NOT NULL AND event_type = '{OPENED}'",
        "close_without_recovery": f"closes AND NOT timed_out AND NOT type_before <=> '{RECOVERY_STARTED}'",
        "event_after_close": "was_closed",
        "notified_again": "notification_required AND had_notified",
        "warning_notified": "notification_required AND NOT is_critical",
    }
    deduplicated = events.selectExpr(
        *(
            "incident_id",
            "event_time",
            "event_id",
            "event_type",
            "notification_required",
        ),
        f"event_type = '{CLOSED}' AS closes",
        f"{_IS_TIMEOUT} AS timed_out",
        "severity = 'CRITICAL' AS is_critical",
    ).distinct()
    history = Timeline.of(
        materialize_if_large(deduplicated), ["incident_id"], ["event_time", "event_id"]
    ).scan(
        type_before=lag_scan("event_type"),
        was_closed=highest("closes", own_row=False),
        had_notified=highest("notification_required", own_row=False),
    )
    checks = explode_rows(
        {"violation": literal(name), "applies": condition}
        for name, condition in violations.items()
    )
    return (
        history.rows()
        .select("incident_id", "event_id", checks)
        .filter("applies")
        .groupBy("incident_id", "violation")
        .agg(
            *to_aliased_columns(event_count="count(*)", first_event_id="min(event_id)")
        )
    )


def find_abandoned_incidents(events: DataFrame) -> DataFrame:
    """Find incidents that were never closed and were followed by another with the same server and type."""
    spans = get_incident_spans(
        events,
        last_status="max_by(status, struct(event_time, event_id))",
        was_closed=f"max(event_type = '{CLOSED}')",
    )
    with_successors = Timeline.of(
        spans, ["server_id", "incident_type"], ["started_at", "first_event_id"]
    ).scan(successor_id=lead_scan("incident_id"), succeeded_at=lead_scan("started_at"))
    return (
        with_successors.rows()
        .filter("successor_id IS NOT NULL AND NOT was_closed")
        .selectExpr(
            "incident_id",
            "server_id",
            "incident_type",
            "last_status",
            "ended_at AS last_event_time",
            "successor_id",
            f"{seconds_between('ended_at', 'succeeded_at')} AS gap_seconds",
        )
    )


def compute_hourly_load(events: DataFrame) -> DataFrame:
    """Count active, opened and closed incidents and notifications per hour and incident type.

    Each span contributes +1 in its first hour and -1 after its last. Only the running total is
    exploded into hourly rows, rather than every span, so long incidents add no extra cost.
    """
    hour_micros = to_micros(HOUR)
    flags = {
        "opened_count": f"event_type = '{OPENED}'",
        "closed_count": f"event_type = '{CLOSED}'",
        "notification_count": "notification_required",
    }

    def floor_to_hour(time_col: str) -> str:
        return f"unix_micros({slot_start(time_col, HOUR)})"

    spans = get_incident_spans(events)
    span_deltas = [
        {"hour": floor_to_hour("started_at"), "change": "1"},
        {"hour": f"{floor_to_hour('ended_at')} + {hour_micros}", "change": "-1"},
    ]
    flagged_events = events.filter(" OR ".join(flags.values())).select(
        "incident_id",
        "event_id",
        *to_aliased_columns(hour=floor_to_hour("event_time"), **flags),
    )
    events_with_type = join_lookup(
        flagged_events.distinct(),
        spans.select("incident_id", "incident_type"),
        ["incident_id"],
    )
    hourly_deltas = (
        events_with_type.unionByName(
            spans.select("incident_type", explode_rows(span_deltas)),
            allowMissingColumns=True,
        )
        .groupBy("incident_type", "hour")
        .agg(
            *to_aliased_columns(
                change="sum(change)", **{name: f"count_if({name})" for name in flags}
            )
        )
    )
    return (
        Timeline.of(materialize_if_large(hourly_deltas), ["incident_type"], ["hour"])
        .scan(active_count=total("change"), next_change=lead_scan("hour"))
        .rows()
        .filter("active_count > 0")
        .withColumns(
            columns(
                each_hour=f"explode(sequence(hour, next_change - {hour_micros}, {hour_micros}))"
            )
        )
        .selectExpr(
            "timestamp_micros(each_hour) AS hour_start",
            "incident_type",
            "active_count",
            *(f"if(each_hour = hour, {name}, 0) AS {name}" for name in flags),
        )
    )


def find_flapping_servers(
    events: DataFrame, window_size: timedelta = HOUR, min_burst: int = 3
) -> DataFrame:
    """Find servers where the same incident type opened at least `min_burst` times within `window_size`."""
    keys = ["server_id", "incident_type"]
    grouped_openings = events.filter(f"event_type = '{OPENED}'").groupBy(
        *keys, "event_time"
    )
    opening_counts = materialize_if_large(
        grouped_openings.agg(*to_aliased_columns(openings="count(DISTINCT event_id)"))
    )
    window_ends = opening_counts.withColumns(
        columns(
            since="event_time", event_time=shift_timestamp("event_time", window_size)
        )
    )
    max_burst_start = "min(struct(-burst, since)).since"
    return (
        aggregate_lookback(
            window_ends, opening_counts, keys, window_size, sums={"burst": "openings"}
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                opened_count="sum(openings)",
                max_burst="max(burst)",
                burst_start=max_burst_start,
            )
        )
        .filter(f"max_burst >= {min_burst}")
    )
