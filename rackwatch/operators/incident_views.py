"""Views derived from an incident detection trace: events, current states and one record per incident."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.messages import format_incident_message, format_metric_value
from rackwatch.functions.numbers import round_half_even, zero_pad
from rackwatch.functions.sql import columns, literal, to_aliased_columns
from rackwatch.functions.times import (
    at_least_apart,
    format_date,
    timestamp_literal,
    format_iso_time,
)
from rackwatch.operators.arrivals import get_max_time
from rackwatch.operators.incidents import trace_incidents
from rackwatch.operators.ordering import Readings, to_server_timeline
from rackwatch.rules import INACTIVITY_TIMEOUT, Rules, rule_case_expr, rule_setting_expr
from rackwatch.scaling.skew import join_lookup
from rackwatch.scaling.timeline import Timeline, total
from rackwatch.schema import (
    CLOSED,
    INCIDENT_EVENT_FIELDS,
    OPENED,
    STORED_ORDER,
    UNKNOWN_RACK,
)
from rackwatch.storage import materialize

IS_EVENT = "event_type IS NOT NULL"

# True for the latest trace row of an incident.
ENDS_RECORD = (
    f"(event_type <=> '{CLOSED}' OR phase != 'NORMAL' AND (is_last OR next_opens))"
)

_STATUS = "CASE phase WHEN 'NORMAL' THEN 'CLOSED' WHEN 'RECOVERY' THEN 'RECOVERING' ELSE 'OPEN' END"


def incident_events(
    trace: DataFrame,
    rules: Rules,
    keep: Sequence[str] = ("reading_id",),
    timeout: timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Return one row per phase transition, with the `keep` columns and the fourteen event fields.

    Incident IDs have the format INC-yyyymmdd-server-code-number and use the opening date. Numbering starts
    at 1 for each server and type, unless `assign_fleet_incident_numbers` was applied to the trace.
    """
    warning_threshold = rule_case_expr(
        rules, (literal(round(float(rule.warning_threshold), 2)) for rule in rules)
    )
    critical_threshold = rule_case_expr(
        rules, (literal(round(float(rule.critical_threshold), 2)) for rule in rules)
    )
    opening_date = f"replace({format_date('opening.event_time')}, '-')"
    id_code = rule_setting_expr(rules, "id_code")
    incident_number = (
        "fleet_no" if "fleet_no" in trace.columns else _server_incident_number(rules)
    )
    fields = {
        "incident_id": f"concat_ws('-', 'INC', {opening_date}, server_id, {id_code}, {zero_pad(incident_number, 4)})",
        "timestamp": format_iso_time("event_time"),
        "rack_id": f"if(timed_out, '{UNKNOWN_RACK}', rack_id)",
        "status": _STATUS,
        "first_seen": format_iso_time("opening.event_time"),
        "last_seen": format_iso_time("event_time"),
        "current_value": round_half_even("metric_value", 2),
        "threshold": f"if(severity = 'CRITICAL', {critical_threshold}, {warning_threshold})",
        "message": format_incident_message(rules, timeout),
    }
    field_exprs = (
        f"{fields.get(name, name)} AS {name}" for name in INCIDENT_EVENT_FIELDS
    )
    return (
        trace.filter(IS_EVENT)
        .withColumns(columns(value=format_metric_value(rules)))
        .selectExpr(*keep, *field_exprs)
    )


def assign_fleet_incident_numbers(
    trace: DataFrame, rules: Rules, order_by: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Return the trace's events, with incidents numbered from 1 across the fleet in opening order.

    Sorting by opening keeps each incident's events contiguous, so they share the same running count.
    """
    required_cols = "server_id rack_id incident_type metric_value phase severity event_type notification_required".split()
    sort_keys = {f"opening_{name}": f"opening.{name}" for name in order_by}
    sort_keys["rule_order"] = rule_setting_expr(rules, "rule_order")
    events = materialize(
        trace.filter(IS_EVENT).select(
            *order_by,
            *required_cols,
            "opening",
            "step",
            "timed_out",
            *to_aliased_columns(**sort_keys),
        )
    )
    timeline = Timeline.of(
        events, [], [*sort_keys, "incident_type", "step", "timed_out"]
    )
    return timeline.scan(fleet_no=total(f"int(event_type = '{OPENED}')")).rows()


def get_current_states(trace: DataFrame) -> DataFrame:
    """Return the state of each server and rule after the server's latest reading."""
    return trace.filter("is_last").selectExpr(
        "server_id",
        "incident_type",
        "phase",
        f"{_STATUS} AS status",
        "if(phase = 'NORMAL', NULL, severity) AS severity",
        "opening.event_time AS first_seen",
        "event_time AS last_seen",
        "metric_value AS current_value",
        "consecutive_warning",
        "consecutive_critical",
        "consecutive_recovery",
        "has_notified",
    )


def incident_records(
    trace: DataFrame, id_cols: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Return the latest record for each incident the trace updated, identified by its opening's `id_cols`.

    The trace must be built with `with_peaks=True`.
    """
    return trace.filter(f"{ENDS_RECORD} AND NOT (resumed AND is_last)").selectExpr(
        *(f"opening.{name} AS opening_{name}" for name in id_cols),
        "incident_type",
        "server_id",
        "rack_id",
        "severity",
        f"{_STATUS} AS status",
        "opening.event_time AS first_seen",
        "event_time AS last_seen",
        "metric_value AS current_value",
        "peak.metric_value AS peak_value",
        "step - opening.step + 1 AS reading_count",
        "notified_at >= opening.step AS notified",
        "phase != 'NORMAL' AND NOT is_last AS superseded",
    )


def build_timeout_events(
    readings: Readings,
    rules: Rules,
    clock: datetime | None = None,
    timeout: timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Build close events for incidents whose server has been inactive for at least `timeout` as of `clock`.

    `clock` defaults to the latest event time. Only readings from inactive servers are shuffled.
    """
    timeline = to_server_timeline(readings)
    latest_times = materialize(
        timeline.rows()
        .groupBy("server_id")
        .agg(*to_aliased_columns(event_time="max(event_time)"))
    )
    inactive_servers = latest_times.filter(
        at_least_apart(
            "event_time",
            timestamp_literal(clock or get_max_time(latest_times)),
            timeout,
        )
    )
    inactive_timeline = timeline.apply(
        lambda df: join_lookup(
            df, inactive_servers.select("server_id"), ["server_id"], "left_semi"
        )
    )
    trace = trace_incidents(inactive_timeline, rules)
    closed_state = columns(
        phase="'NORMAL'",
        event_type=f"'{CLOSED}'",
        timed_out="true",
        notification_required="false",
    )
    return incident_events(
        trace.filter("is_last AND phase != 'NORMAL'").withColumns(closed_state),
        rules,
        (),
        timeout,
    )


def _server_incident_number(rules: Rules) -> str:
    """Build the per-server incident number, interleaved across rules that share an `id_code` to keep IDs unique."""
    number_exprs = []
    for rule in rules:
        same_code_rules = [other for other in rules if other.id_code == rule.id_code]
        number_exprs.append(
            f"(incident_no - 1) * {len(same_code_rules)} + {same_code_rules.index(rule) + 1}"
        )
    return rule_case_expr(rules, number_exprs)
