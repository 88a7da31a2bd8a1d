"""Incident detection: derive the phase of each server and rule from valid readings.

For each rule, a server is in the NORMAL, WARNING, CRITICAL or RECOVERY phase. Transitions are
driven by readings in the critical (C), warning (W) and recovery (R) bands:

* enough consecutive C readings move it to CRITICAL;
* a W reading that completes enough consecutive W or C readings moves it to WARNING, unless it is
  already CRITICAL;
* one R reading moves it from WARNING or CRITICAL to RECOVERY;
* a further R reading moves it to NORMAL once there have been enough since the last W or C;
* if a timeout is set, inactivity also moves it to NORMAL.

This state machine needs no loop over readings. The phase depends only on the step at which
each of four signals was last seen:

    alarm_at      a confirmed W or C reading
    critical_at   a confirmed C reading
    calm_at       an R reading
    normal_at     a confirmed recovery, or a timeout

These values are running maxima. They are computed on a `Timeline`, so a server that is a hot key
is split across many tasks. The values in each key's last row are the only state needed to resume,
which lets the streaming job reuse the same code.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, comma_join, literal
from rackwatch.functions.times import at_least_apart, timestamp_literal
from rackwatch.operators.bands import (
    last_seen,
    run_length_exprs,
    run_start_scans,
    find_run_boundaries,
)
from rackwatch.operators.ordering import Readings, to_server_timeline
from rackwatch.rules import Rules, rule_setting_expr
from rackwatch.scaling.timeline import (
    Scan,
    Timeline,
    lead_scan,
    highest,
    forward_fill,
    lag_scan,
    total,
)
from rackwatch.schema import CLOSED, ESCALATED, OPENED, RECOVERY_STARTED

# `Timeline.scan`, or a variant that resumes from saved state.
Scanner = Callable[..., Timeline]


def trace_incidents(
    readings: Readings,
    rules: Rules,
    *,
    timeout: timedelta | None = None,
    clock: datetime | None = None,
    saved: DataFrame | None = None,
    with_peaks: bool = False,
) -> DataFrame:
    """Compute the state trace for each server and rule. `incident_views` turns the result into reports.

    Args:
        readings: Valid readings. If they have no `reading_id` to break ties, order them with `to_server_timeline`.
        rules: The rules to evaluate.
        timeout: Inactivity of at least this duration adds a `timed_out` row after the preceding reading.
        clock: The current time, compared with each server's latest reading to detect a timeout.
        saved: The `is_last` rows of an earlier trace to resume from. They are prepended and marked `resumed`.
            Rows for rules not in `rules` are passed through with their state unchanged.
        with_peaks: Whether to also track each incident's maximum value as `peak`.

    Returns:
        One row per rule and relevant reading, with the resulting state: `phase`, the counters, and
        the latest incident's `incident_no`, `opening` and `severity`. If the reading changed the
        phase, the row has an `event_type` and may have `notification_required` set.
    """
    server_timeline = to_server_timeline(readings)
    timeline = find_run_boundaries(
        server_timeline, rules, timeout, with_peaks
    ).with_columns(resumed="false")
    if saved is None:
        timeline = timeline.reconsider()
        scanner = Timeline.scan
    else:
        timeline = timeline.preceded_by(
            _restore_saved_state(saved.filter(_is_active_rule(rules)))
        )
        scanner = _make_resuming_scanner(saved)

    timeline = _count_runs(timeline, scanner)
    if timeout is not None:
        timeline = _add_timeouts(timeline, timeout, clock)
    timeline = _forward_fill_openings(
        _detect_events(_assign_phases(timeline, rules, scanner)),
        server_timeline.order,
        scanner,
    )
    if with_peaks:
        timeline = scanner(timeline, peak=highest("struct(incident_no, metric_value)"))
    if saved is None:
        return timeline.rows()
    inactive_rule_state = _restore_saved_state(
        saved.filter(f"NOT {_is_active_rule(rules)}")
    )
    return timeline.rows().unionByName(inactive_rule_state, allowMissingColumns=True)


def close_timed_out_incidents(
    saved: DataFrame, rules: Rules, clock: datetime, timeout: timedelta
) -> DataFrame:
    """Advance a trace's `is_last` rows without new readings, closing incidents inactive for `timeout` as of `clock`."""
    is_timed_out = at_least_apart("heard_at", timestamp_literal(clock), timeout)
    closed_state = {
        "phase": "'NORMAL'",
        "normal_at": "step",
        "has_notified": "false",
        "event_type": f"'{CLOSED}'",
        "timed_out": "true",
        "resumed": "false",
    }
    should_close = f"phase != 'NORMAL' AND {is_timed_out} AND {_is_active_rule(rules)}"
    updates = {
        name: f"if({should_close}, {value}, {name})"
        for name, value in closed_state.items()
    }
    return _restore_saved_state(saved).withColumns(columns(**updates))


def _is_active_rule(rules: Rules) -> str:
    return f"incident_type IN ({comma_join(literal(rule.incident_type) for rule in rules)})"


def _restore_saved_state(saved: DataFrame) -> DataFrame:
    """Mark saved rows as `resumed` and clear their events, which have already been emitted."""
    return saved.withColumns(
        columns(
            resumed="true", event_type="string(NULL)", notification_required="false"
        )
    )


def _make_resuming_scanner(saved: DataFrame) -> Scanner:
    """Return a variant of `Timeline.scan` that seeds each running value from the saved row."""

    def seed_scan(name: str, scan: Scan) -> Scan:
        if scan.kind == "neighbour" or name not in saved.columns:
            return scan
        return replace(scan, value=f"if(resumed, {name}, {scan.value})")

    return lambda timeline, **scans: timeline.scan(
        **{name: seed_scan(name, scan) for name, scan in scans.items()}
    )


def _count_runs(timeline: Timeline, scanner: Scanner) -> Timeline:
    timeline = scanner(
        timeline,
        step=total("weight"),
        calm_count=total("if(band = 'R', weight, 0)"),
        heard_at=highest("event_time"),
        next_time=lead_scan("event_time"),
        next_weight=lead_scan("weight"),
    )
    return scanner(timeline, **run_start_scans()).with_columns(
        **run_length_exprs(), timed_out="false"
    )


def _add_timeouts(
    timeline: Timeline, timeout: timedelta, clock: datetime | None
) -> Timeline:
    """Duplicate the reading before each inactivity gap as a `timed_out` row, ignoring gaps from skipped readings."""
    is_long_gap = at_least_apart(
        "heard_at", f"coalesce(next_time, {timestamp_literal(clock)})", timeout
    )
    is_timed_out = f"{is_long_gap} AND coalesce(next_weight, 1) = 1"
    with_timeouts = timeline.with_columns(
        timed_out=f"explode(if({is_timed_out}, array(false, true), array(false)))"
    )
    return with_timeouts.refine(order=["timed_out"]).with_columns(
        resumed="resumed AND NOT timed_out"
    )


def _assign_phases(timeline: Timeline, rules: Rules, scanner: Scanner) -> Timeline:
    def is_confirmed(band: str, kind: str) -> str:
        return f"(band = '{band}' AND consecutive_{kind} >= {rule_setting_expr(rules, f'{kind}_count')})"

    is_critical = is_confirmed("C", "critical")
    is_alarm = f"{is_critical} OR {is_confirmed('W', 'warning')}"
    timeline = scanner(
        timeline,
        alarm_at=last_seen(is_alarm),
        critical_at=last_seen(is_critical),
        calm_at=last_seen("band = 'R'"),
        calm_count_at_alarm=last_seen(is_alarm, "calm_count"),
    )
    # The first R reading after an alarm only starts recovery, even if `recovery_count` is 1.
    is_recovered = (
        f"{is_confirmed('R', 'recovery')} AND calm_count - calm_count_at_alarm > 1"
    )
    return scanner(
        timeline, normal_at=last_seen(f"{is_recovered} OR timed_out")
    ).with_columns(
        phase="""CASE
            WHEN normal_at >= alarm_at THEN 'NORMAL'
            WHEN calm_at > alarm_at THEN 'RECOVERY'
            WHEN critical_at > greatest(calm_at, normal_at) THEN 'CRITICAL'
            ELSE 'WARNING'
        END""",
        has_notified="critical_at > normal_at",
    )


def _detect_events(timeline: Timeline) -> Timeline:
    """Mark phase transitions as events, skipping resumed rows because their events were already emitted."""
    with_lag_lead = timeline.scan(
        phase_before=lag_scan("phase"),
        had_notified=lag_scan("has_notified"),
        next_step=lead_scan("step"),
    )
    return with_lag_lead.with_columns(
        event_type=f"""CASE
            WHEN resumed OR phase = coalesce(phase_before, 'NORMAL') THEN NULL
            WHEN phase = 'NORMAL' THEN '{CLOSED}'
            WHEN phase = 'RECOVERY' THEN '{RECOVERY_STARTED}'
            WHEN phase = 'CRITICAL' AND phase_before != 'NORMAL' THEN '{ESCALATED}'
            ELSE '{OPENED}'
        END""",
        notification_required="has_notified AND NOT (resumed OR had_notified <=> true)",
        is_last="next_step IS NULL",
    )


def _forward_fill_openings(
    timeline: Timeline, order_by: Sequence[str], scanner: Scanner
) -> Timeline:
    """Forward-fill each incident's opening details to subsequent rows."""
    is_opening = f"event_type <=> '{OPENED}'"
    return scanner(
        timeline,
        incident_no=total(f"int({is_opening})"),
        opening=forward_fill(
            f"if({is_opening}, struct({comma_join(order_by)}, step), NULL)"
        ),
        severity=forward_fill("if(phase IN ('WARNING', 'CRITICAL'), phase, NULL)"),
        notified_at=last_seen("notification_required"),
        next_opens=lead_scan(is_opening),
    )
