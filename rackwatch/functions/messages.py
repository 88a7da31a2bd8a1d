"""Message templates and formatting for incident events."""

from datetime import timedelta
from string import Formatter

from rackwatch.functions.numbers import round_half_even
from rackwatch.functions.sql import comma_join, literal
from rackwatch.functions.times import MINUTE
from rackwatch.rules import Rules, rule_case_expr, rule_setting_expr
from rackwatch.schema import CLOSED, RECOVERY_STARTED

# Templates for operator notifications.
ALARM_TEMPLATE = "{severity} {title}\nServer: {server_id}\nRack: {rack_id}\nCurrent: {value}\nThreshold: {threshold}\nStatus: OPEN"
RECOVERING = (
    "RECOVERY STARTED: {incident_type} on server {server_id} ({rack_id}). "
    "Current value {value} fell below recovery threshold ({recovery_threshold})."
)
RESOLVED_TEMPLATE = (
    "RECOVERY RESOLVED: {title} on server {server_id} ({rack_id}). "
    "Current value {value} is back within normal operational limits."
)
TIMED_OUT_TEMPLATE = (
    "INCIDENT CLOSED (State Timeout): No telemetry received for server {server_id} "
    "on incident {incident_type} for over {minutes} minutes."
)


def format_metric_value(rules: Rules) -> str:
    """Format an event's `metric_value` with one decimal place and its rule's unit."""
    return f"format_string('%.1f%s', {round_half_even('metric_value', 1)}, {rule_setting_expr(rules, 'unit')})"


def format_incident_message(rules: Rules, timeout: timedelta) -> str:
    """Build an event's message from its type, severity, ids and `value` (the output of `format_metric_value`)."""
    warning, critical, recovery = (
        rule_case_expr(
            rules,
            (literal(f"{getattr(rule, threshold):.1f}{rule.unit}") for rule in rules),
        )
        for threshold in (
            "warning_threshold",
            "critical_threshold",
            "recovery_threshold",
        )
    )
    substitutions = {
        "title": "translate(incident_type, '_', ' ')",
        "threshold": f"if(severity = 'CRITICAL', {critical}, {warning})",
        "recovery_threshold": recovery,
        "minutes": literal(f"{timeout / MINUTE:g}"),
    }
    return f"""CASE
        WHEN timed_out THEN {_render_template(TIMED_OUT_TEMPLATE, substitutions)}
        WHEN event_type = '{CLOSED}' THEN {_render_template(RESOLVED_TEMPLATE, substitutions)}
        WHEN event_type = '{RECOVERY_STARTED}' THEN {_render_template(RECOVERING, substitutions)}
        ELSE {_render_template(ALARM_TEMPLATE, substitutions)}
    END"""


def _render_template(template: str, substitutions: dict[str, str]) -> str:
    """Render a template as a SQL `concat`. Placeholders missing from `substitutions` are treated as column names."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += (
            [literal(text), substitutions.get(name, name)] if name else [literal(text)]
        )
    return f"concat({comma_join(parts)})"
