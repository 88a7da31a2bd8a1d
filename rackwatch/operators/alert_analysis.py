"""Alert rule evaluation: alarm load, suppression, incident context and detection quality."""

from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import (
    columns,
    explode_rows,
    comma_join,
    to_aliased_columns,
)
from rackwatch.functions.times import (
    TEN_MINUTES,
    at_least_apart,
    micros_between,
    seconds_between,
    shift_timestamp,
    slot_start,
)
from rackwatch.operators.incidents import trace_incidents
from rackwatch.operators.ordering import Readings, to_server_timeline
from rackwatch.rules import (
    INACTIVITY_TIMEOUT,
    Rules,
    rule_case_expr,
    fill_missing_rules,
    explode_rules,
    iter_rule_batches,
    rule_value_exprs,
)
from rackwatch.scaling.intervals import aggregate_lookback
from rackwatch.scaling.skew import join_lookup, materialize_if_large
from rackwatch.scaling.timeline import Timeline, lead_scan, total, backward_fill
from rackwatch.schema import CLOSED, ESCALATED, OPENED, RECOVERY_STARTED
from rackwatch.sinks.tables import AppendTable
from rackwatch.storage import materialize, create_scratch_folder, scratch_scope

_ALARM_COUNTS = {
    "opened_count": f"count_if(event_type = '{OPENED}')",
    "escalated_count": f"count_if(event_type = '{ESCALATED}')",
    "recovery_started_count": f"count_if(event_type = '{RECOVERY_STARTED}')",
    "closed_count": f"count_if(event_type = '{CLOSED}')",
    "notification_count": "count_if(notification_required)",
    "affected_servers": "count_if(is_last AND alarm_at > 0)",
    "unresolved_servers": "count_if(is_last AND phase != 'NORMAL')",
}


def compute_alarm_load(readings: Readings, rules: Rules) -> DataFrame:
    """Count the events each rule raises over the readings. All rules share one shuffle."""
    return _aggregate_by_rule(trace_incidents(readings, rules), rules, _ALARM_COUNTS)


def backtest(
    readings: Readings, candidate_rules: DataFrame, rules_per_pass: int = 62
) -> DataFrame:
    """Run `compute_alarm_load` for a rule table of any size, evaluating `rules_per_pass` rules per pass over the readings."""
    schema = comma_join(
        ["incident_type string", *(f"{name} bigint" for name in _ALARM_COUNTS)]
    )
    results_table = AppendTable(
        create_scratch_folder(candidate_rules.sparkSession, "loads"), schema
    )
    timeline = to_server_timeline(readings)
    for rules in iter_rule_batches(candidate_rules, rules_per_pass):
        with scratch_scope():
            results_table.append(compute_alarm_load(timeline, rules))
    return results_table.read()


def compute_suppression_stats(readings: Readings, rules: Rules) -> DataFrame:
    """Compare each rule's raw threshold breaches with the resulting incidents and notifications."""
    count_exprs = {
        "breach_readings": "sum(if(band IN ('W', 'C'), weight, 0))",
        "critical_readings": "sum(if(band = 'C', weight, 0))",
        "breach_runs": "count_if(consecutive_warning = 1)",
        "single_spikes": "count_if(consecutive_warning = 1) - count_if(consecutive_warning = 2)",
        "opened_count": f"count_if(event_type = '{OPENED}')",
        "notification_count": "count_if(notification_required)",
    }
    totals = _aggregate_by_rule(trace_incidents(readings, rules), rules, count_exprs)
    return totals.withColumns(
        columns(
            suppressed_share="1 - try_divide(notification_count, critical_readings)"
        )
    )


def compute_time_in_bands(
    readings: Readings, rules: Rules, inactivity_timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Compute the time each server spent in each band.

    A reading lasts until the next one. Gaps of at least `inactivity_timeout` are excluded.
    """
    duration_expr = f"if(NOT {at_least_apart('event_time', 'until', inactivity_timeout)}, {micros_between('event_time', 'until')}, 0)"
    total_seconds_expr = (
        "sum(band_seconds) OVER (PARTITION BY server_id, incident_type)"
    )
    return (
        to_server_timeline(readings)
        .select(bands=f"concat({comma_join(rule.band(rule.value) for rule in rules)})")
        .scan(until=lead_scan("event_time"))
        .rows()
        .groupBy("server_id", "bands")
        .agg(*to_aliased_columns(readings="count(*)", duration=f"sum({duration_expr})"))
        .select(
            "*",
            explode_rules(
                rules, lambda n, rule: {"band": f"substr(bands, {n + 1}, 1)"}
            ),
        )
        .groupBy("server_id", "incident_type", "band")
        .agg(
            *to_aliased_columns(
                reading_count="sum(readings)", band_seconds="sum(duration) / 1e6"
            )
        )
        .withColumns(
            columns(time_share=f"try_divide(band_seconds, {total_seconds_expr})")
        )
    )


def get_opening_context(
    readings: Readings, rules: Rules, lookback: timedelta = TEN_MINUTES
) -> DataFrame:
    """Enrich each incident opening with server metrics and average rack temperature over the `lookback` window."""
    id_cols = ["reading_id", "incident_type", "server_id", "rack_id"]
    timeline = to_server_timeline(readings)
    openings = materialize(
        trace_incidents(timeline, rules)
        .filter(f"event_type = '{OPENED}'")
        .select(*id_cols, "event_time")
    )

    value_exprs = rule_value_exprs(rules)
    sum_exprs = {"readings": "count(*)"} | {
        f"sum_{name}": f"sum({expr})" for name, expr in value_exprs.items()
    }
    max_exprs = {f"max_{name}": f"max({expr})" for name, expr in value_exprs.items()}
    partial_aggs = materialize_if_large(
        _aggregate_near_openings(
            openings,
            timeline.rows(),
            lookback,
            heat="sum(temperature)",
            **sum_exprs,
            **max_exprs,
        )
    )
    server_stats = aggregate_lookback(
        openings,
        partial_aggs.filter("server_id IS NOT NULL"),
        ["server_id"],
        lookback,
        sums={name: name for name in sum_exprs},
        peaks={name: name for name in max_exprs},
    ).selectExpr(
        *id_cols,
        "event_time",
        "coalesce(readings, 0) AS prior_count",
        f"{rule_case_expr(rules, (f'sum_{name}' for name in value_exprs))} / readings AS prior_avg_value",
        f"{rule_case_expr(rules, (f'max_{name}' for name in value_exprs))} AS prior_max_value",
    )
    rack_partial_aggs = partial_aggs.select(
        "rack_id", "event_time", "server_id", "readings", "heat"
    )
    rack_totals = aggregate_lookback(
        openings,
        rack_partial_aggs,
        ["rack_id"],
        lookback,
        sums={"n": "readings", "heat": "heat"},
    )
    rack_means = rack_totals.selectExpr(
        "reading_id", "incident_type", "heat / n AS rack_avg_temperature"
    )
    return server_stats.join(
        rack_means, ["reading_id", "incident_type"]
    ).withColumnRenamed("event_time", "opened_at")


def evaluate_detection_quality(
    readings: Readings, rules: Rules, faults: DataFrame
) -> DataFrame:
    """Compute each rule's detected faults, mean detection delay and alarms outside any confirmed fault.

    Fault starts, alarms and fault ends are sorted into one timeline per server and rule. All metrics derive from
    a running count of open faults and the next alarm after each start, which avoids a range join.
    """
    keys = ["server_id", "incident_type"]
    alarms = trace_incidents(readings, rules).filter(
        f"event_type IN ('{OPENED}', '{ESCALATED}')"
    )
    delta_expr = "int(started_at <= ended_at)"
    fault_boundaries = [
        {"at": "started_at", "kind": "0", "change": delta_expr},
        {"at": "ended_at", "kind": "2", "change": f"-{delta_expr}"},
    ]
    events = materialize_if_large(
        alarms.select(
            *keys,
            *to_aliased_columns(at="event_time", kind="1", change="0", id="reading_id"),
        )
    ).unionByName(
        faults.filter("ended_at IS NOT NULL").select(
            *keys,
            explode_rows(fault_boundaries),
            *to_aliased_columns(id="fault_id"),
            "ended_at",
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(events, keys, ["at", "kind", "id"]).scan(
        open_faults=total("change"), next_alarm=backward_fill("if(kind = 1, at, NULL)")
    )
    is_detected = "kind = 0 AND next_alarm <= ended_at"
    totals = (
        timeline.rows()
        .groupBy("incident_type")
        .agg(
            *to_aliased_columns(
                fault_count="count_if(kind = 0)",
                detected_count=f"count_if({is_detected})",
                mean_delay_seconds=f"avg(if({is_detected}, {seconds_between('at', 'next_alarm')}, NULL))",
                alarm_count="count_if(kind = 1)",
                unmatched_alarm_count="count_if(kind = 1 AND open_faults = 0)",
            )
        )
    )
    return fill_missing_rules(
        totals, rules, [name for name in totals.columns if name.endswith("_count")]
    )


def _aggregate_near_openings(
    openings: DataFrame, rows: DataFrame, lookback: timedelta, **agg_exprs: str
) -> DataFrame:
    """Aggregate by rack and event time. To limit cardinality, group by server only near its incident openings."""
    bucket_exprs = (
        {"slot": slot_start(time_expr, lookback)}
        for time_expr in ("event_time", shift_timestamp("event_time", -lookback))
    )
    opening_buckets = materialize_if_large(
        openings.select(
            "server_id", explode_rows(bucket_exprs), *to_aliased_columns(is_near="true")
        ).distinct()
    )
    bucketed = rows.withColumns(columns(slot=slot_start("event_time", lookback)))
    flagged = join_lookup(bucketed, opening_buckets, ["server_id", "slot"], "left")
    grouped = flagged.groupBy(
        "rack_id",
        "event_time",
        *to_aliased_columns(server_id="if(is_near, server_id, NULL)"),
    )
    return grouped.agg(*to_aliased_columns(**agg_exprs))


def _aggregate_by_rule(
    trace: DataFrame, rules: Rules, count_exprs: dict[str, str]
) -> DataFrame:
    return fill_missing_rules(
        trace.groupBy("incident_type").agg(*to_aliased_columns(**count_exprs)),
        rules,
        list(count_exprs),
    )
