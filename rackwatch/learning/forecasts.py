"""Per-minute scoring of server telemetry: fault probability and risk of becoming critical.

Both models use features from only the current minute and the server's history. They are trained on
three quarters of the servers and score the rest.
"""

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, comma_join, literal, to_aliased_columns
from rackwatch.functions.times import MINUTE, to_micros, slot_start
from rackwatch.learning.classifier import IS_HELD_OUT, predict_class_probabilities
from rackwatch.rules import DEFAULT_RULES, Rules, rule_value_exprs
from rackwatch.scaling.timeline import Timeline, highest
from rackwatch.storage import materialize

# A server's baseline is its rolling mean over this many minutes, excluding the current one.
_BASELINE_MINUTES = 60

# Level and trend features, derived from the current minute's aggregates, the previous minute and the baseline.
_FEATURE_TEMPLATES = {
    "level": "mean_{0}",
    "floor": "min_{0}",
    "peak": "max_{0}",
    "latest": "last_{0}",
    "level_before": "before_{0}",
    "heading": "last_{0} + 2 * (last_{0} - mean_{0})",
    "excess": "mean_{0} - usual_{0}",
    "excess_before": "before_{0} - usual_{0}",
    "latest_excess": "last_{0} - usual_{0}",
    "rise": "last_{0} - mean_{0}",
    "fall": "max_{0} - last_{0}",
    "step": "mean_{0} - before_{0}",
}

_FEATURES = (*_FEATURE_TEMPLATES, "pace", "critical_share", "was_just_critical")


def predict_fault_scores(
    readings: DataFrame,
    servers: DataFrame,
    faults: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability of an operator-confirmed fault for each held-out server and minute."""
    minute_features = materialize(_build_minute_features(readings, servers, rules))
    # A minute is labelled faulty if the running max end time of faults started by then is at or after its start.
    fault_starts = faults.filter("ended_at IS NOT NULL").select(
        "server_id",
        "ended_at",
        "fault_id",
        *to_aliased_columns(
            minute_start=slot_start("started_at", MINUTE), is_minute="false"
        ),
    )
    events = minute_features.withColumns(columns(is_minute="true")).unionByName(
        fault_starts, allowMissingColumns=True
    )
    examples = (
        Timeline.of(events, ["server_id"], ["minute_start", "is_minute", "fault_id"])
        .scan(faulty_until=highest("ended_at"))
        .with_columns(in_fault="coalesce(faulty_until >= minute_start, false)")
        .rows()
        .filter("is_minute")
    )
    return _scores(examples, "in_fault", "fault_score")


def predict_critical_risks(
    readings: DataFrame, servers: DataFrame, rules: Rules
) -> DataFrame:
    """For each non-critical minute of the held-out servers, predict the probability that the next is critical."""
    examples = _build_minute_features(readings, servers, rules).filter(
        "NOT is_critical"
    )
    return _scores(examples, "turns_critical", "risk_score")


def _build_minute_features(
    readings: DataFrame, servers: DataFrame, rules: Rules
) -> DataFrame:
    """Build one feature row per minute for each server in `servers`, so high-volume servers are not overrepresented."""
    agg_exprs = {
        "is_critical": " OR ".join(
            f"{rule.band(f'max({rule.value})')} = 'C'" for rule in rules
        ),
        "pace": "ln(count(*))",
    }
    window_exprs = {
        "turns_critical": f"coalesce(max(is_critical) {_minute_range_window(1, 1)}, false)",
        "critical_share": f"coalesce(avg(int(is_critical)) {_minute_range_window(-_BASELINE_MINUTES, -1)}, 0)",
        "was_just_critical": f"coalesce(avg(int(is_critical)) {_minute_range_window(-1, -1)}, 0)",
    }
    for name, value in rule_value_exprs(rules).items():
        agg_exprs |= {
            f"mean_{name}": f"avg({value})",
            f"min_{name}": f"min({value})",
            f"max_{name}": f"max({value})",
            f"last_{name}": f"max_by({value}, position)",
        }
        window_exprs |= {
            f"usual_{name}": f"coalesce(avg(mean_{name}) {_minute_range_window(-_BASELINE_MINUTES, -1)}, mean_{name})",
            f"before_{name}": f"coalesce(avg(mean_{name}) {_minute_range_window(-1, -1)}, mean_{name})",
        }
    # Order readings within a minute by a numeric sort key; unlike a struct, it allows hash aggregation.
    sort_key = f"cast(pmod(unix_micros(event_time), {to_micros(MINUTE)}) AS decimal(8)) * {2**64} + reading_id"
    return (
        readings.withColumns(columns(position=sort_key))
        .groupBy(
            "server_id",
            *to_aliased_columns(minute_start=slot_start("event_time", MINUTE)),
        )
        .agg(*to_aliased_columns(**agg_exprs))
        .join(servers.select("server_id", "server_no"), "server_id")
        .withColumns(
            columns(minute_no=f"unix_micros(minute_start) div {to_micros(MINUTE)}")
        )
        .withColumns(columns(**window_exprs))
        .withColumns(
            columns(
                **{
                    name: _max_threshold_ratio(template, rules)
                    for name, template in _FEATURE_TEMPLATES.items()
                }
            )
        )
        .select(
            "server_id",
            "server_no",
            "minute_start",
            "is_critical",
            "turns_critical",
            *_FEATURES,
        )
    )


def _minute_range_window(start: int, end: int) -> str:
    return f"OVER (PARTITION BY server_id ORDER BY minute_no RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING)"


def _max_threshold_ratio(template: str, rules: Rules) -> str:
    """Return a feature's maximum across rules, normalized by each rule's critical threshold.

    Faults follow similar patterns under every rule, so pooling rules lets the model learn from few examples.
    """
    ratios = (
        f"({template.format(name)}) / {literal(abs(float(rule.critical_threshold)) or 1.0)}"
        for name, rule in zip(rule_value_exprs(rules), rules, strict=True)
    )
    return f"greatest(0D, {comma_join(ratios)})"


def _scores(examples: DataFrame, label_col: str, score_col: str) -> DataFrame:
    examples = materialize(
        examples.select("server_id", "server_no", "minute_start", label_col, *_FEATURES)
    )
    train_df = examples.filter(f"NOT {IS_HELD_OUT}")
    test_df = examples.filter(IS_HELD_OUT)
    predictions = predict_class_probabilities(
        train_df, test_df, _FEATURES, label_col, penalty=0.001
    )
    return predictions.selectExpr(
        "server_id",
        "minute_start",
        label_col,
        f"coalesce(chances[true], 0) AS {score_col}",
    )
