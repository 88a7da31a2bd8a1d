"""Alert rules: the metric to monitor, its thresholds, and how many readings confirm a state change."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame

from rackwatch.functions.sql import explode_rows, comma_join, literal
from rackwatch.schema import ID_FIELDS, METRICS

# A server that has sent no readings for this long is considered inactive.
INACTIVITY_TIMEOUT = timedelta(minutes=30)


@dataclass(frozen=True)
class AlertRule:
    """Alerting configuration for one incident type.

    `metric_field` is a metric name or `network_max`, the greater of inbound and outbound traffic;
    any other name evaluates to 0. The neutral band between the recovery and warning thresholds
    provides hysteresis, so incidents do not flap when a value hovers around a threshold.
    """

    incident_type: str
    metric_field: str
    warning_threshold: float
    critical_threshold: float
    recovery_threshold: float
    unit: str = ""
    id_code: str = "INC"
    rule_order: int = 0
    warning_count: int = 2
    critical_count: int = 2
    recovery_count: int = 2

    @property
    def metrics(self) -> tuple[str, ...]:
        """The metric columns this rule depends on."""
        if self.metric_field == "network_max":
            return ("network_in", "network_out")
        return (self.metric_field,) if self.metric_field in METRICS else ()

    @property
    def value(self) -> str:
        """The SQL expression for the value this rule monitors."""
        if len(self.metrics) > 1:
            return f"greatest({comma_join(self.metrics)})"
        return self.metric_field if self.metrics else "0D"

    def band(self, value: str, labels: Sequence[str | int] = "CWRN") -> str:
        """Build a CASE expression that labels `value` as critical (C), warning (W), recovered (R) or neutral (N)."""
        critical, warning, recovered, neutral = map(literal, labels)
        return f"""CASE
            WHEN {value} >= {literal(float(self.critical_threshold))} THEN {critical}
            WHEN {value} >= {literal(float(self.warning_threshold))} THEN {warning}
            WHEN {value} < {literal(float(self.recovery_threshold))} THEN {recovered}
            ELSE {neutral}
        END"""


# Arguments: incident type, metric, warning/critical/recovery thresholds, unit, ID code, rule order.
DEFAULT_RULES = (
    AlertRule("CPU_OVERLOAD", "cpu_utilization", 80.0, 90.0, 75.0, "%", "CPU", 1),
    AlertRule("MEMORY_PRESSURE", "memory_utilization", 80.0, 90.0, 75.0, "%", "MEM", 2),
    AlertRule("DISK_SATURATION", "disk_utilization", 85.0, 95.0, 80.0, "%", "DISK", 3),
    AlertRule("OVERHEATING", "temperature", 38.0, 42.0, 35.0, "°C", "TEMP", 4),
    AlertRule(
        "NETWORK_CONGESTION", "network_max", 750.0, 900.0, 700.0, "Mbps", "NET", 5
    ),
)

Rules = Sequence[AlertRule]


def iter_rule_batches(rules_df: DataFrame, batch_size: int | None) -> Iterator[Rules]:
    """Yield batches of up to `batch_size` rules from a DataFrame whose column names match `AlertRule` fields."""
    rule_columns = [
        field.name for field in fields(AlertRule) if field.name in rules_df.columns
    ]
    rules = (
        AlertRule(**row.asDict())
        for row in rules_df.selectExpr(*rule_columns).toLocalIterator()
    )
    while batch := tuple(islice(rules, batch_size)):
        yield batch


def load_rules(rules_df: DataFrame) -> Rules:
    """Load and validate the active rules. They are inlined as literals, so the query plan grows with each rule."""
    rules = next(iter_rule_batches(rules_df, None), ())
    if not rules:
        raise ValueError("a rule table must hold at least one rule")
    if len({rule.incident_type for rule in rules}) < len(rules):
        raise ValueError("every rule needs an incident_type of its own")
    return tuple(sorted(rules, key=lambda rule: (rule.rule_order, rule.incident_type)))


def get_required_fields(rules: Rules) -> list[str]:
    """Return the reading fields required to evaluate `rules`."""
    return [
        "event_time",
        *ID_FIELDS,
        *(name for name in METRICS if any(name in rule.metrics for rule in rules)),
    ]


def rule_value_exprs(rules: Rules) -> dict[str, str]:
    """Return each rule's value expression, keyed by column name: `value_0`, `value_1` and so on."""
    return {f"value_{i}": rule.value for i, rule in enumerate(rules)}


def explode_rules(
    rules: Rules, build_row: Callable[[int, AlertRule], Mapping[str, str]]
) -> Column:
    """Explode each row into one per rule, with `incident_type` and `build_row(i, rule)`. Use in a `select`."""
    return explode_rows(
        {"incident_type": literal(rule.incident_type), **build_row(i, rule)}
        for i, rule in enumerate(rules)
    )


def rule_case_expr(rules: Rules, expressions: Iterable[str]) -> str:
    """Build a SQL expression that selects among `expressions`, one per rule, by the row's `incident_type`."""
    cases = {
        literal(rule.incident_type): expression
        for rule, expression in zip(rules, expressions, strict=True)
    }
    if len(set(cases.values())) == 1:
        return cases.popitem()[1]
    return (
        "CASE incident_type "
        + " ".join(f"WHEN {name} THEN {value}" for name, value in cases.items())
        + " END"
    )


def rule_setting_expr(rules: Rules, name: str) -> str:
    """Build a SQL expression that looks up the rule setting `name` by the row's `incident_type`."""
    return rule_case_expr(rules, (literal(getattr(rule, name)) for rule in rules))


def fill_missing_rules(
    totals_df: DataFrame, rules: Rules, count_columns: Sequence[str]
) -> DataFrame:
    """Return one row of `totals_df` per rule, filling `count_columns` with 0 for missing rules."""
    incident_types_df = totals_df.sparkSession.range(1, numPartitions=1).select(
        explode_rules(rules, lambda i, rule: {})
    )
    return incident_types_df.join(totals_df, "incident_type", "left").fillna(
        0, list(count_columns)
    )
