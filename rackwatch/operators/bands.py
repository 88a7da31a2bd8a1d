"""Alert band runs: run-length counters that confirm state changes, and the run boundaries where changes can occur.

Each run length is a difference of running counts. `step` counts a server's readings and `calm_count` its R readings.
The markers `breach_from`, `critical_from` and `calm_from` hold those counts as of the last run reset.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns
from rackwatch.functions.times import at_least_apart
from rackwatch.operators.ordering import Readings, to_server_timeline
from rackwatch.rules import AlertRule, Rules, explode_rules, rule_value_exprs
from rackwatch.scaling.timeline import Scan, Timeline, highest, total

# Two-bit codes for C, W, R and N. R is zero, so a packed word of only R bands has no bits set.
_BAND_BITS = (0b11, 0b10, 0b00, 0b01)
# Number of rules whose band codes fit in one bigint.
_RULES_PER_WORD = 31


def last_seen(condition: str, counter: str = "step") -> Scan:
    """Return a scan for the value of `counter` in the latest row matching `condition`, or 0 if none has matched."""
    return highest(f"if({condition}, {counter}, 0)")


def run_start_scans(suffix: str = "") -> dict[str, Scan]:
    """Return scans for the three run-start markers. `suffix` distinguishes the columns of rules evaluated together."""
    return {
        f"breach_from{suffix}": last_seen(f"band{suffix} IN ('R', 'N')"),
        f"critical_from{suffix}": last_seen(f"band{suffix} != 'C'"),
        f"calm_from{suffix}": last_seen(
            f"band{suffix} IN ('W', 'C')", f"calm_count{suffix}"
        ),
    }


def run_length_exprs(suffix: str = "") -> dict[str, str]:
    """Return SQL for the three run lengths. A C reading also counts as a warning; an N reading doesn't reset a recovery."""
    return {
        "consecutive_warning": f"step - breach_from{suffix}",
        "consecutive_critical": f"step - critical_from{suffix}",
        "consecutive_recovery": f"calm_count{suffix} - calm_from{suffix}",
    }


def compute_band_counters(readings: Readings, rules: Rules) -> DataFrame:
    """Return one row per reading and rule, with its band and the three confirmation counters.

    Rules are evaluated in separate columns, so the readings are sorted once and exploded by rule only at the end.
    """

    def build_rule_exprs(n: int, rule: AlertRule) -> dict[str, str]:
        return {
            "metric_value": f"value_{n}",
            "band": f"band_{n}",
            **run_length_exprs(f"_{n}"),
        }

    suffixes = [f"_{n}" for n in range(len(rules))]
    timeline = to_server_timeline(readings)
    _, *id_cols = timeline.order
    return (
        timeline.select(**rule_value_exprs(rules))
        .for_many_scans()
        .with_columns(
            **{f"band_{n}": rule.band(f"value_{n}") for n, rule in enumerate(rules)}
        )
        .scan(
            step=total("1"),
            **{
                f"calm_count{suffix}": total(f"int(band{suffix} = 'R')")
                for suffix in suffixes
            },
        )
        .scan(
            **{
                name: scan
                for suffix in suffixes
                for name, scan in run_start_scans(suffix).items()
            }
        )
        .rows()
        .select(*id_cols, "server_id", explode_rules(rules, build_rule_exprs))
        .select(
            *id_cols,
            "incident_type",
            "server_id",
            "metric_value",
            "band",
            *run_length_exprs(),
        )
    )


def find_run_boundaries(
    readings: Timeline,
    rules: Rules,
    inactivity_timeout: timedelta | None,
    keep_breaches: bool,
) -> Timeline:
    """Return one row per reading and rule, pruning readings in the interior of a same-band run.

    Nearly all readings are interior, and they cannot change state because only the first few readings of a run
    can confirm a transition. Pruning them before exploding by rule saves most of the work. A row's `weight`
    counts the row itself and the same-band readings pruned just before it, so all counters stay exact.
    Readings on both sides of a gap of at least `inactivity_timeout` are always kept. With `keep_breaches`,
    only runs of R are pruned.
    """
    lookback_rows = max(
        2,
        *(
            max(rule.warning_count, rule.critical_count, rule.recovery_count)
            for rule in rules
        ),
    )
    value_exprs = rule_value_exprs(rules)
    packed_bands = _pack_bands(rules)

    def build_rule_exprs(n: int, rule: AlertRule) -> dict[str, str]:
        packed_col, shift = _get_bit_position(n)
        keep_condition = f"at_edge OR ({packed_col} & {0b11 << shift}L) != 0"
        return {
            "metric_value": f"value_{n}",
            "band": rule.band(f"value_{n}"),
            "matters": keep_condition,
        }

    def prune_runs(df: DataFrame, window: str) -> DataFrame:
        """Drop run interiors, replacing each packed column with a bitmask of the rules that need the reading."""
        over_clause = (
            f"OVER ({window} ROWS BETWEEN {lookback_rows} PRECEDING AND 1 FOLLOWING)"
        )
        mask_template = (
            "bit_or({0}) {1}" if keep_breaches else "bit_or({0}) {1} ^ bit_and({0}) {1}"
        )
        window_exprs = {
            packed_col: mask_template.format(packed_col, over_clause)
            for packed_col in packed_bands
        }
        window_exprs |= {
            "row_no": f"row_number() OVER ({window})",
            "at_edge": _is_at_edge(window, lookback_rows, inactivity_timeout),
        }
        return (
            df.withColumns(columns(**packed_bands))
            .withColumns(columns(**window_exprs))
            .filter(
                " OR ".join(
                    ["at_edge", *(f"{packed_col} != 0" for packed_col in packed_bands)]
                )
            )
            .select("*", explode_rules(rules, build_rule_exprs))
            .filter("matters")
        )

    def add_weights(df: DataFrame, window: str) -> DataFrame:
        helper_cols = {"row_no", "at_edge", "matters", *packed_bands, *value_exprs}
        output_cols = [name for name in df.columns if name not in helper_cols]
        return df.selectExpr(
            *output_cols, f"row_no - lag(row_no, 1, 0) OVER ({window}) AS weight"
        )

    metric_timeline = readings.select("rack_id", **value_exprs)
    return (
        metric_timeline.within_slices(prune_runs)
        .refine(keys=["incident_type"])
        .within_slices(add_weights)
    )


def _get_bit_position(rule_idx: int) -> tuple[str, int]:
    word_idx, position = divmod(rule_idx, _RULES_PER_WORD)
    return f"bands_{word_idx}", 2 * position


def _pack_bands(rules: Rules) -> dict[str, str]:
    """Return SQL that bit-packs a reading's bands into bigints, so one window function covers many rules."""
    terms_by_col: dict[str, list[str]] = {}
    for n, rule in enumerate(rules):
        packed_col, shift = _get_bit_position(n)
        terms_by_col.setdefault(packed_col, []).append(
            f"shiftleft(bigint({rule.band(f'value_{n}', _BAND_BITS)}), {shift})"
        )
    return {packed_col: " + ".join(terms) for packed_col, terms in terms_by_col.items()}


def _is_at_edge(
    window: str, lookback_rows: int, inactivity_timeout: timedelta | None
) -> str:
    """Return a SQL predicate for readings whose frame is truncated by a partition boundary or that border an inactivity gap."""
    prev_time = f"lag(event_time) OVER ({window})"
    next_time = f"lead(event_time) OVER ({window})"
    conditions = [
        f"row_number() OVER ({window}) <= {lookback_rows}",
        f"{next_time} IS NULL",
    ]
    if inactivity_timeout is not None:
        conditions += [
            at_least_apart(prev_time, "event_time", inactivity_timeout),
            at_least_apart("event_time", next_time, inactivity_timeout),
        ]
    return " OR ".join(conditions)
