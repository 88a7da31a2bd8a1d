"""Capacity planning metrics: energy, peak power, usage per workload and long-term rollups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from rackwatch.functions.sql import columns, explode_rows, literal, to_aliased_columns
from rackwatch.functions.times import (
    HOUR,
    MINUTE,
    TEN_MINUTES,
    at_least_apart,
    to_micros,
    slot_start,
)
from rackwatch.operators.ordering import Readings, to_server_timeline
from rackwatch.rules import INACTIVITY_TIMEOUT, Rules, explode_rules
from rackwatch.scaling.skew import join_lookup, materialize_if_large
from rackwatch.scaling.timeline import lead_scan
from rackwatch.schema import METRICS
from rackwatch.storage import materialize

USAGE_METRICS = (
    "cpu_utilization",
    "memory_utilization",
    "disk_utilization",
    "network_in",
    "power_consumption",
)
USAGE_SUMS = tuple(f"sum_{metric}" for metric in USAGE_METRICS)

_JOULES_PER_KWH = 3.6e6


def compute_hourly_energy(
    readings: Readings, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Compute energy consumption per rack and hour.

    Power is assumed constant until the server's next reading. Gaps of `timeout` or longer are excluded.
    """
    hour_micros = to_micros(HOUR)
    intervals = (
        to_server_timeline(readings)
        .scan(until=lead_scan("event_time"))
        .rows()
        .filter(
            f"until > event_time AND NOT {at_least_apart('event_time', 'until', timeout)}"
        )
        .withColumns(
            columns(since="unix_micros(event_time)", until="unix_micros(until)")
        )
    )
    return (
        intervals.withColumns(
            columns(
                hour=f"explode(sequence(since - pmod(since, {hour_micros}), until - 1, {hour_micros}))"
            )
        )
        .withColumns(
            columns(
                seconds=f"(least(until, hour + {hour_micros}) - greatest(since, hour)) / 1e6"
            )
        )
        .groupBy("rack_id", *to_aliased_columns(hour_start="timestamp_micros(hour)"))
        .agg(
            *to_aliased_columns(
                server_count="count(DISTINCT server_id)",
                covered_seconds="sum(seconds)",
                energy_kwh=f"sum(power_consumption * seconds) / {_JOULES_PER_KWH}D",
            )
        )
    )


def compute_peak_power(readings: DataFrame) -> DataFrame:
    """Compute each rack's peak and mean power from per-minute sums of its servers' average power."""
    peak_minute_expr = "if(watts >= peak - 1e-6, minute, NULL)"
    return (
        readings.groupBy(
            "rack_id",
            "server_id",
            *to_aliased_columns(minute=slot_start("event_time", MINUTE)),
        )
        .agg(*to_aliased_columns(watts="avg(power_consumption)"))
        .groupBy("rack_id", "minute")
        .agg(*to_aliased_columns(watts="sum(watts)", servers="count(*)"))
        .withColumns(columns(peak="max(watts) OVER (PARTITION BY rack_id)"))
        .groupBy("rack_id")
        .agg(
            *to_aliased_columns(
                minute_count="count(*)",
                peak_watts="max(watts)",
                mean_watts="avg(watts)",
                peak_minute=f"min({peak_minute_expr})",
                peak_server_count=f"min_by(servers, {peak_minute_expr})",
            )
        )
    )


def profile_usage(
    readings: DataFrame, servers: DataFrame, window_size: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute mean resource usage and the underlying sums per time window and workload profile.

    Readings are pre-aggregated per server to keep the inventory join small and avoid skew.
    """
    per_server = readings.groupBy(
        "server_id",
        *to_aliased_columns(window_start=slot_start("event_time", window_size)),
    ).agg(
        *to_aliased_columns(
            reading_count="count(*)",
            **{f"sum_{metric}": f"sum({metric})" for metric in USAGE_METRICS},
        )
    )
    profiles = servers.selectExpr(
        "server_id", "coalesce(workload_profile, 'UNLABELLED') AS workload_profile"
    )
    return merge_usage(
        per_server.join(profiles, "server_id", "left").fillna(
            "UNLISTED", ["workload_profile"]
        )
    )


def merge_usage(usage: DataFrame) -> DataFrame:
    """Merge partial results of `profile_usage` that cover disjoint sets of readings."""
    means = {
        f"avg_{metric}": f"sum(sum_{metric}) / sum(reading_count)"
        for metric in USAGE_METRICS
    }
    sums = {name: f"sum({name})" for name in USAGE_SUMS}
    grouped = usage.groupBy("window_start", "workload_profile")
    return grouped.agg(
        *to_aliased_columns(reading_count="sum(reading_count)", **means, **sums)
    )


def compute_hourly_rollups(readings: DataFrame) -> DataFrame:
    """Compute hourly statistics for every metric at server, rack and fleet scope.

    Readings are aggregated once by hour, server and rack, and these partial aggregates are merged for each
    scope. A scope's variance is the sum of its within-group and between-group variances.
    """

    def build_metric_aggs(**templates: str) -> list[Column]:
        return to_aliased_columns(
            **{
                f"{metric}_{name}": templates[name].format(metric)
                for metric in METRICS
                for name in templates
            }
        )

    hourly_groups = readings.groupBy(
        *to_aliased_columns(hour_start=slot_start("event_time", HOUR)),
        "server_id",
        "rack_id",
    )
    partial_aggs = build_metric_aggs(
        min="min({0})", max="max({0})", mean="avg({0})", variance="var_pop({0})"
    )
    scopes = {"server": "server_id", "rack": "rack_id", "fleet": "''"}
    scope_rows = explode_rows(
        {"scope": literal(scope), "scope_id": scope_id}
        for scope, scope_id in scopes.items()
    )
    partial_stats = materialize(
        hourly_groups.agg(*to_aliased_columns(readings="count(*)"), *partial_aggs)
    ).select("*", scope_rows)

    keys = ["hour_start", "scope", "scope_id"]
    means = partial_stats.groupBy(*keys).agg(
        *build_metric_aggs(overall="sum(readings * {0}_mean) / sum(readings)")
    )
    sum_of_squares = "sum(readings * ({0}_variance + pow({0}_mean - {0}_overall, 2)))"
    statistics = {
        "min_value": "min({0}_min)",
        "max_value": "max({0}_max)",
        "avg_value": "min({0}_overall)",
        "stddev_value": "if(min({0}_min) = max({0}_max), 0, sqrt("
        + sum_of_squares
        + " / sum(readings)))",
    }
    metric_rows = explode_rows(
        {"metric": literal(metric), "reading_count": "readings"}
        | {name: f"{metric}_{name}" for name in statistics}
        for metric in METRICS
    )
    scope_groups = join_lookup(
        partial_stats, materialize_if_large(means), keys
    ).groupBy(*keys)
    return scope_groups.agg(
        *to_aliased_columns(readings="sum(readings)"), *build_metric_aggs(**statistics)
    ).select(*keys, metric_rows)


def compute_rack_percentiles(
    readings: DataFrame, rules: Rules, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p95 and p99 of each rule's value per rack, using sketches built before the shuffle.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    sketches = {
        f"quantiles_{rule_index}": f"approx_percentile({rule.value}, array(0.5D, 0.95D, 0.99D), {round(1 / rank_error)})"
        for rule_index, rule in enumerate(rules)
    }
    percentiles = ("p50", "p95", "p99")
    rule_rows = explode_rules(
        rules,
        lambda rule_index, rule: {
            name: f"quantiles_{rule_index}[{i}]" for i, name in enumerate(percentiles)
        },
    )
    return (
        readings.groupBy("rack_id")
        .agg(*to_aliased_columns(reading_count="count(*)", **sketches))
        .select("rack_id", "reading_count", rule_rows)
        .select("rack_id", "incident_type", "reading_count", *percentiles)
    )
