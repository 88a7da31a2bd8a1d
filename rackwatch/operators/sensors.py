"""Plausibility checks for valid readings: operating bands, correlations, jumps, flatlines and outliers."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, explode_rows, literal, to_aliased_columns
from rackwatch.functions.times import MINUTE, at_least_apart, seconds_between
from rackwatch.operators.ordering import Readings, to_server_timeline
from rackwatch.rules import INACTIVITY_TIMEOUT, Rules, explode_rules, rule_value_exprs
from rackwatch.scaling.quantiles import compute_medians, value_counts
from rackwatch.scaling.skew import join_lookup, materialize_if_large
from rackwatch.scaling.timeline import lead_scan, highest, lag_scan, total
from rackwatch.schema import OPERATING_BAND_BOUNDS
from rackwatch.storage import materialize

# Metric pairs expected to correlate, as (independent, dependent).
CORRELATION_METRIC_PAIRS = {
    "cpu_power": ("cpu_utilization", "power_consumption"),
    "cpu_temperature": ("cpu_utilization", "temperature"),
    "temperature_fan": ("temperature", "fan_speed"),
    "disk_read": ("disk_utilization", "disk_read"),
    "disk_write": ("disk_utilization", "disk_write"),
}

# Metrics from hardware sensors, which always show some noise when working correctly.
SENSOR_METRICS = ("temperature", "power_consumption", "fan_speed")

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def count_by_operating_band(readings: DataFrame) -> DataFrame:
    """Count readings and servers per rack, metric and operating band."""
    count_exprs, band_rows = {}, []
    for metric, (normal_min, normal_max, warning_max) in OPERATING_BAND_BOUNDS.items():
        conditions = {
            "below_normal": f"{metric} < {normal_min}D",
            "normal": f"{metric} >= {normal_min}D AND {metric} <= {normal_max}D",
            "warning": f"{metric} > {normal_max}D AND {metric} <= {warning_max}D",
            "critical": f"{metric} > {warning_max}D",
        }
        for band, condition in conditions.items():
            count_exprs[f"{metric}_{band}"] = f"count_if({condition})"
            band_rows.append(
                {
                    "metric": literal(metric),
                    "band": literal(band),
                    "readings": f"{metric}_{band}",
                }
            )
    return (
        readings.groupBy("rack_id", "server_id")
        .agg(*to_aliased_columns(**count_exprs))
        .select("rack_id", explode_rows(band_rows))
        .filter("readings > 0")
        .groupBy("rack_id", "metric", "band")
        .agg(
            *to_aliased_columns(reading_count="sum(readings)", server_count="count(*)")
        )
        .selectExpr(
            "*",
            "reading_count / sum(reading_count) OVER (PARTITION BY rack_id, metric) AS band_share",
        )
    )


def compute_correlations(readings: DataFrame) -> DataFrame:
    """Compute the covariance and correlation of each metric pair per server.

    A constant metric yields a covariance of 0 and a null correlation.
    """
    agg_exprs = {"reading_count": "count(*)"}
    pair_rows = []
    for pair, (x, y) in CORRELATION_METRIC_PAIRS.items():
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        covariance = f"covar_pop({x}, {y})"
        correlation = f"try_divide({covariance}, sqrt(var_pop({x}) * var_pop({y})))"
        agg_exprs[f"{pair}_covariance"] = f"if({both_vary}, {covariance}, 0)"
        agg_exprs[f"{pair}_correlation"] = f"if({both_vary}, {correlation}, NULL)"
        pair_rows.append(
            {
                "metric_pair": literal(pair),
                "covariance": f"{pair}_covariance",
                "correlation": f"{pair}_correlation",
            }
        )
    pair_stats = (
        readings.groupBy("server_id")
        .agg(*to_aliased_columns(**agg_exprs))
        .select("server_id", "reading_count", explode_rows(pair_rows))
    )
    return pair_stats.selectExpr(
        "server_id",
        "metric_pair",
        "reading_count",
        "covariance",
        "correlation",
        "covariance > 0 AS is_positive",
    )


def find_sensor_jumps(
    readings: Readings, min_cpu_delta: float = 15.0, min_temp_delta: float = 5.0
) -> DataFrame:
    """Find readings whose CPU or temperature changed by at least the given delta since the server's previous one."""
    return (
        to_server_timeline(readings)
        .scan(
            before=lag_scan(
                "struct(reading_id, event_time, cpu_utilization, temperature)"
            )
        )
        .rows()
        .selectExpr(
            "reading_id",
            "before.reading_id AS previous_reading_id",
            "server_id",
            "event_time",
            f"{seconds_between('before.event_time', 'event_time')} AS gap_seconds",
            "cpu_utilization - before.cpu_utilization AS cpu_delta",
            "temperature - before.temperature AS temperature_delta",
        )
        .filter(
            f"abs(cpu_delta) >= {literal(min_cpu_delta)} OR abs(temperature_delta) >= {literal(min_temp_delta)}"
        )
    )


def find_flatlines(
    readings: Readings, min_readings: int = 12, min_duration: timedelta = MINUTE
) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reports exactly the same value.

    Only the first and last reading of each run are kept, so a lag pairs each end with its start.
    """
    if min_readings < 2:
        raise ValueError("a run has at least two readings")
    lag_lead_scans = {f"{metric}_before": lag_scan(metric) for metric in SENSOR_METRICS}
    lag_lead_scans |= {
        f"{metric}_after": lead_scan(metric) for metric in SENSOR_METRICS
    }
    metric_rows = explode_rows(
        {
            "metric": literal(metric),
            "stuck_value": metric,
            "repeats": f"{metric} <=> {metric}_before",
            "is_repeated": f"{metric} <=> {metric}_after",
        }
        for metric in SENSOR_METRICS
    )
    run_boundaries = (
        to_server_timeline(readings)
        .select(*SENSOR_METRICS)
        .scan(step=total("1"), **lag_lead_scans)
        .apply(
            lambda df: df.select("*", metric_rows)
            .filter("repeats != is_repeated")
            .drop(*lag_lead_scans)
        )
        .refine(keys=["metric"])
        .reconsider()
        .scan(
            first_step=lag_scan("step"),
            first_time=lag_scan("event_time"),
            first_reading_id=lag_scan("reading_id"),
        )
    )
    runs = (
        run_boundaries.rows()
        .filter("repeats")
        .selectExpr(
            "server_id",
            "metric",
            "first_reading_id",
            "first_time",
            "event_time AS last_time",
            "step - first_step + 1 AS reading_count",
            "stuck_value",
        )
    )
    return runs.filter(
        f"reading_count >= {min_readings} AND {at_least_apart('first_time', 'last_time', min_duration)}"
    )


def find_outliers(
    readings: Readings, rules: Rules, min_score: float = 6.0, min_readings: int = 30
) -> DataFrame:
    """Find values whose absolute robust z-score exceeds `min_score`, using each server's exact median and MAD."""
    timeline = to_server_timeline(readings)
    values = timeline.rows().select(
        "reading_id", "server_id", *to_aliased_columns(**rule_value_exprs(rules))
    )
    if timeline.is_cut is None:
        baselines = _compute_baselines_by_window(values, rules)
    else:
        unskewed = values.filter(f"NOT {timeline.is_cut}")
        skewed = materialize(values.filter(timeline.is_cut))
        baselines = _compute_baselines_by_window(unskewed, rules).unionByName(
            _compute_baselines_by_ranking(skewed, rules)
        )
    return (
        baselines.withColumns(columns(spread=f"{_MAD_SCALE_FACTOR}D * deviation"))
        .withColumns(columns(score="try_divide(metric_value - baseline, spread)"))
        .filter(f"readings >= {min_readings} AND abs(score) > {literal(min_score)}")
        .select(
            "reading_id",
            "incident_type",
            "server_id",
            "metric_value",
            "baseline",
            "spread",
            "score",
        )
    )


def compute_cooling_residuals(
    readings: Readings,
    inertia: float = 0.85,
    idle_temperature: float = 20.0,
    degrees_per_cpu: float = 0.22,
    tolerance: float = 5.0,
    inactivity_timeout: timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Estimate each reading's temperature from CPU load and flag those more than `tolerance` above the estimate.

    The estimate is an exponentially weighted moving average (EWMA) of the steady-state temperature
    for the load, with weight `inertia` on the previous estimate. It starts at the measured
    temperature and resets to it after a gap of at least `inactivity_timeout`.

    The recurrence is unrolled into a running sum with geometric weights. The sum is computed in
    blocks that overlap by the number of readings it takes a weight to decay below double precision.
    """
    if not 0.01 <= inertia < 1:
        raise ValueError("inertia must be at least 0.01 and less than 1")
    overlap = math.ceil(math.log(2.0**-64, inertia))
    block_size = 12 * overlap
    inertia_expr = literal(inertia)
    steady_state_expr = (
        f"{literal(idle_temperature)} + {literal(degrees_per_cpu)} * cpu_utilization"
    )
    indexed_timeline = (
        to_server_timeline(readings)
        .select("cpu_utilization", "temperature")
        .for_many_scans()
        .scan(step=total("1"), time_before=lag_scan("event_time"))
        .scan(
            first_step=highest(
                f"if({at_least_apart('time_before', 'event_time', inactivity_timeout)}, step, 1)"
            )
        )
        .with_columns(
            age="step - first_step",
            own_block=f"(step - first_step) div {block_size}",
            inflow=f"if(step = first_step, temperature, (1 - {inertia_expr}) * ({steady_state_expr}))",
        )
    )
    blocks_expr = f"explode(if(age % {block_size} < {block_size - overlap}, array(own_block), array(own_block, own_block + 1)))"
    running_window = "PARTITION BY server_id, first_step, block ORDER BY age ROWS UNBOUNDED PRECEDING"
    return (
        indexed_timeline.rows()
        .withColumns(columns(block=blocks_expr))
        .withColumns(columns(decay=f"pow({inertia_expr}, age - block * {block_size})"))
        .withColumns(
            columns(
                expected_temperature=f"decay * sum(inflow / decay) OVER ({running_window})"
            )
        )
        .filter("block = own_block")
        .select(
            "reading_id",
            "server_id",
            "event_time",
            "temperature",
            "expected_temperature",
        )
        .withColumns(
            columns(
                is_suspect=f"temperature - expected_temperature > {literal(tolerance)}"
            )
        )
    )


def _compute_baselines_by_window(values: DataFrame, rules: Rules) -> DataFrame:
    """Compute the median and MAD for every rule in a single shuffle, for servers whose readings fit in one task."""
    server_window = "OVER (PARTITION BY server_id)"
    rule_indices = range(len(rules))
    rule_rows = explode_rules(
        rules,
        lambda i, _: {
            "metric_value": f"value_{i}",
            "baseline": f"baseline_{i}",
            "deviation": f"deviation_{i}",
        },
    )
    return (
        values.selectExpr(
            "*",
            *(
                f"median(value_{i}) {server_window} AS baseline_{i}"
                for i in rule_indices
            ),
        )
        .selectExpr(
            "*",
            *(
                f"median(abs(value_{i} - baseline_{i})) {server_window} AS deviation_{i}"
                for i in rule_indices
            ),
        )
        .withColumns(columns(readings=f"count(*) {server_window}"))
        .select("reading_id", "server_id", "readings", rule_rows)
    )


def _compute_baselines_by_ranking(values: DataFrame, rules: Rules) -> DataFrame:
    """Compute the median and MAD for every rule from a single table of value counts, for skewed servers."""
    keys = ["server_id", "incident_type"]
    unpivoted = values.select(
        "reading_id",
        "server_id",
        explode_rules(rules, lambda i, _: {"metric_value": f"value_{i}"}),
    )
    counts = materialize(value_counts(unpivoted, keys, "metric_value"))
    baselines = materialize(compute_medians(counts, keys, "metric_value", "baseline"))
    deviation_groups = join_lookup(counts, baselines, keys).groupBy(
        *keys, *to_aliased_columns(distance="abs(metric_value - baseline)")
    )
    deviations = compute_medians(
        materialize_if_large(
            deviation_groups.agg(*to_aliased_columns(copies="sum(copies)"))
        ),
        keys,
        "distance",
        "deviation",
    )
    reading_counts = counts.groupBy(*keys).agg(
        *to_aliased_columns(readings="sum(copies)")
    )
    return join_lookup(
        unpivoted,
        materialize(baselines.join(deviations, keys).join(reading_counts, keys)),
        keys,
    )
