"""Per-server least-squares power and thermal models.

Both have closed-form solutions in terms of means and covariances. Spark merges these across tasks,
so fitting one model per server takes a single aggregation, regardless of the number of readings.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, explode_rows, to_aliased_columns
from rackwatch.functions.times import shift_timestamp

# Two predictors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_power_model(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit `power = idle_watts + watts_per_cpu * load` per server. Estimates are null if the load is constant."""
    x, y = "cpu_utilization", "power_consumption"
    moments = readings.groupBy("server_id").agg(
        *to_aliased_columns(reading_count="count(*)", **_moment_aggregates(x=x, y=y))
    )
    return (
        moments.filter(f"reading_count >= {min_readings}")
        .withColumns(columns(watts_per_cpu="try_divide(xy, xx)"))
        .selectExpr(
            "server_id",
            "reading_count",
            "y - watts_per_cpu * x AS idle_watts",
            "watts_per_cpu",
            f"{_safe_sqrt('yy - watts_per_cpu * xy')} AS rmse",
        )
    )


def fit_thermal_model(
    readings: DataFrame, step: timedelta = timedelta(seconds=5), min_pairs: int = 30
) -> DataFrame:
    """Fit `temperature = intercept + carry_over * lagged temperature + cpu_gain * load` per server.

    Uses pairs of readings exactly one `step` apart, keeping the first arrival for duplicate
    timestamps. The coefficients and RMSE are null if the solution is not unique.
    """
    pair_roles = [
        {"at": "event_time", "is_earlier": "false"},
        {"at": shift_timestamp("event_time", step), "is_earlier": "true"},
    ]
    previous_id = "if(is_earlier, reading_id, NULL)"
    current_id = "if(is_earlier, NULL, reading_id)"
    pairs = (
        readings.select(
            "server_id",
            "reading_id",
            "temperature",
            "cpu_utilization",
            explode_rows(pair_roles),
        )
        .groupBy("server_id", "at")
        .agg(
            *to_aliased_columns(
                before=f"min_by(temperature, {previous_id})",
                load=f"min_by(cpu_utilization, {current_id})",
                after=f"min_by(temperature, {current_id})",
            )
        )
        .filter("before IS NOT NULL AND after IS NOT NULL")
    )
    moments = pairs.groupBy("server_id").agg(
        *to_aliased_columns(
            pair_count="count(*)", **_moment_aggregates(t="before", x="load", y="after")
        )
    )
    return (
        moments.filter(f"pair_count >= {min_pairs}")
        .withColumns(
            columns(
                determinant=f"if(tt * xx - tx * tx > {_COLLINEARITY_TOLERANCE} * tt * xx, tt * xx - tx * tx, NULL)"
            )
        )
        .withColumns(columns(carry_over="(ty * xx - xy * tx) / determinant"))
        .withColumns(columns(cpu_gain="(xy * tt - ty * tx) / determinant"))
        .selectExpr(
            "server_id",
            "pair_count",
            "y - carry_over * t - cpu_gain * x AS intercept",
            "carry_over",
            "cpu_gain",
            f"{_safe_sqrt('yy - carry_over * ty - cpu_gain * xy')} AS rmse",
        )
    )


def _moment_aggregates(**variables: str) -> dict[str, str]:
    """Build aggregates for means (keyed like `x`) and covariances (`xy`). Covariance with a constant is exactly 0."""
    moments = {symbol: f"avg({column})" for symbol, column in variables.items()}
    for symbol_a, col_a in variables.items():
        for symbol_b, col_b in variables.items():
            if symbol_a <= symbol_b:
                moments[symbol_a + symbol_b] = (
                    f"if(min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}), covar_pop({col_a}, {col_b}), 0)"
                )
    return moments


def _safe_sqrt(variance: str) -> str:
    """Take the square root, clamping to 0: rounding can make a perfect fit's residual variance slightly negative."""
    return f"sqrt(if({variance} < 0, 0, {variance}))"
