"""Event-time window aggregations (metric means and maxima) for batch and streaming DataFrames."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.numbers import round_half_up
from rackwatch.functions.sql import columns, to_aliased_columns
from rackwatch.functions.times import (
    DAY,
    MINUTE,
    TEN_MINUTES,
    format_interval,
    to_micros,
    shift_timestamp,
    slot_start,
)

WINDOW_BOUNDS = ("window_start", "window_end")

# Spark's initial watermark is the Unix epoch. Timestamps are shifted forward by about this much so none precedes it.
_EPOCH_OFFSET = 10_000 * 365 * DAY


@dataclass(frozen=True)
class Windows:
    """Time windows of duration `length`, starting every `slide` and aligned to the Unix epoch.

    In streaming, `lateness` is the watermark delay: a window accepts readings until the maximum
    event time is that far past its end, then its state is evicted. If `clock_lead` is set, jobs that
    maintain tables cap a reading's effect on the watermark at its arrival time plus `clock_lead`,
    so clock skew on one server cannot make all other readings late.
    """

    length: timedelta = TEN_MINUTES
    slide: timedelta = MINUTE
    lateness: timedelta = TEN_MINUTES
    clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def tumbling(cls, length: timedelta = TEN_MINUTES) -> "Windows":
        return cls(length, slide=length)

    @property
    def pane(self) -> timedelta:
        """The longest pane duration that never crosses a window boundary: the GCD of `length` and `slide`."""
        return timedelta(
            microseconds=math.gcd(to_micros(self.length), to_micros(self.slide))
        )

    def aggregate(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        time: str = "event_time",
        **agg_exprs: str,
    ) -> DataFrame:
        """Aggregate by window and `keys`, returning one row per non-empty group."""
        bounds = {"window_start": "window.start", "window_end": "window.end"}
        if rows.isStreaming:
            offset = _EPOCH_OFFSET // self.slide * self.slide
            rows = rows.withColumns(columns(**{time: shift_timestamp(time, offset)}))
            rows = rows.withWatermark(time, format_interval(self.lateness))
            bounds = {
                name: shift_timestamp(bound, -offset) for name, bound in bounds.items()
            }
        window = F.window(
            time, format_interval(self.length), format_interval(self.slide)
        )
        return (
            rows.groupBy(window, *keys)
            .agg(*to_aliased_columns(**agg_exprs))
            .select(*to_aliased_columns(**bounds), *keys, *agg_exprs)
        )


SLIDING = Windows()
TUMBLING = Windows.tumbling()


@dataclass(frozen=True)
class WindowReport:
    """Definition of a report grouped by `keys` and by windows over the `time` column.

    `means` and `peaks` map output column names to source metrics. `more_totals` defines additional
    partial aggregates as (aggregate expression, merge function) pairs. `more_figures` defines
    additional output metrics as expressions over the partial aggregates.
    """

    name: str
    keys: tuple[str, ...]
    means: Mapping[str, str] = field(default_factory=dict)
    peaks: Mapping[str, str] = field(default_factory=dict)
    more_totals: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    more_figures: Mapping[str, str] = field(default_factory=dict)
    time: str = "event_time"

    def columns(self, with_count: bool = False) -> list[str]:
        """Return the output column names, excluding the underlying partial aggregates."""
        return [
            *WINDOW_BOUNDS,
            *self.keys,
            *(["reading_count"] if with_count else []),
            *self.figures,
        ]

    @property
    def inputs(self) -> list[str]:
        """The input columns required to compute the means and peaks."""
        return [
            self.time,
            *self.keys,
            *sorted({*self.means.values(), *self.peaks.values()}),
        ]

    @property
    def totals(self) -> dict[str, str]:
        """Partial aggregate expressions over readings, from which the output metrics are derived."""
        return {name: agg_expr for name, (agg_expr, _) in self._all_totals.items()}

    @property
    def merged_totals(self) -> dict[str, str]:
        """Expressions that merge the partial aggregates produced by `totals`."""
        return {
            name: f"{merge_func}({name})"
            for name, (_, merge_func) in self._all_totals.items()
        }

    @property
    def figures(self) -> dict[str, str]:
        means = {
            name: round_half_up(f"sum_{metric} / reading_count", 2)
            for name, metric in self.means.items()
        }
        return (
            means
            | {name: f"round({name}, 2)" for name in self.peaks}
            | self.more_figures
        )

    @property
    def _all_totals(self) -> dict[str, tuple[str, str]]:
        sums = {
            f"sum_{metric}": (f"sum({metric})", "sum") for metric in self.means.values()
        }
        peaks = {name: (f"max({metric})", "max") for name, metric in self.peaks.items()}
        return {"reading_count": ("count(*)", "sum")} | sums | peaks | self.more_totals


SERVER_CPU = WindowReport(
    "server_cpu",
    keys=("server_id", "rack_id"),
    means={"avg_cpu_utilization": "cpu_utilization"},
    peaks={"max_cpu_utilization": "cpu_utilization"},
)
SERVER_MEMORY_POWER = WindowReport(
    "server_memory_power",
    keys=("server_id",),
    means={
        "avg_memory_utilization": "memory_utilization",
        "avg_power_consumption": "power_consumption",
    },
)
RACK_THERMAL = WindowReport(
    "rack_thermal",
    keys=("rack_id",),
    means={"avg_rack_temperature": "temperature"},
    peaks={"max_rack_temperature": "temperature"},
)
STANDARD_REPORTS = (SERVER_CPU, SERVER_MEMORY_POWER, RACK_THERMAL)

# Approximate distinct server count. The HyperLogLog sketch uses at most 16 kB per window regardless of fleet size,
# with a standard error of 0.8%. Unioning the sketch with itself makes the estimate independent of row order.
ACTIVE_SERVERS = WindowReport(
    "active_servers",
    keys=(),
    more_totals={"servers": ("hll_sketch_agg(server_id, 14)", "hll_union_agg")},
    more_figures={"active_servers": "hll_sketch_estimate(hll_union(servers, servers))"},
)


def build_window_report(
    readings: DataFrame, report: WindowReport, windows: Windows = SLIDING
) -> DataFrame:
    """Compute a report's output metrics and partial aggregates from valid readings.

    For streaming input, this is a watermarked aggregation for Spark's built-in sinks and cannot
    pre-aggregate by pane. `streaming.windows` maintains report tables at a fraction of the cost.
    """
    if readings.isStreaming:
        return _with_report_metrics(
            windows.aggregate(readings, report.keys, report.time, **report.totals),
            report,
        )
    return build_report_from_panes(
        aggregate_panes(readings, [report], windows), report, windows
    )


def build_standard_reports(
    readings: DataFrame, windows: Windows = SLIDING
) -> dict[str, DataFrame]:
    """Build the three standard reports from valid readings, keyed by name and ready to write to any sink."""
    return {
        report.name: build_window_report(readings, report, windows).select(
            report.columns()
        )
        for report in STANDARD_REPORTS
    }


def aggregate_panes(
    readings: DataFrame, reports: Sequence[WindowReport], windows: Windows, **more: str
) -> DataFrame:
    """Pre-aggregate readings by pane and the combined grouping keys of all `reports`.

    This way only the pane aggregates, not every reading, are replicated across overlapping windows.
    """
    keys = dict.fromkeys(key for report in reports for key in report.keys)
    agg_exprs = {
        name: expr for report in reports for name, expr in report.totals.items()
    }
    pane_cols = to_aliased_columns(pane=slot_start(reports[0].time, windows.pane))
    return readings.groupBy(*pane_cols, *keys).agg(
        *to_aliased_columns(**agg_exprs, **more)
    )


def build_report_from_panes(
    panes: DataFrame, report: WindowReport, windows: Windows = SLIDING
) -> DataFrame:
    return _with_report_metrics(
        windows.aggregate(panes, report.keys, "pane", **report.merged_totals), report
    )


def merge_reports(
    earlier: DataFrame, later: DataFrame, report: WindowReport, **more: str
) -> DataFrame:
    """Merge two reports computed over disjoint sets of readings."""
    grouped = earlier.unionByName(later).groupBy(*WINDOW_BOUNDS, *report.keys)
    return _with_report_metrics(
        grouped.agg(*to_aliased_columns(**report.merged_totals, **more)), report
    )


def find_hottest_racks(
    readings: DataFrame, top_n: int = 3, windows: Windows = SLIDING
) -> DataFrame:
    """Return the `top_n` racks by peak temperature in each window, with the server that reported each peak."""
    panes = readings.groupBy(
        *to_aliased_columns(pane=slot_start("event_time", windows.pane)), "rack_id"
    ).agg(*to_aliased_columns(peak="min(struct(-temperature AS coolness, server_id))"))
    ranked = windows.aggregate(panes, ["rack_id"], "pane", peak="min(peak)").selectExpr(
        *WINDOW_BOUNDS,
        "row_number() OVER (PARTITION BY window_start ORDER BY peak.coolness, rack_id) AS heat_rank",
        "rack_id",
        "-peak.coolness AS max_rack_temperature",
        "peak.server_id AS hottest_server_id",
    )
    # Spark applies this limit in every task before the shuffle, so no task receives all racks.
    return ranked.filter(f"heat_rank <= {top_n}")


def _with_report_metrics(aggregates: DataFrame, report: WindowReport) -> DataFrame:
    return aggregates.selectExpr(
        *WINDOW_BOUNDS,
        *report.keys,
        *(f"{expr} AS {name}" for name, expr in report.figures.items()),
        *(name for name in aggregates.columns if name not in report.columns()),
    )
