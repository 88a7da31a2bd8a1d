"""Jobs that maintain tables of windowed aggregates.

Each batch is pre-aggregated by pane, so panes rather than individual readings are exploded into sliding windows.
The tables store the partial aggregates behind their metrics and double as the state: nothing is held in memory.

The job tracks its own watermark: the max timestamp of all previous batches minus the allowed lateness. Readings are
excluded from windows that end at or before it. The first batch has no watermark, so nothing in a backlog is late.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from rackwatch.functions.sql import to_aliased_columns
from rackwatch.functions.times import to_micros
from rackwatch.operators.arrivals import cap_event_time
from rackwatch.operators.windows import (
    SLIDING,
    WindowReport,
    Windows,
    merge_reports,
    aggregate_panes,
    build_report_from_panes,
)
from rackwatch.session import run_concurrently
from rackwatch.sinks.notes import BatchMetadataLog
from rackwatch.sinks.tables import (
    FILE_FORMATS,
    AppendTable,
    SnapshotTable,
    ServingTable,
    partition_by_date,
    partition_by_slot,
    resolve_bucket_count,
)
from rackwatch.storage import Folder, materialize
from rackwatch.streaming.jobs import StreamJob, build_table_job

WINDOW_MODES = ("update", "complete", "append", "changes")


@dataclass(frozen=True)
class WindowOutput:
    """Output mode and storage settings for a report's table.

    Attributes:
        mode: `update` upserts one row per window and group. `complete` does the same without a watermark, so late
            readings are never dropped. `append` emits each window once, when the watermark passes its end.
            `changes` appends the updated aggregates of every window that a batch changes.
        file_format: One of `FILE_FORMATS`.
        buckets: Number of key buckets per time slot in `update` and `complete` mode. Sized to the cluster by default.
        forward: Callback for each batch's result: the changed, all or the finalized windows. It may be called more
            than once for the same batch.
    """

    mode: str = "update"
    file_format: str = "parquet"
    buckets: int | None = None
    forward: Callable[[DataFrame], None] | None = None

    def __post_init__(self) -> None:
        if self.mode not in WINDOW_MODES:
            raise ValueError(f"the mode must be one of {', '.join(WINDOW_MODES)}")

    @classmethod
    def to(cls, sink: str, mode: str = "update", **options: str) -> Self:
        """Use `sink` as the table format if it is in `FILE_FORMATS`; otherwise also forward to that Spark batch sink."""
        if sink in FILE_FORMATS:
            return cls(mode, sink)
        return cls(
            mode,
            forward=lambda df: df.write.save(format=sink, mode="append", **options),
        )


class WindowTables:
    """Maintains one table per report in a single pass over each batch. All reports must use the same time column."""

    def __init__(
        self,
        readings: DataFrame,
        folder: Folder,
        reports: Sequence[WindowReport],
        windows: Windows,
        output: WindowOutput,
    ):
        self._reports = reports
        self._windows = windows
        self._output = output
        self._marks = BatchMetadataLog(folder / "_window_marks")
        self.tables, self._open = {}, {}
        for report in reports:
            schema = build_report_from_panes(
                aggregate_panes(readings, [report], windows), report, windows
            ).schema
            table_dir = (folder / report.name).create()
            if output.mode in ("update", "complete"):
                slot_partitioning = partition_by_slot(
                    "window_start",
                    windows.length,
                    report.keys[:1],
                    resolve_bucket_count(folder, output.buckets),
                )
                self.tables[report.name] = ServingTable(
                    table_dir, schema, slot_partitioning, output.file_format
                )
            else:
                date_partitioning = partition_by_date("window_start")
                self.tables[report.name] = AppendTable(
                    table_dir, schema, date_partitioning, output.file_format
                )
                self._open[report.name] = SnapshotTable(
                    folder / f"{report.name}_open", schema
                )

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        previous_max_time = max_time = None
        time_expr = cap_event_time(
            readings, self._windows.clock_lead, self._reports[0].time
        )
        panes = aggregate_panes(
            readings,
            self._reports,
            self._windows,
            newest=f"unix_micros(max({time_expr}))",
        )
        has_watermark = self._output.mode != "complete"
        if has_watermark or len(self._reports) > 1:
            panes = materialize(panes)
        if has_watermark:
            previous_max_time = self._marks.read(batch_id - 1).get("newest")
            max_time = max(
                {previous_max_time, panes.selectExpr("max(newest)").first()[0]}
                - {None},
                default=None,
            )
            self._marks.write(batch_id, {"newest": max_time})
        update_report = partial(
            self._add,
            panes,
            self._is_open(previous_max_time),
            self._is_open(max_time),
            batch_id,
        )
        run_concurrently(
            readings.sparkSession,
            [partial(update_report, report) for report in self._reports],
        )

    def _is_open(self, max_time: int | None) -> str:
        return (
            "true"
            if max_time is None
            else f"unix_micros(window_end) > {max_time - to_micros(self._windows.lateness)}"
        )

    def _add(
        self,
        panes: DataFrame,
        was_open: str,
        is_open: str,
        batch_id: int,
        report: WindowReport,
    ) -> None:
        mode = self._output.mode
        forward = self._output.forward
        table = self.tables[report.name]
        changes = build_report_from_panes(panes, report, self._windows).filter(was_open)
        if report.name in self._open:
            state_table = self._open[report.name]
            previous_state = (
                state_table.read_batch(batch_id - 1) if batch_id else changes.limit(0)
            )
            existing = previous_state.select("*", *to_aliased_columns(changed="false"))
            updates = changes.select("*", *to_aliased_columns(changed="true"))
            merged_df = materialize(
                merge_reports(existing, updates, report, changed="any(changed)")
            )
            windows_to_emit = merged_df.filter(
                "changed" if mode == "changes" else f"NOT {is_open}"
            ).drop("changed")
            open_windows = merged_df.filter(is_open).drop("changed")
            writes = partial(table.append, windows_to_emit, batch_id), partial(
                state_table.replace, open_windows, batch_id
            )
            run_concurrently(panes.sparkSession, writes)
        else:
            table.merge(changes, partial(merge_reports, report=report), batch_id)
        if forward:
            forward(self._result(report, changes, batch_id).select(report.columns()))

    def _result(
        self, report: WindowReport, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        table = self.tables[report.name]
        if self._output.mode == "update":
            return table.read(table.partitions_of(changes)).join(
                changes, ["window_start", *report.keys], "left_semi"
            )
        return (
            table.read()
            if self._output.mode == "complete"
            else table.read_batch(batch_id)
        )


def window_job(
    readings: DataFrame,
    report: WindowReport,
    folder: Folder,
    windows: Windows = SLIDING,
    output: WindowOutput = WindowOutput(),
) -> StreamJob:
    """Maintain a streaming report in a table named after it. Select the required columns before calling."""
    window_writer = WindowTables(readings, folder, [report], windows, output)
    return build_table_job(readings, folder, window_writer.tables, window_writer)
