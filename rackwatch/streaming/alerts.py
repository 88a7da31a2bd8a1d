"""Streaming incident detection.

Spark's keyed state would route all of a server's readings through one task, which a hot key
would overwhelm. Instead, each micro-batch runs the batch detection logic, resuming from a state
table with one row per server and rule. Live alerts and reprocessing therefore share one
implementation, and the state can be queried like any other table.
"""

import threading
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Observation

from rackwatch.functions.sql import to_aliased_columns
from rackwatch.functions.times import MINUTE, from_micros, to_micros
from rackwatch.operators.arrivals import get_arrival_field, cap_event_time
from rackwatch.operators.incidents import trace_incidents
from rackwatch.operators.ordering import to_server_timeline
from rackwatch.rules import get_required_fields
from rackwatch.scaling.skew import is_small
from rackwatch.scaling.slices import take_sample
from rackwatch.schema import READING_FIELDS
from rackwatch.sinks.tables import SnapshotTable
from rackwatch.storage import Folder, scratch_scope
from rackwatch.streaming.alert_ledger import (
    AlertStateStore,
    AlertSettings,
    StepMetadata,
)
from rackwatch.streaming.jobs import StreamJob, build_table_job

# Settings for a live feed, where batch boundaries are arbitrary and producer clocks may be skewed.
LIVE_ALERTS = AlertSettings(hold_back=timedelta(seconds=30), clock_lead=MINUTE)


class IncidentDetector:
    """Generates incident events from batches of valid readings. The `ids` columns break event-time ties.

    If the readings have an `is_valid` column, invalid rows are only used to advance the latest arrival time.
    Readings without an arrival time are assumed to arrive at their event time.
    """

    def __init__(
        self,
        readings: DataFrame,
        folder: Folder,
        settings: AlertSettings,
        ids: Sequence[str],
    ):
        self._settings = settings
        self._order = ["event_time", *ids]
        # Buffered readings keep every metric, because the next run may use different rules.
        self._fields = [
            *ids,
            *(
                READING_FIELDS
                if settings.hold_back
                else get_required_fields(settings.rules)
            ),
        ]
        arrival_field = (
            get_arrival_field(readings)
            if settings.hold_back or settings.clock_lead is not None
            else None
        )
        self.inputs = [
            *self._fields,
            *(name for name in (arrival_field, "is_valid") if name in readings.columns),
        ]
        self._waiting = SnapshotTable(
            folder / "held_back_readings", readings.select(self._fields).schema
        )
        self._ledger = AlertStateStore(
            folder, settings, [readings.schema[name] for name in ids]
        )
        self.tables = self._ledger.tables
        self._one_step_at_a_time = threading.RLock()

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        with self._one_step_at_a_time:
            last_step = self._ledger.last_step()
            if batch_id > last_step.batch_id:
                self._advance(last_step, readings, batch_id, self._settings.hold_back)

    def start_from(self, history: DataFrame) -> None:
        """Bootstrap the state from historical readings, unless the job has already run a step."""
        with self._one_step_at_a_time, scratch_scope():
            last_step = self._ledger.last_step()
            if last_step.number < 0:
                self._advance(last_step, history, last_step.batch_id, timedelta(0))

    def flush(self) -> None:
        """Process all buffered readings immediately."""
        with self._one_step_at_a_time, scratch_scope():
            last_step = self._ledger.last_step()
            if last_step.waiting_in is not None:
                step = replace(self._ledger.step_after(last_step), waiting_in=None)
                self._ledger.begin(step)
                self._detect(
                    last_step,
                    step,
                    self._waiting.read_batch(last_step.waiting_in),
                    last_step.newest,
                )

    def wait(self, idle_time: timedelta) -> None:
        """Once idle for `hold_back`, assume no late data is coming: flush the buffer and advance the timeout clock."""
        if idle_time >= self._settings.hold_back:
            with self._one_step_at_a_time:
                self.flush()
                max_event_time = self._ledger.last_step().newest
                if self._settings.timeout and max_event_time is not None:
                    self._ledger.sweep(from_micros(max_event_time) + idle_time)

    def _advance(
        self,
        last_step: StepMetadata,
        readings: DataFrame,
        batch_id: int,
        hold_back: timedelta,
    ) -> None:
        step = replace(
            self._ledger.step_after(last_step), batch_id=batch_id, waiting_in=None
        )
        max_arrival_time = sample = None
        if self._settings.timeout or hold_back:
            max_event_time, max_arrival_time, sample = self._look_over(
                last_step, readings
            )
            step = replace(
                step,
                newest=max({last_step.newest, max_event_time} - {None}, default=None),
            )
        if hold_back:
            step = replace(step, waiting_in=step.number, released_at=max_arrival_time)
        self._ledger.begin(step)

        readings = self._unjudged(last_step, readings)
        clock = step.newest
        if hold_back:
            watermark = (
                None
                if max_arrival_time is None
                else max_arrival_time - to_micros(hold_back)
            )
            # Compare the raw column so Parquet predicate pushdown can skip buffered readings that are all due.
            is_due = (
                "false"
                if watermark is None
                else f"event_time <= timestamp_micros({watermark})"
            )
            self._waiting.replace(readings.filter(f"NOT {is_due}"), step.number)
            readings = readings.filter(is_due)
            clock = None if None in (clock, watermark) else min(clock, watermark)
            sample = None if sample is None else sample.filter(is_due)
        self._detect(last_step, step, readings, clock, sample)

    def _look_over(
        self, last_step: StepMetadata, readings: DataFrame
    ) -> tuple[int | None, int | None, DataFrame | None]:
        """Return the max event time, max arrival time and, for a large batch, a hot-key sample from the same pass."""
        event_time_expr = f"if({_is_valid_expr(readings)}, {cap_event_time(readings, self._settings.clock_lead)}, NULL)"
        arrival_expr = get_arrival_field(readings) or event_time_expr
        max_cols = to_aliased_columns(
            newest=f"unix_micros(max({event_time_expr}))",
            arrived=f"unix_micros(max({arrival_expr}))",
        )
        if is_small(self._unjudged(last_step, readings)):
            return *readings.select(max_cols).first(), None
        observation = Observation()
        sample = take_sample(
            self._unjudged(last_step, readings.observe(observation, *max_cols)),
            ["server_id"],
            self._order,
        )
        return observation.get["newest"], observation.get["arrived"], sample

    def _unjudged(self, last_step: StepMetadata, readings: DataFrame) -> DataFrame:
        """Union the batch's valid readings with those buffered by the previous step."""
        valid_df = readings.filter(_is_valid_expr(readings)).select(self._fields)
        return (
            valid_df
            if last_step.waiting_in is None
            else valid_df.unionByName(self._waiting.read_batch(last_step.waiting_in))
        )

    def _detect(
        self,
        last_step: StepMetadata,
        step: StepMetadata,
        readings: DataFrame,
        clock: int | None,
        sample: DataFrame | None = None,
    ) -> None:
        trace = trace_incidents(
            to_server_timeline(readings, self._order, sample),
            self._settings.rules,
            timeout=self._settings.timeout,
            clock=from_micros(clock),
            saved=self._ledger.state_after(last_step),
            with_peaks=self._settings.keep_records,
        )
        self._ledger.commit(step, trace)


def alert_job(
    readings: DataFrame,
    folder: Folder,
    settings: AlertSettings = LIVE_ALERTS,
    ids: Sequence[str] = ("reading_id",),
    history: DataFrame | None = None,
) -> StreamJob:
    """Detect incidents on a stream of valid readings, and append their events to `incident_events`.

    A new job first reprocesses the valid readings in `history` as one batch, then streams from the resulting state.
    """
    detector = IncidentDetector(readings, folder, settings, ids)
    job = build_table_job(
        readings.select(detector.inputs), folder, detector.tables, detector, detector
    )
    if history is not None:
        job.claim_folder()
        detector.start_from(history)
    return job


def _is_valid_expr(readings: DataFrame) -> str:
    return "is_valid" if "is_valid" in readings.columns else "true"
