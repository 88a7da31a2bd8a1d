"""Persistent alert job state per server and rule, and the output tables derived from it.

State advances in numbered steps: usually a micro-batch, but also a backfill, a flush or a timeout sweep. A step
is committed once its state is written. All outputs are derived from that state, so failure recovery simply
republishes the last step, without data loss or duplicates.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from rackwatch.functions.sql import columns, comma_join
from rackwatch.functions.times import (
    EPOCH,
    HOUR,
    from_micros,
    timestamp_literal,
    to_micros,
)
from rackwatch.operators.incident_views import (
    ENDS_RECORD,
    IS_EVENT,
    get_current_states,
    incident_events,
    incident_records,
)
from rackwatch.operators.incidents import close_timed_out_incidents
from rackwatch.rules import DEFAULT_RULES, INACTIVITY_TIMEOUT, Rules
from rackwatch.schema import INCIDENT_EVENT_FIELDS
from rackwatch.sinks.notes import BatchMetadataLog
from rackwatch.sinks.tables import (
    AppendTable,
    SnapshotTable,
    Table,
    partition_by_slot,
    resolve_bucket_count,
)
from rackwatch.sinks.topics import EventSink
from rackwatch.storage import Folder

_STATE_TABLE = "incident_state"
# Columns that record what triggered each event, stored alongside the reading IDs and event fields.
_CAUSE_FIELDS = {
    "timed_out": "boolean",
    "released_at": "timestamp",
    "swept_at": "timestamp",
}
_RECORD_FIELDS = (
    "incident_type string, server_id string, rack_id string, severity string, status string, first_seen timestamp, "
    "last_seen timestamp, current_value double, peak_value double, reading_count bigint, notified boolean, "
    "superseded boolean"
)


@dataclass(frozen=True)
class AlertSettings:
    """Settings for incident detection and for optional outputs besides the `incident_events` table.

    Attributes:
        rules: Thresholds and confirmation counts. They may change between runs; the state of a removed rule
            is retained in case it is added back.
        timeout: Inactivity period after which a server's incidents are closed.
        hold_back: Buffer each reading until the latest arrival time is this far past its event time, so that
            readings within this delay are evaluated in event-time order. Later ones are still processed on arrival.
        clock_lead: How far the inactivity clock may run ahead of arrival time, so that clock skew on one
            server cannot time out the whole fleet.
        keep_notifications: Append the events that require a notification to `notifications`.
        keep_records: Maintain one current row per incident in `incident_records`.
        forward: Additional sink for each step's events, ordered per server. Delivery is at least once.
    """

    rules: Rules = DEFAULT_RULES
    timeout: timedelta | None = None
    hold_back: timedelta = timedelta(0)
    clock_lead: timedelta | None = None
    keep_notifications: bool = False
    keep_records: bool = False
    forward: EventSink | None = None

    def __post_init__(self) -> None:
        if self.timeout is not None and self.timeout <= timedelta(0):
            raise ValueError("the timeout must be positive")
        if self.hold_back < timedelta(0):
            raise ValueError("readings cannot be held back for a negative time")


@dataclass(frozen=True)
class StepMetadata:
    """Metadata logged for each step. Timestamps and `timeout` are in microseconds.

    `batch_id` is the last micro-batch processed, `newest` is the latest timestamp seen, and `waiting_in` is the
    step that stored the currently buffered readings.
    """

    number: int = -1
    batch_id: int = -1
    newest: int | None = None
    waiting_in: int | None = None
    timeout: int = to_micros(INACTIVITY_TIMEOUT)
    released_at: int | None = None
    swept_at: int | None = None


class AlertStateStore:
    """Manages an alert job's state and output tables. The `ids` fields distinguish readings with the same timestamp."""

    def __init__(
        self, folder: Folder, settings: AlertSettings, ids: Sequence[StructField]
    ):
        self._settings = settings
        self._ids = [field.name for field in ids]
        id_fields = [f"{field.name} {field.dataType.simpleString()}" for field in ids]
        event_fields = [
            f"{name} {data_type}"
            for name, data_type in (_CAUSE_FIELDS | INCIDENT_EVENT_FIELDS).items()
        ]
        self._steps = BatchMetadataLog(folder / "_alert_steps")
        self._state = SnapshotTable(folder / _STATE_TABLE)
        self._events = AppendTable(
            folder / "incident_events", comma_join([*id_fields, *event_fields])
        )
        self.tables: dict[str, Table] = {"incident_events": self._events}
        if settings.keep_notifications:
            self.tables["notifications"] = AppendTable(
                folder / "notifications", self._events.schema
            )
        if settings.keep_records:
            schema = comma_join(
                [*(f"opening_{field}" for field in id_fields), _RECORD_FIELDS]
            )
            partitioning = partition_by_slot(
                "first_seen", HOUR, ["server_id"], resolve_bucket_count(folder)
            )
            self.tables["incident_records"] = SnapshotTable(
                folder / "incident_records", schema, partitioning
            )

    def last_step(self) -> StepMetadata:
        """Return the last committed step, republishing it first if any output table is missing it."""
        step_number = max(self._state.batch_ids(), default=-1)
        step = StepMetadata(
            **{"number": step_number, "batch_id": step_number}
            | self._steps.read(step_number)
        )
        if step_number >= 0 and not all(
            table.has_batch(step_number) for table in self.tables.values()
        ):
            self._publish(step)
        return step

    def step_after(self, last_step: StepMetadata) -> StepMetadata:
        """Return the next step with an unused number, so that it cannot pick up output from a failed attempt."""
        step_number = max([last_step.number, *self._steps.batch_ids()]) + 1
        timeout = to_micros(self._settings.timeout or INACTIVITY_TIMEOUT)
        return replace(
            last_step,
            number=step_number,
            timeout=timeout,
            released_at=None,
            swept_at=None,
        )

    def state_after(self, step: StepMetadata) -> DataFrame | None:
        return (
            self._state.read_batch(step.number).filter("is_last")
            if step.number >= 0
            else None
        )

    def begin(self, step: StepMetadata) -> None:
        self._steps.write(step.number, asdict(step))

    def commit(self, step: StepMetadata, trace_df: DataFrame) -> None:
        self._state.schema = trace_df.schema
        self._state.replace(
            trace_df.filter(f"is_last OR {IS_EVENT} OR {ENDS_RECORD}"), step.number
        )
        self._publish(step)

    def sweep(self, as_of: datetime) -> None:
        """Close the incidents of servers that have reached the inactivity timeout at `as_of`."""
        last_step = self.last_step()
        settings = self._settings
        if (state_df := self.state_after(last_step)) is not None:
            trace_df = close_timed_out_incidents(
                state_df, settings.rules, as_of, settings.timeout or INACTIVITY_TIMEOUT
            )
            if not trace_df.filter(IS_EVENT).isEmpty():
                step = replace(
                    self.step_after(last_step), swept_at=to_micros(as_of - EPOCH)
                )
                self.begin(step)
                self.commit(step, trace_df)

    def _publish(self, step: StepMetadata) -> None:
        settings = self._settings
        step_number = step.number
        cause_cols = columns(
            **{
                name: timestamp_literal(from_micros(getattr(step, name)))
                for name in ("released_at", "swept_at")
            }
        )
        trace_df = self._state.read_batch(step_number).withColumns(cause_cols)

        def build_events(df: DataFrame) -> DataFrame:
            timeout = timedelta(microseconds=step.timeout)
            return incident_events(
                df, settings.rules, [*self._ids, *_CAUSE_FIELDS], timeout
            )

        if settings.forward and not self._events.has_batch(step_number):
            partitioned_df = trace_df.filter(IS_EVENT).repartition("server_id")
            settings.forward(
                build_events(
                    partitioned_df.sortWithinPartitions(
                        "server_id", "step", "timed_out"
                    )
                )
            )
        self._events.append(build_events(trace_df), step_number)
        if settings.keep_notifications:
            self.tables["notifications"].append(
                self._events.read_batch(step_number).filter("notification_required"),
                step_number,
            )
        if settings.keep_records and "peak" in trace_df.columns:
            keys = [*(f"opening_{name}" for name in self._ids), "incident_type"]
            self.tables["incident_records"].upsert(
                incident_records(trace_df, self._ids), keys, step_number
            )


def sweep_incidents(
    folder: Folder,
    as_of: datetime | str | None,
    settings: AlertSettings = AlertSettings(),
) -> None:
    """Close the incidents of servers inactive at `as_of`, updating the saved state of the stopped job in `folder`.

    Close events are written to the job's tables, and its next run resumes from the updated state. A naive `as_of`
    is treated as UTC; a missing or unparseable one closes nothing. The timeout defaults to thirty minutes.
    """
    state_table = SnapshotTable(folder / _STATE_TABLE)
    try:
        sweep_time = (
            as_of
            if isinstance(as_of, datetime)
            else datetime.fromisoformat(as_of or "")
        )
    except ValueError:
        return
    if state_table.batch_ids():
        _, *ids, _ = state_table.read().schema["opening"].dataType
        optional_tables = {
            "keep_notifications": "notifications",
            "keep_records": "incident_records",
        }
        settings = replace(
            settings,
            **{
                setting: (folder / table).exists()
                for setting, table in optional_tables.items()
            },
        )
        AlertStateStore(folder, settings, ids).sweep(
            sweep_time if sweep_time.tzinfo else sweep_time.replace(tzinfo=UTC)
        )


def read_current_states(folder: Folder) -> DataFrame:
    """Read the latest saved state per server and rule for the job in `folder`."""
    return get_current_states(SnapshotTable(folder / _STATE_TABLE).read())
