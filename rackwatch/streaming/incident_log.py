"""Jobs that consume the incident event stream, which may contain duplicate or out-of-order events."""

from pyspark.sql import DataFrame

from rackwatch.operators.incident_log import merge_summaries, summarize_events
from rackwatch.sinks.tables import (
    AppendTable,
    SnapshotTable,
    Partitioning,
    partition_by_date,
)
from rackwatch.storage import Folder
from rackwatch.streaming.jobs import StreamJob, build_table_job

NOTIFICATION_FIELDS = (
    "event_id",
    "incident_id",
    "event_time",
    "server_id",
    "rack_id",
    "incident_type",
    "severity",
    "message",
)

_BY_EVENT_DAY = partition_by_date("event_time", gather=True)

# Parse the opening date from the incident ID, since the opening event may be missing or late.
_OPENING_DAY = "coalesce(regexp_substr(incident_id, '(?<=^INC-)[0-9]{8}'), 'unknown')"
_BY_OPENING_DAY = Partitioning("opened", _OPENING_DAY, gather=True)


def notification_job(events: DataFrame, folder: Folder) -> StreamJob:
    """Append each event that requires a notification to `outbox` exactly once. Does not send notifications."""
    notifications = events.filter("notification_required").select(*NOTIFICATION_FIELDS)
    outbox_table = AppendTable(folder / "outbox", notifications.schema, _BY_EVENT_DAY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outbox_table.append_new(batch_df.distinct(), ["event_id"], batch_id)

    return build_table_job(notifications, folder, {"outbox": outbox_table}, write_batch)


def incident_table_job(events: DataFrame, folder: Folder) -> StreamJob:
    """Upsert one row per incident into `incidents`, deduplicating events against `seen_events`."""
    events = events.drop("message", "threshold")
    seen_events_table = AppendTable(
        folder / "seen_events", events.schema, _BY_EVENT_DAY
    )
    incidents_table = SnapshotTable(
        folder / "incidents", summarize_events(events).schema, _BY_OPENING_DAY
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_events_table.append_new(batch_df.distinct(), ["event_id"], batch_id)
        summaries = summarize_events(seen_events_table.read_batch(batch_id))
        incidents_table.merge(
            summaries,
            lambda existing, updates: merge_summaries(existing.unionByName(updates)),
            batch_id,
        )

    return build_table_job(
        events,
        folder,
        {"seen_events": seen_events_table, "incidents": incidents_table},
        write_batch,
    )
