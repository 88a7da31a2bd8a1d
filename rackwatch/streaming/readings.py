"""Jobs that maintain tables derived from a stream of valid readings."""

from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.times import TEN_MINUTES
from rackwatch.operators.arrivals import (
    aggregate_activity,
    latest_readings,
    merge_activity,
    deduplicate_readings,
)
from rackwatch.operators.capacity import USAGE_METRICS, merge_usage, profile_usage
from rackwatch.rules import INACTIVITY_TIMEOUT
from rackwatch.schema import ID_FIELDS, READING_FIELDS
from rackwatch.sinks.tables import (
    AppendTable,
    SnapshotTable,
    partition_by_date,
    partition_by_hour,
    partition_by_slot,
    resolve_bucket_count,
)
from rackwatch.storage import Folder
from rackwatch.streaming.jobs import StreamJob, build_table_job


def dedupe_job(
    readings: DataFrame, folder: Folder, lateness: timedelta = TEN_MINUTES
) -> StreamJob:
    """Deduplicate readings into `clean_readings`, no matter how late a reading or its duplicate arrives.

    No state is held in memory. The table is partitioned into time slots sized to the expected `lateness`, and each
    batch is only compared against the partitions it overlaps.
    """
    readings = readings.select(*READING_FIELDS)
    partitioning = partition_by_slot(
        "event_time", lateness, ["server_id"], resolve_bucket_count(folder)
    )
    table = AppendTable(folder / "clean_readings", readings.schema, partitioning)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_new(deduplicate_readings(batch_df), READING_FIELDS, batch_id)

    return build_table_job(readings, folder, {"clean_readings": table}, write_batch)


def latest_readings_job(readings: DataFrame, folder: Folder) -> StreamJob:
    """Upsert each server's latest reading into `latest_readings`. A late reading never overwrites a newer one."""
    readings = readings.select("reading_id", *READING_FIELDS)
    table = SnapshotTable(folder / "latest_readings", readings.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            latest_readings(batch_df),
            lambda existing, updates: latest_readings(existing.unionByName(updates)),
            batch_id,
        )

    return build_table_job(readings, folder, {"latest_readings": table}, write_batch)


def activity_job(
    readings: DataFrame, folder: Folder, session_gap: timedelta = INACTIVITY_TIMEOUT
) -> StreamJob:
    """Maintain the `activity` table, from which `sessionize_activity` derives sessions.

    Unlike a session window it needs no watermark, so even a very late reading can merge two sessions.
    """
    readings = readings.select(
        "event_time", *ID_FIELDS, "cpu_utilization", "temperature"
    )
    table = SnapshotTable(
        folder / "activity",
        aggregate_activity(readings, session_gap).schema,
        partition_by_hour("slot_start"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            aggregate_activity(batch_df, session_gap),
            lambda existing, updates: merge_activity(existing.unionByName(updates)),
            batch_id,
        )

    return build_table_job(readings, folder, {"activity": table}, write_batch)


def profile_usage_job(
    readings: DataFrame, servers: DataFrame, folder: Folder
) -> StreamJob:
    """Aggregate resource usage by time slot and workload profile into `profile_usage`, counting each reading once."""
    readings = readings.select("event_time", "server_id", *USAGE_METRICS)
    table = SnapshotTable(
        folder / "profile_usage",
        profile_usage(readings, servers).schema,
        partition_by_date("window_start"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            profile_usage(batch_df, servers),
            lambda existing, updates: merge_usage(existing.unionByName(updates)),
            batch_id,
        )

    return build_table_job(readings, folder, {"profile_usage": table}, write_batch)
