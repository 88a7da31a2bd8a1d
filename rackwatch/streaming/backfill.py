"""Backfill of the history table from stored and recovered readings."""

from pyspark.sql import DataFrame

from rackwatch.operators.arrivals import (
    merge_history,
    build_recovered_history,
    build_stored_history,
)
from rackwatch.operators.decoding import decode_captures
from rackwatch.operators.validation import valid_readings
from rackwatch.scaling.skew import repartition_if_small
from rackwatch.sinks.tables import SnapshotTable, partition_by_hour
from rackwatch.storage import Folder
from rackwatch.streaming.jobs import build_table_job


def backfill(
    readings: DataFrame, capture_files: DataFrame, folder: Folder
) -> SnapshotTable:
    """Merge new rows into `history`, first from a stream of valid readings, then from a stream of capture files.

    The merge is idempotent, so both streams can share the table and are safe to replay.
    """
    history_table = SnapshotTable(
        folder / "history",
        build_stored_history(readings).schema,
        partition_by_hour("event_time"),
    )

    def upsert_history(df: DataFrame) -> None:
        history_table.merge(
            df, lambda existing, updates: merge_history(existing.unionByName(updates))
        )

    def recover_readings(batch_df: DataFrame, _: int) -> None:
        upsert_history(
            build_recovered_history(
                valid_readings(decode_captures(repartition_if_small(batch_df)))
            )
        )

    build_table_job(
        readings,
        folder / "from_readings",
        {},
        lambda batch_df, _: upsert_history(build_stored_history(batch_df)),
    ).catch_up()
    build_table_job(
        capture_files, folder / "from_captures", {}, recover_readings
    ).catch_up()
    return history_table
