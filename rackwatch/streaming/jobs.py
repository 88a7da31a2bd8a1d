"""Streaming jobs, each bundling a query with its checkpoint and output tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from time import monotonic
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rackwatch.functions.times import SECOND, format_interval
from rackwatch.session import default_settings, is_on_cluster
from rackwatch.sinks.tables import Table
from rackwatch.storage import Folder, scratch_scope

OUTPUT_MODES = ("update", "append", "complete")

_QUERY_SETTINGS = {
    # Filter late rows by the watermark of all previous batches. With chained stateful operators it lags by one batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Let a task update sketches for this many windows before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Let a task write to this many table partitions without sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike the default, this timestamp type has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Store state on disk instead of on the heap. On a cluster, state is always assumed to be large.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system a plain rename is atomic, and much faster than Spark's default checkpoint file manager.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes a checksum alongside every file on these file systems.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Flushable(Protocol):
    """A job component with pending work to complete when the input ends or goes idle."""

    def flush(self) -> None:
        """Handle the end of the input."""

    def wait(self, idle_time: timedelta) -> None:
        """Handle the input having been idle for `idle_time`."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose checkpoint and tables share one folder. Recreating the job on that folder resumes it."""

    writer: DataStreamWriter
    folder: Folder
    mode: str
    tables: Mapping[str, Table]
    pending: Flushable | None = None

    def __post_init__(self) -> None:
        if self.mode not in OUTPUT_MODES:
            raise ValueError(f"the mode must be one of {', '.join(OUTPUT_MODES)}")

    def start(self, trigger_interval: timedelta = timedelta(0)) -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=format_interval(trigger_interval))

    def run(
        self,
        trigger_interval: timedelta = timedelta(0),
        check_every: timedelta = 10 * SECOND,
    ) -> None:
        """Start the query and block until it terminates, notifying `pending` while the input is idle."""
        query = self.start(trigger_interval)
        last_batch_id, idle_since = None, monotonic()
        try:
            while not query.awaitTermination(check_every.total_seconds()):
                batch_id = max(
                    (
                        progress.batchId
                        for progress in query.recentProgress
                        if progress.numInputRows
                    ),
                    default=last_batch_id,
                )
                if (
                    batch_id != last_batch_id
                    or query.status["isDataAvailable"]
                    or query.lastProgress is None
                ):
                    last_batch_id, idle_since = batch_id, monotonic()
                elif self.pending:
                    # Subtract one interval, because data may have arrived since the last trigger.
                    self.pending.wait(
                        timedelta(seconds=monotonic() - idle_since) - trigger_interval
                    )
        finally:
            query.stop()

    def catch_up(self, flush: bool = True) -> "StreamJob":
        """Process all available input, then stop. If `flush` is false, buffered rows are left for the next run."""
        self._start(availableNow=True).awaitTermination()
        return self.flush() if flush else self

    def flush(self) -> "StreamJob":
        if self.pending:
            self.pending.flush()
        return self

    def claim_folder(self) -> Folder:
        """Ensure the checkpoint folder exists. Call this before writing to any table."""
        checkpoint = self.folder / "checkpoint"
        if not checkpoint.exists() and any(
            table.batch_ids() for table in self.tables.values()
        ):
            # Batch IDs would restart at 0, and the tables would treat new batches as replays.
            raise ValueError(
                f"{self.folder.path} holds tables but not their checkpoint; use a new folder"
            )
        return checkpoint.create()

    def read(self, table_name: str) -> DataFrame:
        return self.tables[table_name].read()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with temporary settings. It copies them on start, leaving the caller's session unchanged."""
        checkpoint = self.claim_folder()
        writer = self.writer.outputMode(self.mode).trigger(**trigger)
        with default_settings(self.folder.spark, self._settings()):
            return writer.start(checkpointLocation=checkpoint.path)

    def _settings(self) -> dict[str, str]:
        spark = self.folder.spark
        settings = dict(_QUERY_SETTINGS)
        if is_on_cluster(spark):
            settings |= _LARGE_STATE_SETTINGS
        if not is_on_cluster(spark):
            # Stateful shuffle partitions are never coalesced, and the default of 200 is too many for one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if self.folder.is_mounted():
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        return settings


def build_table_job(
    stream: DataFrame,
    folder: Folder,
    tables: Mapping[str, Table],
    write_batch: Callable[[DataFrame, int], None],
    pending: Flushable | None = None,
) -> StreamJob:
    """Build a job that calls `write_batch(batch_df, batch_id)` for every micro-batch.

    After a failure Spark replays the last batch. Table writes are idempotent per batch ID, so the
    replay only writes what is missing. Column pruning and predicate pushdown do not reach the source
    from inside a micro-batch, so select and filter on `stream`, not in `write_batch`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    return StreamJob(
        stream.writeStream.foreachBatch(process_batch),
        folder,
        "append",
        tables,
        pending,
    )


def build_sink_job(
    stream: DataFrame,
    folder: Folder,
    sink: str = "console",
    mode: str = "update",
    **options: str,
) -> StreamJob:
    """Build a job that writes to a standard Spark sink, such as console, memory, parquet, kafka or delta.

    The console sink prints up to `numRows` rows per batch (20 by default).
    """
    defaults = {"truncate": "false"} if sink == "console" else {}
    return StreamJob(
        stream.writeStream.format(sink).options(**defaults | options), folder, mode, {}
    )
