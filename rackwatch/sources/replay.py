"""Replay stored rows as a stream, batched as they originally arrived."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rackwatch.functions.sql import columns
from rackwatch.functions.times import TEN_MINUTES, slot_start
from rackwatch.sinks.tables import AppendTable, Partitioning
from rackwatch.storage import Folder
from rackwatch.streaming.jobs import build_table_job


class Replay:
    """Partitions a stream of stored rows into numbered deliveries and feeds them to another stream one at a time.

    All deliveries are staged in one parallel write. Each is then renamed into the stream's source folder,
    so it becomes exactly one micro-batch regardless of its file count. A new `Replay` on the same
    folder ingests any rows added since the last run and resumes with the pending deliveries.
    """

    def __init__(self, rows: DataFrame, delivery_id_expr: str, folder: Folder):
        self._waiting = AppendTable(
            folder / "waiting", rows.schema, Partitioning("delivery", delivery_id_expr)
        )
        self._arrived = (folder / "arrived").create()
        build_table_job(
            rows, folder, {"waiting": self._waiting}, self._waiting.append
        ).catch_up()

    @classmethod
    def by_arrival(
        cls, readings: DataFrame, folder: Folder, slot_duration: timedelta = TEN_MINUTES
    ) -> "Replay":
        """Create a replay with one delivery per `received_at` time slot, adding its start as `delivery_start`."""
        slotted_df = readings.withColumns(
            columns(delivery_start=slot_start("received_at", slot_duration))
        )
        return cls(slotted_df, "unix_micros(delivery_start)", folder)

    def stream(self) -> DataFrame:
        reader = self._arrived.spark.readStream.schema(self._waiting.schema)
        return reader.parquet(self._arrived.pattern, recursiveFileLookup=True)

    def waiting(self) -> list[int]:
        return sorted(
            {
                int(delivery_id)
                for batch in self._batches().values()
                for delivery_id in batch.values("delivery")
            }
        )

    def deliver(self, delivery_id: int) -> None:
        """Move any pending files for this delivery into the stream's source folder."""
        for batch_id, batch in self._batches().items():
            if (delivery_folder := batch / f"delivery={delivery_id}").exists():
                delivery_folder.move_to(
                    self._arrived / f"delivery-{delivery_id}-{batch_id}"
                )

    def feed(self, query: StreamingQuery, max_deliveries: int | None = None) -> None:
        """Feed up to `max_deliveries` pending deliveries (all by default) to a running query, then stop it."""
        try:
            query.processAllAvailable()
            for delivery_id in self.waiting()[:max_deliveries]:
                self.deliver(delivery_id)
                query.processAllAvailable()
        finally:
            query.stop()

    def _batches(self) -> dict[int, Folder]:
        return {
            batch_id: self._waiting.folder / f"batch={batch_id}"
            for batch_id in self._waiting.batch_ids()
        }
