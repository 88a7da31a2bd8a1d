"""Jobs that publish to a partitioned topic so that consumers read each server's records in event-time order."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.sql import columns, to_aliased_columns
from rackwatch.functions.times import DAY, MINUTE, slot_start
from rackwatch.operators.decoding import encode_incident_events, encode_readings
from rackwatch.scaling.skew import (
    is_hot_key,
    is_small,
    get_shuffle_partitions,
    repartition_if_small,
)
from rackwatch.scaling.timeline import Timeline, total
from rackwatch.schema import INCIDENT_TOPIC, READING_FIELDS, RECORD_KEY, TELEMETRY_TOPIC
from rackwatch.sinks.notes import BatchMetadataLog, get_or_init_layout_setting
from rackwatch.sinks.tables import AppendTable, partition_by_date
from rackwatch.storage import Folder, materialize
from rackwatch.streaming.jobs import StreamJob, build_table_job

_DEFAULT_PARTITIONS = 64
_SLOT_KEY = ("partition_id", "_slot")
# Time slots get one extra subdivision per this many shuffle tasks, so that they stay small on larger clusters.
_TASKS_PER_DIVISION = 256


@dataclass(frozen=True)
class PublishSettings:
    """Topic publishing settings. `partitions` is fixed on the first run, so a key always maps to the same partition.

    `send` forwards the records to a broker, with at-least-once delivery. A broker ingests each partition
    sequentially, so records are sent in chunks of at most `wave_records` per partition.
    """

    partitions: int | None = None
    send: Callable[[DataFrame], None] | None = None
    wave_records: int = 1_000_000


class Publisher:
    """Appends each batch to a topic's backing table, continuing from the last assigned offsets.

    Offsets are a running count per partition. Large batches are numbered per time slot, which spreads a
    hot key over many tasks. `slot` should be long enough to hold many records; it does not affect the offsets.
    """

    def __init__(
        self,
        rows: DataFrame,
        source_id_col: str,
        encode: Callable,
        folder: Folder,
        name: str,
        settings: PublishSettings,
        slot: timedelta = MINUTE,
    ):
        self._source_id = source_id_col
        self._encode = encode
        self._how = settings
        self._slot = slot
        self._order = ("event_time", source_id_col)
        self._partitions = get_or_init_layout_setting(
            folder, "partitions", settings.partitions, _DEFAULT_PARTITIONS
        )
        self._ends = BatchMetadataLog(folder / "_next_offsets")
        with_offsets_df = rows.withColumns(columns(partition_id="0L", msg_offset="0L"))
        self.topic = AppendTable(folder / name, self._encoded(with_offsets_df).schema)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        if self._ends.read(batch_id):
            return
        start_offsets = self._ends.read(batch_id - 1).get(
            "next_offsets", [0] * self._partitions
        )
        start_offset = F.from_json(F.lit(str(start_offsets)), "array<bigint>")[
            F.col("partition_id")
        ]
        # On replay the stored records are the source of truth, because the source may have since lost some of them.
        partition_counts = (
            None
            if self.topic.has_batch(batch_id)
            else self._append(rows, start_offset, batch_id)
        )

        records = self.topic.read_batch(batch_id)
        if partition_counts is None:
            partition_counts = dict(
                records.groupBy("partition_id").count().take(self._partitions)
            )
        if self._how.send:
            numbered_df = records.withColumn(
                "place", F.col("msg_offset") - start_offset
            )
            for chunk_df in self._waves(
                numbered_df, max(partition_counts.values(), default=0)
            ):
                self._how.send(chunk_df)
        self._ends.write(
            batch_id,
            {
                "next_offsets": [
                    offset + partition_counts.get(partition_id, 0)
                    for partition_id, offset in enumerate(start_offsets)
                ]
            },
        )

    def _append(
        self, rows: DataFrame, start_offset: Column, batch_id: int
    ) -> dict[int, int] | None:
        """Append the rows as topic records. Return per-partition row counts if computed while assigning offsets."""
        keyed_df = rows.withColumns(
            columns(partition_id=f"pmod(xxhash64(server_id), {self._partitions})")
        )
        if is_small(keyed_df):
            numbered_df = (
                Timeline.of(keyed_df, ["partition_id"], self._order)
                .scan(place=total("1"))
                .rows()
            )
            partition_counts = None
        else:
            numbered_df, partition_counts = self._counted_in_slots(keyed_df)
        self.topic.append(
            self._encoded(
                repartition_if_small(
                    numbered_df.withColumn(
                        "msg_offset", start_offset + F.col("place") - 1
                    )
                )
            ),
            batch_id,
        )
        return partition_counts

    def _counted_in_slots(
        self, keyed_df: DataFrame
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return the rows with their per-partition row number in `place`, and the row count of each partition.

        The first pass counts the rows in each slot, and the second assigns row numbers.
        """
        spark = keyed_df.sparkSession
        slot_duration = self._slot / (
            1 + get_shuffle_partitions(spark) // _TASKS_PER_DIVISION
        )
        slotted_df = keyed_df.withColumns(
            columns(_slot=slot_start("event_time", slot_duration))
        )
        slot_counts = materialize(slotted_df.groupBy(*_SLOT_KEY).count())
        stats_df = slot_counts.groupBy("partition_id").agg(
            *to_aliased_columns(rows="sum(count)", fullest_slot="max(count)")
        )
        partition_stats = stats_df.take(self._partitions)
        partition_counts = {stats.partition_id: stats.rows for stats in partition_stats}

        # Add a seed row to each slot with the count of preceding records. Its null event time sorts it first.
        cumulative_counts = (
            Timeline.of(slot_counts, ["partition_id"], ["_slot"])
            .scan(up_to=total("count"))
            .rows()
        )
        seed_rows = cumulative_counts.selectExpr(
            *_SLOT_KEY, "up_to - count AS _earlier"
        )
        rows = slotted_df.unionByName(seed_rows, allowMissingColumns=True)
        if is_hot_key(
            spark,
            max((stats.fullest_slot for stats in partition_stats), default=0),
            sum(partition_counts.values()),
        ):
            # A stuck clock or a burst has skewed a slot, so it must be split further.
            timeline = Timeline.of(rows, _SLOT_KEY, self._order)
        else:
            timeline = Timeline(rows, _SLOT_KEY, self._order)
        return (
            timeline.scan(place=total("coalesce(_earlier, 1)"))
            .rows()
            .filter("_earlier IS NULL"),
            partition_counts,
        )

    def _encoded(self, with_offsets_df: DataFrame) -> DataFrame:
        return self._encode(with_offsets_df, keep=[self._source_id, *RECORD_KEY])

    def _waves(
        self, records: DataFrame, max_partition_rows: int
    ) -> Iterator[DataFrame]:
        for chunk_index in range(
            math.ceil(max_partition_rows / self._how.wave_records)
        ):
            chunk_df = records.filter(
                f"place div {self._how.wave_records} = {chunk_index}"
            ).drop("place")
            yield chunk_df.repartition("partition_id").sortWithinPartitions(*RECORD_KEY)


def telemetry_topic_job(
    readings: DataFrame, folder: Folder, settings: PublishSettings = PublishSettings()
) -> StreamJob:
    """Publish a stream of valid readings in the producers' wire format, each with its `reading_id`."""
    readings = readings.select("reading_id", *READING_FIELDS)
    publisher = Publisher(
        readings, "reading_id", encode_readings, folder, TELEMETRY_TOPIC, settings
    )
    return build_table_job(
        readings, folder, {TELEMETRY_TOPIC: publisher.topic}, publisher
    )


def incident_topic_job(
    events: DataFrame, folder: Folder, settings: PublishSettings = PublishSettings()
) -> StreamJob:
    """Publish a stream of logged events, deduplicated by `event_id`. Only same-day duplicates are detected."""
    publisher = Publisher(
        events,
        "event_id",
        encode_incident_events,
        folder,
        INCIDENT_TOPIC,
        settings,
        slot=DAY,
    )
    seen_events_table = AppendTable(
        folder / "seen_events",
        events.schema,
        partition_by_date("event_time", gather=True),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_events_table.append_new(batch_df.distinct(), ["event_id"], batch_id)
        publisher(seen_events_table.read_batch(batch_id), batch_id)

    return build_table_job(
        events, folder, {INCIDENT_TOPIC: publisher.topic}, write_batch
    )
