"""Read the telemetry topic from Kafka or from a stored copy.

Both sources produce `partition_id`, `msg_offset`, `msg_key`, `msg_value` and `broker_time`.
Reading starts at `EARLIEST`, at `LATEST`, or at saved offsets: a table with the `next_offset`
of each `partition_id`. A partition without a saved offset is read from its earliest record, and offsets
that no longer exist are skipped.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.functions.sql import to_aliased_columns
from rackwatch.scaling.skew import fits_broadcast
from rackwatch.schema import KAFKA_PREFIX, TELEMETRY_TOPIC
from rackwatch.sinks.tables import SnapshotTable
from rackwatch.sources.tables import StoredTables
from rackwatch.storage import Folder

EARLIEST, LATEST = "earliest", "latest"
DEFAULT_BROKER = "localhost:9092"
STORED_TOPIC = "telemetry_topic"
# Later records from the same topic. The first of them may overlap with `STORED_TOPIC`.
LATER_TOPIC = "telemetry_topic_later"
OFFSETS_SCHEMA = "partition_id bigint, next_offset bigint"

# Sentinel for a partition's earliest offset in the `startingOffsets` option.
_KAFKA_EARLIEST_OFFSET = -2

StartingOffsets = str | DataFrame


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self, start: StartingOffsets, job_folder: Folder) -> DataFrame:
        """Stream records from `start`. A restarted job resumes from its checkpoint instead."""


def open_topic(
    spark: SparkSession,
    source: str,
    name: str = TELEMETRY_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
    kafka_partitions: int | None = None,
) -> Topic:
    """Open a topic from `source`: either `kafka://host:port,...` or a folder of stored tables that includes it."""
    if source.startswith(KAFKA_PREFIX):
        return KafkaTopic(
            spark,
            source.removeprefix(KAFKA_PREFIX),
            name,
            kafka_partitions,
            kafka_options or {},
        )
    return StoredTopic(StoredTables(spark, source), name)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    Seeking to saved offsets requires listing every partition. Without `partition_count`,
    records before the saved offsets are fetched once and filtered out.
    """

    spark: SparkSession
    bootstrap_servers: str = DEFAULT_BROKER
    name: str = TELEMETRY_TOPIC
    partition_count: int | None = None
    more_options: Mapping[str, str] = field(default_factory=dict)

    def options(self, start: StartingOffsets = EARLIEST) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": (
                _validate_start(start)
                if isinstance(start, str)
                else self._starting_offsets(start)
            ),
            "failOnDataLoss": "false",
            **self.more_options,
        }

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.options()).load()
        )

    def stream(self, start: StartingOffsets, job_folder: Folder) -> DataFrame:
        records = from_kafka(
            self.spark.readStream.format("kafka").options(**self.options(start)).load()
        )
        return (
            records
            if isinstance(start, str)
            else _filter_unread(records, start, job_folder)
        )

    def _starting_offsets(self, offsets_df: DataFrame) -> str:
        if self.partition_count is None:
            return EARLIEST
        valid_offsets_df = offsets_df.filter(
            f"partition_id >= 0 AND partition_id < {self.partition_count}"
        )
        saved_offsets = dict(
            valid_offsets_df.select("partition_id", "next_offset").take(
                self.partition_count
            )
        )
        return json.dumps(
            {
                self.name: {
                    n: saved_offsets.get(n, _KAFKA_EARLIEST_OFFSET)
                    for n in range(self.partition_count)
                }
            }
        )


@dataclass(frozen=True)
class StoredTopic:
    """A topic backed by a stored table. Files added to the table are treated as newly published records."""

    tables: StoredTables
    name: str = STORED_TOPIC

    def read(self) -> DataFrame:
        return self.tables.read(self.name)

    def stream(self, start: StartingOffsets, job_folder: Folder) -> DataFrame:
        records = self.tables.stream(self.name)
        if not isinstance(start, str):
            return _filter_unread(records, start, job_folder)
        return (
            records
            if _validate_start(start) == EARLIEST
            else _filter_unread(records, compute_next_offsets(self.read()), job_folder)
        )


def from_kafka(rows: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka connector to the topic record schema."""
    return rows.selectExpr(
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "`timestamp` AS broker_time",
    )


def compute_next_offsets(records: DataFrame) -> DataFrame:
    """Return the next offset to read in each partition after consuming `records`."""
    return records.groupBy("partition_id").agg(
        *to_aliased_columns(next_offset="max(msg_offset) + 1")
    )


def read_saved_offsets(folder: Folder) -> DataFrame:
    """Read offsets from an ingest job's snapshot table, falling back to plain Parquet."""
    offsets_table = SnapshotTable(folder, OFFSETS_SCHEMA)
    return (
        offsets_table.read()
        if offsets_table.batch_ids()
        else folder.spark.read.parquet(folder.pattern)
    )


def get_starting_offsets_table(job_folder: Folder) -> SnapshotTable:
    """Return the table of a job's initial offsets, which is empty if the job started from `EARLIEST`."""
    return SnapshotTable(job_folder / "start_positions", OFFSETS_SCHEMA)


def _validate_start(start: str) -> str:
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"the start must be '{EARLIEST}', '{LATEST}' or a table of positions, not '{start}'"
        )
    return start


def _filter_unread(
    records: DataFrame, offsets_df: DataFrame, job_folder: Folder
) -> DataFrame:
    """Drop records before the starting offsets, which are persisted on the first run so that restarts skip no data."""
    offsets_table = get_starting_offsets_table(job_folder)
    offsets_table.replace(offsets_df.select("partition_id", "next_offset"), batch_id=0)
    lookup_df = offsets_table.read()
    joined_df = records.join(
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        "partition_id",
        "left",
    )
    return joined_df.filter("coalesce(msg_offset >= next_offset, true)").drop(
        "next_offset"
    )
